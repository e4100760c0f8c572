"""Repeated spans against a table of every window."""

import hashlib
import random

import pytest

from rfmkit.llm import repeated_spans
from rfmkit.llm.repeated_spans import WINDOW, merge_runs, pack_run, remove_repeats, unpack_run


def brute_force(rows):
    seen, result = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - WINDOW + 1):
            window = data[i : i + WINDOW]
            if window in seen:
                removed[i : i + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        kept = bytes(c for c, gone in zip(data, removed) if not gone)
        runs = sum(1 for i, gone in enumerate(removed) if gone and not (i and removed[i - 1]))
        result[doc] = (len(data), sum(removed), runs, hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("run_bytes", [2_000, 1 << 20])
def test_matches_brute_force(spark, run_bytes, monkeypatch):
    monkeypatch.setattr(repeated_spans, "RUN_BYTES", run_bytes)
    rng = random.Random(run_bytes)
    pool = ["".join(rng.choices("abcdé \n", k=rng.randint(90, 400))) for _ in range(12)]
    texts = []
    for _ in range(70):
        parts = [rng.choice(pool)[rng.randint(0, 40) : rng.randint(120, 400)] if rng.random() < 0.6 else "".join(rng.choices("xyz ", k=rng.randint(0, 150))) for _ in range(rng.randint(1, 5))]
        texts.append("".join(parts))
    texts += ["a" * 500, "a" * 130, "ab" * 200, "", None, texts[0], texts[0], "\0" * 250]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, start string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert got == brute_force(rows)


def test_runs_round_trip_and_merge():
    rng = random.Random(2)
    runs = [sorted((bytes(rng.choices(b"\0ab", k=rng.randint(1, 30))), (i, 0, j)) for j in range(rng.randint(1, 200))) for i in range(5)]
    packed = [pack_run([s for s, _ in r], [o for _, o in r]) for r in runs]
    for run, data in zip(runs, packed):
        assert [(s, o) for s, _, o in unpack_run(data)] == run
    merged, last = list(merge_runs([unpack_run(p) for p in packed])), b""
    assert [s for s, _, _ in merged] == sorted(s for r in runs for s, _ in r)
    for string, prefix, _ in merged:
        assert string[:prefix] == last[:prefix] and string[prefix : prefix + 1] != last[prefix : prefix + 1] or string == last
        last = string


def test_odd_rows(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    rows = [(None, text), (3, text), (3, text), (5, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 4
    assert {r.doc_id: r.n_removed for r in got}[None] == 300
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("run_bytes", [1, 1 << 20])
def test_rows_equal_in_id_and_text_are_one_document(spark, run_bytes, monkeypatch):
    monkeypatch.setattr(repeated_spans, "RUN_BYTES", run_bytes)
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    rows = [(3, text), (3, text), (3, text), (4, text), (4, text), (5, text[:150] * 2), (5, text[:150] * 2)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in got)[:5] == [(3, 0, text)] * 3 + [(4, 300, "")] * 2
    alone = remove_repeats(spark.createDataFrame(rows[-1:], "doc_id long, text string")).first()
    assert 0 < alone.n_removed < 300
    twice = remove_repeats(spark.createDataFrame(rows[-2:], "doc_id long, text string")).collect()
    assert [r.kept for r in twice] == [alone.kept] * 2
