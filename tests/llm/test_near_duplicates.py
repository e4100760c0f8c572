"""Components against all pairs by brute force; sketches estimate similarity."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from rfmkit.llm import near_duplicates as module
from rfmkit.llm.near_duplicates import estimate, near_duplicates, set_sketch


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] > label[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {d: (len(sets[d]), label[d]) for d in sets}


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"W{i}é" for i in range(500)]
    texts = []
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(60, 300))
        texts.append(" ".join(text))
        for _ in range(8):  # drifting copies: neighbours are linked, ends may not be
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append("\n".join(text))
    texts += ["", None, "  \t", "one", "ONE", "one two", "Éa b c", "éa b c", "a b c", "A B C"]
    order = rng.sample(range(1000), len(texts))
    rows = list(zip(order, texts))
    got = near_duplicates(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, label int").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_loose_copies_are_compared_with_few_others(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    base, rows = rng.choices(words, k=160), []
    for doc in range(240):  # made-up copies, many of them just too far from the first text and from each other
        text = list(base)
        for _ in range(rng.randint(1, 12)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((doc, " ".join(text)))
    compared = []

    def counted(pairs, *rest, alike=module._alike):
        compared.append(pairs.count())
        return alike(pairs, *rest)

    monkeypatch.setattr(module, "_alike", counted)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert len({label for _, label in expected.values()}) > 50
    assert sum(compared) < 10 * len(rows)


def test_usual_set_of_copies_is_that_of_their_origin():
    base = [f"w{i}" for i in range(200)]
    shingles, copies = module._shingler(3), []
    for doc in range(20):  # made-up copies, each with edits of its own
        text = list(base)
        text[doc * 9] = text[doc * 9 + 5] = f"x{doc}"
        copies.append(shingles(" ".join(text)).tobytes())
    assert module.usual.func(pd.Series([copies]))[0] == shingles(" ".join(base)).tobytes()


def test_rows_that_share_an_id_share_a_component(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(3, long), (5, long + " end"), (5, "another text"), (7, "another text"), (9, "a third one")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (5, 3), (5, 3), (7, 3), (9, 9)]


@pytest.mark.parametrize("rows", [[], [(None, "a b c d")], [(1, "x y z"), (1, "x y z"), (None, "x y z"), (2, None)]])
def test_odd_rows(spark, rows):
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert sorted(str(r.component_id) for r in got) == sorted("1" if t == "x y z" else str(d) for d, t in rows)


@pytest.mark.parametrize("true", [0.5, 0.85, 0.95])
def test_estimates_are_close(true):
    rng, near = np.random.default_rng(5), []
    for _ in range(60):
        union = rng.integers(0, 2**63, 2000).astype(np.uint64)
        common = int(2000 * true)
        half = (2000 - common) // 2
        a, b = union[: common + half], np.concatenate([union[:common], union[common + half :]])
        one = [pd.Series([set_sketch(s).tobytes()]) for s in (a, b)]
        near.append(estimate.func(*one, pd.Series([len(a)]), pd.Series([len(b)]))[0])
    assert abs(np.mean(near) - true) < 0.05
