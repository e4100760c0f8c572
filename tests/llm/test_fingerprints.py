"""Fingerprints estimate shingle overlap; the next document is found across ranges."""

import random

import pytest
from pyspark.sql import functions as F

from rfmkit.llm.fingerprints import BINS, fingerprint, likeness, with_next_document


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


@pytest.mark.parametrize("length", [12, 60, 400, 3000])
def test_likeness_is_close_to_the_true_overlap(spark, length):
    rng = random.Random(length)
    rows = []
    for share in (0.0, 0.2, 0.5, 0.8, 1.0):
        for _ in range(20):
            a = [f"w{rng.random()}" for _ in range(length)]
            b = a[: int(length * share)] + [f"v{rng.random()}" for _ in range(length - int(length * share))]
            rows.append((" ".join(a), " ".join(b)))
    near = likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))
    got = spark.createDataFrame(rows, "a string, b string").select("a", "b", near.alias("near")).collect()
    errors = []
    for row in got:
        a, b = shingles(row.a), shingles(row.b)
        errors.append(row.near - len(a & b) / len(a | b))
    assert abs(sum(errors) / len(errors)) < 0.03
    assert max(map(abs, errors)) < (0.2 if length >= 60 else 0.6)


def test_odd_texts_have_full_fingerprints(spark):
    texts = ["", " ", "one", "two words", "x " * 5000, "ä\n\tö"]
    rows = spark.createDataFrame([(t,) for t in texts + texts], "text string").select("text", fingerprint(F.col("text")).alias("p")).collect()
    prints = {}
    for row in rows:
        assert len(row.p) == BINS and prints.setdefault(row.text, row.p) == row.p


@pytest.mark.parametrize("n", [0, 1, 2, 57])
def test_next_document(spark, n):
    docs = spark.range(n).select((F.col("id") * 7 % 101).alias("doc_id"), F.concat(F.lit("t"), F.col("id") * 7 % 101).alias("text"))
    got = {r.doc_id: r.next_text for r in with_next_document(docs.repartition(3), ("text",)).collect()}
    ids = sorted(i * 7 % 101 for i in range(n))
    assert got == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}


def test_next_document_with_null_and_repeated_ids(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (5, None), (None, "c")]
    got = with_next_document(spark.createDataFrame(rows, "doc_id long, text string"), ("doc_id",)).collect()
    assert len(got) == 5
    assert sorted((r.next_doc_id is None, r.next_doc_id or 0) for r in got) == [(False, 1), (False, 1), (False, 5), (True, 0), (True, 0)]
