"""Repeated lines against a plain loop, with hot lines, ties and odd rows. All texts are made up for the tests."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rfmkit.llm.corpus import read_table
from rfmkit.llm.repeated_lines import drop_repeated_lines, keep_bitmaps, line_key, unpack_bitmap

NOTICE = "This notice of forty or more code points stands in many texts"


def plain(rows, least_length=40, least_documents=5):
    """``(doc_id, text left)`` of each row, by looking at every line."""
    texts = [(doc, (text or "").encode().split(b"\n")) for doc, text in rows]
    holders = defaultdict(set)
    for doc, lines in texts:
        for line in lines:
            if len(line_key(line).decode()) >= least_length:
                holders[line_key(line)].add(doc)
    order = lambda doc: (doc is not None, doc)
    gone = lambda doc, line: len(held := holders.get(line_key(line), ())) >= least_documents and doc != max(held, key=order)
    return [(doc, b"\n".join(x for x in lines if not gone(doc, x)).decode()) for doc, lines in texts]


def dropped(df, **limits):
    return [(r["doc_id"], bytes(r["kept"]).decode()) for r in drop_repeated_lines(df, **limits).collect()]


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_plain_loop(spark, data_root, folder):
    docs = read_table(spark, os.path.join(data_root, folder), "documents")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    want = plain(rows)
    assert ordered(dropped(docs)) == ordered(want)
    assert [w[1] for w in want] != [t or "" for _, t in rows]


def test_a_line_in_every_document_spreads_over_ranges(spark):
    docs = spark.range(0, 3_000, 1, 12).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(f"  {NOTICE}\t\nown line "), "id", F.lit(f"\n{NOTICE.upper()}")).alias("text")
    )
    left = dict(dropped(docs))
    assert left.pop(2_999) == f"  {NOTICE}\t\nown line 2999\n{NOTICE.upper()}"
    assert left == {i: f"own line {i}" for i in range(2_999)}


@pytest.mark.parametrize("documents", [4, 5, 6])
def test_limits_are_exact(spark, documents):
    rows = [(i, "é" * 40 + "\n" + "é" * 39) for i in range(documents)]
    assert ordered(dropped(spark.createDataFrame(rows, "doc_id long, text string"))) == plain(rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None)],
        [(1, ""), (None, ""), (2, None), (3, "\n\n"), (3, "\n\n")],
        [(None, NOTICE)] * 3 + [(i // 2, f"{NOTICE}\n{i // 4}") for i in range(12)],
        [(i, f"{'x ' * 200_000}\n{NOTICE}\r") for i in range(5)],
    ],
)
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"line": F.lit(1), "keep": F.lit("clash")})
    assert ordered(dropped(docs)) == ordered(plain(rows))


def test_bitmaps_mark_only_lines_that_go(spark):
    rows = [(i, f"a\n{NOTICE}\nb" + "\nc" * i) for i in range(5)]
    maps = keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in maps) == [0, 1, 2, 3]
    for r in maps:
        assert unpack_bitmap(bytes(r["keep"]), 3 + r["doc_id"]).tolist() == [True, False, True] + [True] * r["doc_id"]
