"""Shards: the smallest capacity, copies kept together, gapless slots."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rfmkit.llm.sharding import contiguous_cuts, shard_documents


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 50), max_size=9), st.integers(1, 5))
def test_cuts_minimise_the_largest_shard(sizes, shards):
    def largest(cuts):
        return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))

    cuts = contiguous_cuts(sizes, shards)
    assert len(cuts) == shards and cuts == sorted(cuts) and cuts[-1] == len(sizes)
    every = combinations([i for i in range(len(sizes) + 1) for _ in range(shards)], shards - 1)
    assert largest(cuts) == min(largest([*sorted(c), len(sizes)]) for c in every)


def test_copies_stay_together_and_the_rest_is_even(spark):
    hot = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("copied " * 20).alias("text"))
    other = spark.range(400, 1600).select(F.col("id"), F.concat(F.lit("text "), F.col("id"), F.repeat(F.lit("x"), 100)))
    placed = shard_documents(hot.union(other).withColumn("shard", F.lit("clash")), 8).toPandas()
    assert len(placed) == 1600
    assert placed[placed.doc_id < 400].shard.nunique() == 1
    rest = placed[placed.doc_id >= 400].groupby("shard")["size"].sum()
    assert len(rest) == 7 and rest.max() - rest.min() < 400
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, ""), (1, ""), (None, None), (2, "ä")]])
def test_odd_rows_all_get_a_place(spark, rows):
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert sorted(r["size"] for r in placed) == sorted(16 + len((t or "").encode()) for _, t in rows)
