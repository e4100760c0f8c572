"""The prefix tree against a plain loop over all prefixes. Chat turns are made up for the tests."""

import os
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rfmkit.llm.conversation_trie import conversation_trie
from rfmkit.llm.corpus import read_table

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
SCHEMA = "conv_id long, turn long, role string, text string"


def plain(rows, more=()):
    """Each node with the conversations that end there."""
    said = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(turns, key=lambda t: (t[0], t[1] or 0))) for c, turns in said.items()}
    members = defaultdict(set)
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].encode().split()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node]):
        {c for c in own if said[c] == node}
        for node, own in members.items()
    }


def found(df, conversations=None, **limits):
    nodes, ends = (part.collect() for part in conversation_trie(df, conversations, **limits))
    by_key = defaultdict(set)
    for r in ends:
        by_key[r["end_key"]].add(r["conv_id"])
    rows = {tuple(r[c] for c in COLUMNS): by_key.get(r["end_key"], set()) for r in nodes}
    assert len(rows) == len(nodes)
    return rows


@pytest.mark.parametrize("most_turns", [None, 3, 10**9])
def test_stored_conversations(spark, data_root, most_turns):
    # Repeated turn numbers have no order of their own, so one of each stays.
    turns = read_table(spark, os.path.join(data_root, "odd"), "conversations").dropDuplicates(["conv_id", "turn"]).cache()
    shared = turns.where("conv_id % 3 > 0").withColumn("conv_id", F.col("conv_id") + 1_000).union(turns)
    assert found(shared, most_turns=most_turns) == plain([tuple(r) for r in shared.collect()])


TURN = st.tuples(st.sampled_from([None, "user", "u"]), st.sampled_from(["", "hi", "ser:hi", "two  words"]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(talks=st.lists(st.lists(TURN, max_size=5), max_size=12), most_turns=st.integers(1, 8))
def test_any_conversations(spark, talks, most_turns):
    rows = [(c, i or None, role, text) for c, talk in enumerate(talks) for i, (role, text) in enumerate(talk)]
    every = spark.range(len(talks)).toDF("conv_id")
    assert found(spark.createDataFrame(rows, SCHEMA), every, most_turns=most_turns) == plain(rows, range(len(talks)))


def test_one_beginning_in_most_conversations(spark):
    turns = spark.range(2_000).select(
        F.floor(F.col("id") / 4).alias("conv_id"),
        (F.col("id") % 4).alias("turn"),
        F.lit("system").alias("role"),
        F.when(F.col("id") % 4 < 2, "be kind").otherwise((F.floor(F.col("id") / 4) % (10 * (F.col("id") % 4))).cast("string")).alias("text"),
    ).withColumns({"words": F.lit("clash"), "path": F.lit(0)})
    assert found(turns) == plain([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()])


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "lost")], [(1, None, None, None)], [(1, i, "user", "x " * 50_000) for i in range(40)] + [(2, 0, "user", "")]])
def test_odd_rows(spark, rows):
    assert found(spark.createDataFrame(rows, SCHEMA)) == plain(rows)
