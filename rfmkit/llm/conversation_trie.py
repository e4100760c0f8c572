"""A prefix tree of conversations: which turns many of them begin with, and what sharing those saves.

A turn's id is a digest of its role and text, and a conversation is the string of
its turns' ids. Equal conversations count as one from there on. The tree is built like
a burst trie. At first one container holds all conversations. A container with more
turns than a shard should hold bursts: its prefix becomes a head of the tree, and each
next turn id below it gets a container of its own. What remains are small containers,
dealt out to shards and sorted. One sweep over a sorted container opens a node where a
conversation leaves the one before, and closes nodes that no further conversation enters.

At each depth there are fewer heads than shards, so heads fit on the driver, which sums
up what lies below them. A long beginning that very many different conversations share
takes one round for each of its turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.corpus import bucket_count, text_or_empty
from rfmkit.session import checkpoint_dir

#: Length of a turn's id in hexadecimal digits.
ID = 32

NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " end_key string, head string"
)
NODE_COLUMNS = [column.split()[0] for column in NODE_SCHEMA.split(",")]
NODE_TYPES = [*[pa.int64()] * 7, pa.string(), pa.string()]


@dataclass
class Node:
    """An open node of the tree, summed up from the nodes below it as they close."""

    depth: int
    words: int
    least: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    end_key: str | None = None
    below: list[Node] = field(default_factory=list)

    def add(self, least: int, convs: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.convs += convs

    def take(self, child: Node) -> None:
        self.add(child.least, child.convs)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved

    def close(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.words

    def row(self, parent: int | None, head: str | None) -> tuple:
        return self.least, self.depth, parent, self.convs, self.children, self.leaves, self.saved, self.end_key, head


def sweep(rows: Iterator[tuple[str, str, list[int], int, int, str]]) -> Iterator[tuple]:
    """Nodes of containers from ``(container, path, words, n_convs, least, end_key)``, sorted by path.

    A node's parent is known once that closes. Containers' own nodes hang below a head,
    which they name instead.
    """
    opened: list[Node] = []
    container, last = None, ""

    def close(depth: int) -> Iterator[tuple]:
        while opened and opened[-1].depth > depth:
            node = opened.pop()
            node.close()
            yield from (child.row(node.least, None) for child in node.below)
            node.below = []
            if opened:
                opened[-1].take(node)
                opened[-1].below.append(node)
            else:
                yield node.row(None, container[:-ID] if container else None)

    for own, path, words, convs, least, end_key in rows:
        shared, depth = len(own) // ID, len(path) // ID
        if own != container:
            yield from close(-1)
            container = own
            opened.append(Node(shared, words[shared - 1] if shared else 0))
        else:
            while shared < depth and path[shared * ID : (shared + 1) * ID] == last[shared * ID : (shared + 1) * ID]:
                shared += 1
            yield from close(shared)
        opened += [Node(d + 1, words[d]) for d in range(shared, depth)]
        opened[-1].add(least, convs)
        opened[-1].end_key = end_key
        last = path
    yield from close(-1)


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch[i].to_pylist() for i in range(6))))
    held: list[tuple] = []
    for node in sweep(rows):
        held.append(node)
        if len(held) == 10_000:
            yield pa.record_batch(list(map(pa.array, zip(*held), NODE_TYPES)), NODE_COLUMNS)
            held = []
    if held:
        yield pa.record_batch(list(map(pa.array, zip(*held), NODE_TYPES)), NODE_COLUMNS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, its ``path`` of turn ids, the ``words`` of each turn and ``end_key``, a digest of the path."""
    role, text = text_or_empty("role"), text_or_empty()
    said = turns.where("conv_id is not null").select(
        "conv_id",
        F.struct(
            "turn",
            F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("id"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ).alias("said"),
    )
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    if conversations is not None:
        ordered = conversations.where("conv_id is not null").select("conv_id").distinct().join(ordered, "conv_id", "full")
    path = F.coalesce(F.array_join("said.id", ""), F.lit(""))
    return ordered.select("conv_id", path.alias("path"), F.coalesce("said.words", F.array().cast("array<int>")).alias("words"), F.md5(path.cast("binary")).alias("end_key"))


def burst(paths: DataFrame, most_turns: int) -> dict[str, int]:
    """The heads: prefixes below which more than ``most_turns`` turns lie, with the words of their last turn."""
    heads: dict[str, int] = {}
    front, depth = paths, 0
    while True:
        prefix = F.substring("path", 1, depth * ID)
        words = F.max(F.element_at("words", depth)) if depth else F.lit(0)
        sized = front.groupBy(prefix.alias("prefix")).agg(
            F.sum(F.length("path") / ID - depth).alias("turns"), F.count(F.lit(1)).alias("paths"), words.alias("words")
        )
        large = sized.where((F.col("turns") > most_turns) & (F.col("paths") > 1)).select("prefix", "words").collect()
        if not large:
            return heads
        heads.update((r["prefix"], r["words"]) for r in large)
        known = F.broadcast(paths.sparkSession.createDataFrame([(r["prefix"],) for r in large], "prefix string"))
        depth += 1
        inner = paths.where(F.length("path") >= depth * ID)
        front = inner.join(known, F.substring("path", 1, (depth - 1) * ID) == F.col("prefix"), "left_semi")


def _placed(heads: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            containers = []
            for path in batch["path"].to_pylist():
                end = 0
                while path[:end] in heads and end < len(path):
                    end += ID
                containers.append(None if path[:end] in heads else path[:end])
            yield pa.record_batch([pa.array(containers, pa.string()), *batch.columns], ["container", *batch.schema.names])

    return run


def _head_rows(heads: dict[str, int], below: list, ending: list) -> tuple[list[tuple], dict[str, int]]:
    """Rows of the heads, and each head's least conversation, from sums over the nodes just below."""
    nodes = {prefix: Node(len(prefix) // ID, words) for prefix, words in heads.items()}
    for r in below:
        node = nodes[r["head"]]
        node.add(r["least"], r["convs"])
        node.children, node.leaves, node.saved = r["children"], r["leaves"], r["saved"]
    for r in ending:
        nodes[r["path"]].add(r["least"], r["n_convs"])
        nodes[r["path"]].end_key = r["end_key"]
    for prefix in sorted(nodes, key=len, reverse=True):
        nodes[prefix].close()
        if prefix:
            nodes[prefix[:-ID]].take(nodes[prefix])
    least = {prefix: node.least for prefix, node in nodes.items()}
    return [node.row(least[prefix[:-ID]] if prefix else None, None) for prefix, node in nodes.items()], least


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, most_turns: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree of conversations, and where each conversation ends.

    A node is a distinct sequence of first turns (``role`` and ``text``, null ones empty); the
    root is the empty sequence. Its members are the conversations that begin with it.
    Nodes have ``conv_id`` (smallest member) and ``depth``, which name a node, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below or at it), ``saved_tokens`` (words that
    need not be processed again if every node below or at it is processed once) and ``end_key``,
    null where no conversation ends. The second table has ``conv_id`` and ``end_key``.

    Turns follow each other by ``turn``, null first, and equal ones in a fixed order.
    Turns without a ``conv_id`` belong to no conversation and are left out. ``conversations`` may
    name further ones that have no turns. A table without conversations has no nodes, not even a root.
    A container holds up to ``most_turns`` turns (a shard's equal share if not given), or one conversation.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    every = conversation_paths(turns, conversations).checkpoint()
    first = F.first("words").alias("words")
    paths = every.groupBy("path").agg(first, F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("least"), F.first("end_key").alias("end_key")).checkpoint()
    if most_turns is None:
        total = paths.agg(F.sum(F.length("path") / ID)).first()[0] or 0
        most_turns = max(1, int(total) // bucket_count(turns))
    heads = burst(paths, most_turns)

    columns = "path string, words array<int>, n_convs long, least long, end_key string"
    placed = paths.mapInArrow(_placed(frozenset(heads)), f"container string, {columns}")
    shards = placed.where("container is not null").repartition("container").sortWithinPartitions("path")
    swept = shards.mapInArrow(_swept, NODE_SCHEMA).checkpoint()
    if heads:
        below = swept.where("head is not null").groupBy("head").agg(
            F.min("conv_id").alias("least"), F.sum("n_convs").alias("convs"), F.count(F.lit(1)).alias("children"),
            F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"),
        )
        rows, least = _head_rows(heads, below.collect(), placed.where("container is null").collect())
        parents = F.broadcast(spark.createDataFrame(list(least.items()), "head string, above long"))
        inner = swept.join(parents, "head", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
        swept = inner.select(NODE_COLUMNS).union(spark.createDataFrame(rows, NODE_SCHEMA))
    return swept.drop("head"), every.select("conv_id", "end_key")
