"""Shards of near-equal bytes that never separate copies of a text.

Texts are ordered by a 64-bit hash, and the order is cut into contiguous
shards. What moves as one piece is a *group*: all texts whose hashes share the
leading ``GROUP_BITS`` bits, so equal texts always stay together and the
driver holds at most ``2 ** GROUP_BITS`` sizes, however large the corpus.

The cut minimises the largest shard: a binary search finds the smallest
capacity for which filling shards greedily in order needs no more shards than
asked for. Within that capacity each cut then goes to the group boundary
nearest to an even share of what is left, so the last shards are not left
short. Groups above an even share (a text copied into a third of all rows, say)
are put first in the order, each in a shard of its own, and the others are
divided among the remaining shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.corpus import read_table, text_or_empty
from rfmkit.operators.ranking import with_positions

#: Leading hash bits that texts of one group share: 65,536 groups at most.
GROUP_BITS = 16

#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity at which ``sizes``, kept in order and whole, fit into ``shards``."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fits(middle):
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Where each shard ends: ``shards`` ascending indexes into ``sizes``, the last its length.

    No shard exceeds the smallest feasible capacity. With fewer sizes than
    shards some shards are empty.
    """
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(sizes, shards)
    latest_start = [len(sizes)]
    for _ in range(shards - 1):
        latest_start.append(bisect_left(ends, ends[latest_start[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        first, last = max(at, latest_start[left - 1]), bisect_right(ends, ends[at] + capacity) - 1
        even = ends[at] + (ends[-1] - ends[at]) / left
        after = bisect_left(ends, even)
        nearest = after if after == 0 or ends[after] - even <= even - ends[after - 1] else after - 1
        at = min(max(nearest, first), last)
        cuts.append(at)
    return [*cuts, len(sizes)]


def place_groups(groups: Sequence[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards for ``(group, size)`` pairs in group order.

    Returns the groups above an even share with their shards, and for each
    remaining shard but the last the first group that lies beyond it.
    """
    large: dict[int, int] = {}
    rest = sorted(groups)
    for group, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        total = sum(s for _, s in rest)
        if shards - len(large) < 2 or size * (shards - len(large)) <= total:
            break
        large[group] = len(large)
        rest.remove((group, size))
    cuts = contiguous_cuts([s for _, s in rest], shards - len(large))
    beyond = 1 << GROUP_BITS
    return large, [rest[c][0] if c < len(rest) else beyond for c in cuts[:-1]]


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Each document's ``shard`` (from 0) and ``slot`` (its place there, from 0, gapless).

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as empty. Repeated rows each get a slot; null ids come first among equal
    texts. An empty table gives no rows.
    """
    text = text_or_empty()
    digest = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_order"),
    ).withColumn("_group", F.shiftrightunsigned("_order", 64 - GROUP_BITS))
    sizes = digest.groupBy("_group").agg(F.sum("size").alias("size")).collect()
    large, firsts = place_groups([(r["_group"], r["size"]) for r in sizes], shards)

    shard = F.lit(len(large))
    for first in firsts:
        shard = shard + (F.col("_group") >= first).cast("int")
    for group, own in large.items():
        shard = F.when(F.col("_group") == group, own).otherwise(shard)
    placed = digest.withColumn("shard", shard.cast("int")).drop("_group")
    order = [F.col(c).asc_nulls_first() for c in ("_order", "doc_id", "text_crc32", "size")]
    return with_positions(placed, order, ["shard"], "slot", "_n").drop("_order", "_n")


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
