"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

Every shingle of a document is the source of a random sequence of points in time,
each of which falls on one of ``REGISTERS`` registers. A register keeps the earliest
point, cut to an exponentially spaced grid. Registers of a union are the maxima
of the parts' registers, and two documents agree in a register about as often as
they share shingles. Bands of registers name candidate pairs, the registers'
joint likelihood estimates a pair's similarity, and the sets decide.

Documents with equal sets count as one throughout. In a bucket of candidates each
set is first compared with the *centre*, the one that shares its buckets with the
most others, which links most groups of near copies with one comparison a member.
Sets that are still apart may be alike among themselves. Each is then told by where
it differs from what most sets around its centre have: two sets are alike only if they
share many of these differences, and so at least one of the rarest, which few others have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from rfmkit.llm.corpus import read_table
from rfmkit.session import checkpoint_dir

BANDS, BAND_REGISTERS = 20, 4
REGISTERS = BANDS * BAND_REGISTERS

#: Ratio of neighbouring grid points.
BASE = 1.02

#: A pair is confirmed on full sets if its estimate is at most so far below the threshold.
ESTIMATE_MARGIN = 0.2

#: Sets, at most, that tell what most sets of a group have. Others only cost more comparisons, the links are the same.
ASKED = 32

#: Rounds that join sets to their centres' groups before the rest is compared.
FIRST_ROUNDS = 2

REMEMBERED_WORDS = 1_000_000

SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest binary, registers binary"
SET_SCHEMA = "digest binary, shingles binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set of distinct 64-bit hashes, which must not be empty."""
    earliest = np.full(REGISTERS, np.inf)
    state, time = shingles, np.zeros(len(shingles))
    while len(state):
        state = _mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-(state >> np.uint64(11)).astype(float) / (1 << 53))
        np.minimum.at(earliest, (_mixed(state) % np.uint64(REGISTERS)).astype(int), time)
        going = time < earliest.max()
        state, time = state[going], time[going]
    return np.floor(1 - np.log(earliest) / np.log(BASE)).astype("<i2")


def _shingler(width: int) -> Callable[[str | None], np.ndarray]:
    """A function from a text to the ascending hashes of its distinct shingles."""
    known: dict[bytes, int] = {}

    def word_hashes(words: list[bytes]) -> np.ndarray:
        try:
            return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            known.update((w, xxhash.xxh3_64_intdigest(w)) for w in words if w not in known)
            return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def shingles(text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # both for ASCII only
        if not words:
            return np.empty(0, np.uint64)
        hashes, size = word_hashes(words), min(width, len(words))
        joined = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            joined = _mixed(joined * np.uint64(31) + hashes[k : k + len(joined)])
        return np.unique(joined)

    return shingles


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles_of = _shingler(width)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingles_of(text.as_py())
                found = (xxhash.xxh3_128_digest(shingles.tobytes()), set_sketch(shingles).tobytes()) if len(shingles) else (None, None)
                rows.append((len(shingles), *found))
            columns = list(zip(*rows)) or [()] * 3
            made = map(pa.array, columns, (pa.int64(), pa.binary(), pa.binary()))
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], *made], ["doc_id", "text_hash", "n_shingles", "digest", "registers"])

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles_of = _shingler(width)
        for batch in batches:
            sets = [shingles_of(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.record_batch([batch["digest"].cast(pa.binary()), pa.array(sets, pa.binary())], ["digest", "shingles"])

    return run


@F.pandas_udf(ArrayType(LongType()))
def differences(x: pd.Series, y: pd.Series) -> pd.Series:
    """The shingles that only one of two sets has."""
    sets = zip(x, y)
    return pd.Series([np.setxor1d(np.frombuffer(p, np.int64), np.frombuffer(q, np.int64), assume_unique=True) for p, q in sets], dtype=object)


@F.pandas_udf(BinaryType())
def usual(groups: pd.Series) -> pd.Series:
    """The shingles that more than half of a few sets have."""

    def most(sets: np.ndarray) -> bytes:
        shingles, n = np.unique(np.concatenate([np.frombuffer(s, np.uint64) for s in sets]), return_counts=True)
        return shingles[2 * n > len(sets)].tobytes()

    return pd.Series([most(sets) for sets in groups], dtype=object)


@F.pandas_udf(DoubleType())
def estimate(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    """Jaccard similarity that makes two sketches' registers likeliest, given the set sizes.

    With shares ``u`` and ``v`` of the union in either set alone, a register is
    higher in one sketch with a probability that grows with that share; the
    likelihood is evaluated on a grid of similarities.
    """
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = (np.frombuffer(b"".join(s), "<i2").reshape(len(s), REGISTERS) for s in (a, b))
    higher, lower = (x > y).sum(axis=1), (x < y).sum(axis=1)
    grid = np.linspace(0, 1, 201)[:, None]
    total = (n_a + n_b).to_numpy(float)
    share = n_a.to_numpy(float) / total
    alone_a = np.clip(share * (1 + grid) - grid, 1e-6, None)
    alone_b = np.clip((1 - share) * (1 + grid) - grid, 1e-6, None)
    shift = lambda alone: np.clip(-np.log(1 - np.clip(alone, 0, 1 - 1e-9) * (1 - 1 / BASE)) / np.log(BASE), 1e-9, 1)
    up, down = shift(alone_a), shift(alone_b)
    same = np.clip(1 - up - down, 1e-9, 1)
    likelihood = higher * np.log(up) + lower * np.log(down) + (REGISTERS - higher - lower) * np.log(same)
    return pd.Series(grid[likelihood.argmax(axis=0), 0])


def _alike(pairs: DataFrame, full: DataFrame, percent: int, sketches: DataFrame | None = None) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) of set digests whose similarity is ``percent`` or more.

    With ``sketches``, full sets are fetched only for pairs that these find likely.
    """

    @F.pandas_udf("long")
    def common(x: pd.Series, y: pd.Series) -> pd.Series:
        sets = zip(x, y)
        return pd.Series([len(np.intersect1d(np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64), assume_unique=True)) for p, q in sets], dtype="int64")

    if sketches is not None:
        sketched = pairs.join(sketches.toDF("a", "n_a", "r_a"), "a").join(sketches.toDF("b", "n_b", "r_b"), "b")
        sized = sketched.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        pairs = sized.where(estimate("r_a", "r_b", "n_a", "n_b") >= percent / 100 - ESTIMATE_MARGIN).select("a", "b")
    counted = pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b")
    counted = counted.select("a", "b", ((F.length("x") + F.length("y")) / 8).cast("long").alias("n"), common("x", "y").alias("n_common"))
    return counted.where(F.col("n_common") * 100 >= (F.col("n") - F.col("n_common")) * percent).select("a", "b")


def _buckets(sets: DataFrame) -> DataFrame:
    """Each ``bucket`` of two sets or more with its ``digest``s, their number ``size`` and the ``centre`` among them."""
    size = 2 * BAND_REGISTERS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * size + 1, F.lit(size))),
    )
    placed = sets.select("digest", F.explode(bands).alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = placed.join(sizes, "bucket").checkpoint()
    company = shared.groupBy("digest").agg(F.sum("size").alias("company"))
    centres = shared.join(company, "digest").groupBy("bucket").agg(F.max(F.struct("company", "digest")).alias("most"))
    return shared.join(centres.select("bucket", F.col("most.digest").alias("centre")), "bucket").checkpoint()


def _pairs_apart(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that link all ``members`` around one ``main`` group that are alike but not of one group.

    ``members`` have a ``digest`` and their group ``own``. Sets of ``n`` and ``m``
    shingles are alike if they differ in at most ``(n + m) * (100 - percent) / (100 + percent)``.
    They differ in what either has in ``unlike``, its differences from the usual set
    around ``main``, and the other has not.
    """
    more, less = 100 + percent, 100 - percent
    asked = members.groupBy("main", F.pmod(F.hash("digest"), F.lit(ASKED))).agg(F.min("digest").alias("digest"))
    models = asked.join(full, "digest").groupBy("main").agg(F.collect_list("shingles").alias("sets")).select("main", usual("sets").alias("x"))
    both = members.join(models, "main").join(full.toDF("digest", "y"), "digest")
    told = both.select("main", "digest", "own", (F.length("y") / 8).cast("long").alias("n"), differences("x", "y").alias("unlike"))
    told = told.withColumn("n_unlike", F.size("unlike").cast("long")).checkpoint()

    # Sets so near the usual one that they are alike whatever they share: all such pairs meet in the nearest set.
    gap = F.col("n_unlike") * more - F.col("n") * less
    nearest = told.groupBy("main").agg(F.min(F.struct(gap.alias("gap"), "digest", "own")).alias("nearest"))
    close = told.join(nearest, "main").where((gap + F.col("nearest.gap") <= 0) & (F.col("own") != F.col("nearest.own")))

    # Others share a difference. The rarest one they share has a low place in both, as many must follow it.
    # Their rows are many, so short hashes stand for the set and for the difference, each together with the group.
    # Differences of one set alone come first in its order; they are counted, not kept.
    told = told.withColumn("member", F.xxhash64("main", "digest"))
    items = told.select("member", "main", F.explode("unlike").alias("item")).select("member", F.xxhash64("main", "item").alias("item"))
    holders = items.groupBy("item").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    own_items = Window.partitionBy("member")
    places = items.join(holders, "item").select(
        "member", "item", (F.row_number().over(own_items.orderBy("holders", "item")) - 1 - F.count(F.lit(1)).over(own_items)).alias("from_last")
    )
    ranked = places.join(told.drop("unlike"), "member").withColumn("place", F.col("n_unlike") + F.col("from_last"))
    ranked = ranked.where(F.col("place") * percent <= F.col("n") * less).select("item", "place", "digest", "own", "main", "n", "n_unlike").checkpoint()
    x, y = ranked.where("own <> main").alias("x"), ranked.alias("y")
    spare = (F.col("x.n") + F.col("y.n")) * less
    ahead = (F.col("x.n_unlike") - F.col("y.n_unlike")) * more
    shared = x.join(
        y,
        (F.col("x.item") == F.col("y.item")) & (F.col("x.own") != F.col("y.own"))
        & ((F.col("y.own") == F.col("y.main")) | (F.col("x.digest") < F.col("y.digest")))
        & (F.col("x.place") * 2 * more <= spare + ahead) & (F.col("y.place") * 2 * more <= spare - ahead),
    )
    found = close.select("digest", "nearest.digest").union(shared.select("x.digest", "y.digest")).toDF("p", "q")
    return found.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct()


def _components(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Each set (``node``) with the least ``label`` of those linked with it by a similarity of ``percent`` or more."""
    shared = _buckets(sets)
    wanted = sets.join(shared.select("digest").distinct(), "digest")
    sources = wanted.select("digest", F.col("source.doc_id").alias("_id"), F.col("source.text_hash").alias("_hash"))
    texts = docs.join(sources, (F.col("doc_id") == F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    full = texts.select("digest", "text").mapInArrow(_full_sets(width), SET_SCHEMA).dropDuplicates(["digest"]).checkpoint()
    sketches = sets.select("digest", "n_shingles", "registers")

    near_centre = shared.where("digest <> centre").select(F.col("centre").alias("a"), F.col("digest").alias("b")).distinct()
    links = _alike(near_centre, full, percent, sketches).checkpoint()

    group = connected(links, sets.select(F.col("digest").alias("node"), "label"), FIRST_ROUNDS).checkpoint()
    others = shared.where("size > 2 and digest <> centre")
    grouped = others.join(group.toDF("digest", "own"), "digest").join(group.toDF("centre", "main"), "centre").select("bucket", "digest", "own", "main").checkpoint()
    open_buckets = grouped.where("own <> main").select("bucket").distinct()
    members = grouped.join(open_buckets, "bucket", "left_semi").select("main", "digest", "own").distinct()
    return connected(links.union(_alike(_pairs_apart(members, full, percent), full, percent)), group)


def connected(links: DataFrame, nodes: DataFrame, rounds: int | None = None) -> DataFrame:
    """``nodes`` (``node``, ``label``) with the least label reachable over ``links`` (``a``, ``b``).

    Nodes of equal label count as linked. Each round, nodes take their neighbours'
    least label, then the least that nodes first labelled so have; rounds end when
    nothing changes. After ``rounds`` rounds, if given, labels are reachable but may not be the least.
    """
    ends = [F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x in "ab" for y in "ab"]  # each node is its own neighbour too
    both = links.select(F.inline(F.array(*ends))).distinct().join(nodes.withColumnRenamed("label", "first"), "node").checkpoint()
    state = both.where("node = other").select("node", F.col("first").alias("label"))
    done = 0
    while True:
        seen = both.join(state.toDF("other", "near"), "other").groupBy("node")
        old = F.max(F.when(F.col("node") == F.col("other"), F.col("near")))
        step = seen.agg(F.min("first").alias("first"), F.min("near").alias("label"), old.alias("old"))
        ahead = step.groupBy(F.col("first").alias("label")).agg(F.min("label").alias("ahead"))
        new = step.join(ahead, "label").select("node", "first", F.least("label", "ahead").alias("label"), "old").checkpoint()
        done += 1
        if done == rounds or new.where("label <> old").isEmpty():
            break
        state = new.select("node", "label")
    least = new.groupBy(F.col("first").alias("label")).agg(F.min("label").alias("least"))
    return nodes.join(least, "label", "left").select("node", F.coalesce("least", "label").alias("label"))


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` and ``kept``.

    Words are lower-cased for A-Z and separated by ASCII blanks; a document's set
    holds its distinct shingles of ``width`` words. Documents are linked when 100
    times the intersection is at least ``percent`` times the union;
    ``component_id`` is the least ``doc_id`` reachable, and that document is kept.
    Texts without words (null ones too) are linked with nothing. Rows that share
    an id share a component. Rows with a null id take the component of an equal
    text that has an id, else a null one, and are kept only in the latter case.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = texts.mapInArrow(_sketches(width), SKETCH_SCHEMA).checkpoint()
    members = sketched.select("doc_id", "n_shingles", "digest")
    source = F.min(F.struct("doc_id", "text_hash")).alias("source")
    known = sketched.where("digest is not null and doc_id is not null").groupBy("digest")
    sets = known.agg(F.min("n_shingles").alias("n_shingles"), F.min("registers").alias("registers"), F.min("doc_id").alias("label"), source).checkpoint()
    labels = _components(texts, sets, width, percent).toDF("digest", "least")
    component = F.coalesce("least", "doc_id")
    return members.join(labels, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
