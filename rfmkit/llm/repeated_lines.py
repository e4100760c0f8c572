"""Lines that recur across documents: which of its lines each document keeps.

Licence texts, menus and footers stand in many documents. Every long line becomes a
row of its hash, its document and its place. The rows are dealt out by ranges of
hash and document, so that even a line that every document holds spreads over many
tasks, and are sorted within each range. A task then streams its range: of each run
of equal hashes the first document (the latest one) keeps the line and the others
lose it. Only the first and the last run of a range can go on in another range.
Their rows stay open until the totals of those few hashes are known.

What leaves this step is no text, but a compressed bitmap for each document that
loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rfmkit.llm.corpus import read_table, text_or_empty
from rfmkit.session import checkpoint_dir

#: Shortest key that can be a repeat, in code points, and the documents that must hold it.
LEAST_LENGTH, LEAST_DOCUMENTS = 40, 5

#: Stands for a null id, which comes before all others.
NO_ID = -(1 << 63)

LINE_SCHEMA = "line binary, doc_id long, text_hash long, place int"
FOUND_SCHEMA = "line binary, doc_id long, text_hash long, place int, documents long"

#: Bytes that continue a code point in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))


def line_key(line: bytes) -> bytes:
    """The line without ASCII blanks at its ends and in lower case (A to Z only)."""
    return line.strip().lower()


def _long_lines(least_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, places = [], [], []
            for row, text in enumerate(batch["text"].cast(pa.binary())):
                for place, line in enumerate(text.as_py().split(b"\n")):
                    if len(line) >= least_length:
                        key = line_key(line)
                        if len(key) >= least_length and len(key.translate(None, CONTINUATION)) >= least_length:
                            hashes.append(xxhash.xxh3_128_digest(key))
                            rows.append(row)
                            places.append(place)
            at = pa.array(rows, pa.int64())
            owner = [batch[name].take(at) for name in ("doc_id", "text_hash")]
            yield pa.record_batch([pa.array(hashes, pa.binary()), *owner, pa.array(places, pa.int32())], ["line", "doc_id", "text_hash", "place"])

    return run


def _later_occurrences(least_documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stream rows sorted by line and descending document; yield the lines to drop.

    Rows with a ``line`` are open: they belong to the first or last run of the range.
    For each of those runs one row without a ``place`` gives the number of documents
    in this range and the latest of them.
    """

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(batch[i].to_pylist() for i in range(4))))
        unsure, total, first = [], None, True
        for line, run in groupby(rows, lambda row: row[0]):
            unsure, latest, last, documents = [], None, None, 0
            for _, doc, text_hash, place in run:
                if doc != last:
                    latest, last, documents = doc if latest is None else latest, doc, documents + 1
                if first:
                    yield line, doc, text_hash, place, None
                elif documents < least_documents:
                    unsure.append((line, doc, text_hash, place, None))
                else:
                    yield from ((None, *row[1:]) for row in unsure if row[1] != latest)
                    unsure = []
                    if doc != latest:
                        yield None, doc, text_hash, place, None
            total = (line, latest, None, None, documents)
            if first:
                yield total
                total, first = None, False
        if total:  # the last run may go on in the next range
            yield from unsure
            yield total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
        names = ("line", "doc_id", "text_hash", "place", "documents")
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            return pa.record_batch(list(map(pa.array, zip(*held), kinds)), names)

        for row in decided(batches):
            held.append(row)
            if len(held) == 10_000:
                yield packed()
                held = []
        if held:
            yield packed()

    return run


@F.pandas_udf(BinaryType())
def pack_bitmaps(dropped: pd.Series) -> pd.Series:
    """Compressed bitmaps with a 1 for each line that stays; lines behind a bitmap's end stay too."""

    def packed(places: np.ndarray) -> bytes:
        keep = np.ones(places.max() // 8 * 8 + 8, np.uint8)
        keep[places] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


def unpack_bitmap(packed: bytes | None, n_lines: int) -> np.ndarray:
    """One boolean for each of a text's lines: whether it stays."""
    keep = np.ones(n_lines, bool)
    if packed is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:n_lines]
        keep[: len(bits)] = bits
    return keep


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text and its hash, which tells rows with one id apart."""
    text = text_or_empty()
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def keep_bitmaps(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text_hash`` and the bitmap ``keep`` of each document that loses lines."""
    checkpoint_dir(docs.sparkSession)
    # Ranges are found from a sample, which reads the rows once more.
    lines = _keyed(docs).mapInArrow(_long_lines(least_length), LINE_SCHEMA).checkpoint()
    order = [F.col("line"), F.col("doc_id").desc()]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order, "text_hash", "place")
    found = ranges.mapInArrow(_later_occurrences(least_documents), FOUND_SCHEMA).checkpoint()

    decided = found.where("line is null")
    # Two runs of each range at most: their totals are as few as the ranges.
    totals = found.where("place is null").groupBy("line").agg(F.sum("documents").alias("total"), F.max("doc_id").alias("latest"))
    open_rows = found.where("line is not null and place is not null").drop("documents").join(totals, "line")
    dropped = decided.select("doc_id", "text_hash", "place").union(
        open_rows.where((F.col("total") >= least_documents) & (F.col("doc_id") != F.col("latest"))).select("doc_id", "text_hash", "place")
    )
    places = dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places"))
    return places.select("doc_id", "text_hash", pack_bitmaps("places").alias("keep"))


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, dropped, texts = [], [], []
        for text, keep in zip(batch["text"].cast(pa.binary()), batch["keep"]):
            lines = text.as_py().split(b"\n")
            stays = unpack_bitmap(keep.as_py(), len(lines))
            counts.append(len(lines))
            dropped.append(len(lines) - int(stays.sum()))
            texts.append(b"\n".join(line for line, stay in zip(lines, stays) if stay) if dropped[-1] else text.as_py())
        columns = [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary())]
        yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_lines", "n_dropped", "kept"])


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Each document without the lines that a later document also holds.

    Lines end at ``\\n``. Lines are equal if they are so without ASCII blanks at their
    ends and in lower case (A to Z only). Lines of at least ``least_length`` code
    points that ``least_documents`` documents hold go from all but the one with the
    largest ``doc_id``, which keeps all its copies. Returns ``doc_id``, ``n_lines`` (before),
    ``n_dropped`` and ``kept`` (the bytes of the text that is left), one row for each row of
    ``docs``. Null and empty texts have one empty line. Rows that share an id count
    as one document; rows without an id do too, and come before all others.
    """
    texts, bitmaps = _keyed(docs), keep_bitmaps(docs, least_length, least_documents)
    kept = texts.join(bitmaps, ["doc_id", "text_hash"], "left").select("doc_id", "text", "keep")
    out = kept.mapInArrow(_kept_lines, "doc_id long, n_lines long, n_dropped long, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeated lines, as a digest of the text."""
    left = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
