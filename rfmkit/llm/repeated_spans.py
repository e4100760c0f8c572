"""Spans that repeat earlier text, by a distributed merge sort of text suffixes.

Comparing every suffix of a corpus would move each byte a hundred times. Suffixes
are therefore taken at *anchors*: of each window of ``WINDOW`` bytes, the place
whose next ``GRAM`` bytes have the least hash. Equal windows have equal anchors, so
the anchors' suffixes, each with the bytes before it that its windows cover, tell
of every repeated window.

Tasks sort the suffixes of their texts into runs, cut the runs at common splitters
and exchange them front-coded: each string is stored as the length of the prefix
that it shares with the one before, and the rest. A loser tree merges the runs of
a range. It keeps how long a prefix each string shares with the last one put out,
and a comparison begins behind that prefix. Neighbours in the merged order then
show which strings, and which windows in them, have occurred before.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.corpus import bucket_count, read_table, text_or_empty

WINDOW, GRAM = 100, 32

#: A task closes a run after so many bytes of text.
RUN_BYTES = 16 << 20

#: Texts that set the splitters; they only balance the ranges.
SPLITTER_TEXTS = 1_000

#: Stands for a null id, which comes last.
NO_ID = (1 << 63) - 1

RUN_SCHEMA = "range int, run binary, doc_id long, text_hash long, start int, end int"
SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int"

Origin = tuple[int, int, int]


def anchored_strings(data: bytes) -> Iterator[tuple[bytes, int]]:
    """``(string, start)`` for each anchor of a text.

    The string is the suffix from the anchor as far as its windows reach, then
    the bytes of those windows before the anchor, then how many those are.
    """
    n = len(data)
    if n < WINDOW:
        return
    h = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < GRAM:
        h = (h[:-width] ^ h[:-width] >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + h[width:]
        width *= 2
    h = (h ^ h >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    least = h & np.uint64(0xFFFFFFFF00000000) | np.arange(len(h), dtype=np.uint64)
    places, width = WINDOW - GRAM + 1, 1
    while 2 * width <= places:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if places > width:
        least = np.minimum(least[: width - places], least[places - width :])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    ends = np.append(starts[1:], len(anchors)) - 1 + WINDOW
    for start, anchor, end in zip(starts.tolist(), anchors[starts].tolist(), ends.tolist()):
        yield data[anchor:end] + data[start:anchor] + bytes((anchor - start,)), start


def pack_run(strings: list[bytes], origins: list[Origin]) -> bytes:
    """A sorted run, front-coded and compressed."""
    lengths = np.array([len(s) for s in strings], np.uint8)
    letters = np.array(strings, f"S{lengths.max()}").view(np.uint8).reshape(len(strings), -1)
    differ = letters[1:] != letters[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), letters.shape[1])
    shared = np.append(0, np.minimum(shared, np.minimum(lengths[1:], lengths[:-1]))).astype(np.uint8)
    column = np.arange(letters.shape[1])
    rest = letters[(column >= shared[:, None]) & (column < lengths[:, None])]
    docs, at = np.unique(np.array([o[:2] for o in origins], "<i8"), axis=0, return_inverse=True)
    parts = [np.array([len(strings), len(docs)], "<i8"), docs, at.astype("<i4"), np.array([o[2] for o in origins], "<i4"), shared, lengths, rest]
    return zstandard.compress(b"".join(p.tobytes() for p in parts), 3)


def unpack_run(packed: bytes) -> Iterator[tuple[bytes, int, Origin]]:
    """``(string, prefix shared with the one before, origin)`` of a packed run."""
    data = zstandard.decompress(packed)
    n, n_docs = np.frombuffer(data, "<i8", 2)
    docs = np.frombuffer(data, "<i8", 2 * n_docs, 16).reshape(-1, 2).tolist()
    place = 16 + 16 * n_docs
    at, starts = (np.frombuffer(data, "<i4", n, place + 4 * n * k).tolist() for k in (0, 1))
    shared, lengths = (np.frombuffer(data, np.uint8, n, place + 8 * n + n * k).tolist() for k in (0, 1))
    place, last = int(place + 10 * n), b""
    for i, start, prefix, length in zip(at, starts, shared, lengths):
        last = last[:prefix] + data[place : place + length - prefix]
        place += length - prefix
        yield last, prefix, (*docs[i], start)


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    while known < end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, end)


def merge_runs(runs: list[Iterator[tuple[bytes, int, Origin]]]) -> Iterator[tuple[bytes, int, Origin]]:
    """Merge sorted runs; yields strings with the prefix each shares with the one before.

    Inner nodes of the tree hold losers. A contender carries the length of the
    prefix that it shares with the last winner: the longer one's string is the
    smaller, and only equal ones are compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (size - len(runs))
    prefix = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix becomes that shared with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (a, b) if y is None else (b, a)
        if prefix[a] != prefix[b]:
            return (a, b) if prefix[a] > prefix[b] else (b, a)
        common = shared_prefix(x[0], y[0], prefix[a])
        winner, loser = (a, b) if x[0][common:] <= y[0][common:] else (b, a)
        prefix[loser] = common
        return winner, loser

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while (head := heads[winner]) is not None:
        yield head[0], prefix[winner], head[2]
        heads[winner] = following = next(runs[winner], None)
        prefix[winner] = following[1] if following else 0
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(merged: Iterator[tuple[bytes, int, Origin]]) -> Iterator[tuple[int, int, int, int]]:
    """``(doc_id, text_hash, start, end)`` of windows that occur earlier, from merged strings."""
    group, number = [], 0

    def numbered() -> Iterator[tuple[int, bytes, Origin]]:
        nonlocal number
        for string, prefix, origin in merged:
            number += prefix < GRAM
            yield number, string, origin

    for _, rows in groupby(numbered(), lambda row: row[0]):
        first: dict[bytes, Origin] = {}
        for _, string, origin in rows:
            known = first.get(string)
            if origin == known:  # the same place of a document that came in several rows
                continue
            if known is None or origin < known:
                first[string], origin = origin, known
            if origin is not None:
                yield *origin, origin[2] + len(string) - 1
        if len(first) < 2:
            continue
        # Strings that differ may still share windows; equal ones have the anchor at the same place.
        group = [(s[len(s) - 1 - s[-1] : -1] + s[: len(s) - 1 - s[-1]], s[-1], o) for s, o in first.items()]
        for before in range(WINDOW - GRAM + 1):
            earliest: dict[bytes, Origin] = {}
            own = []
            for text, anchor, (doc, text_hash, start) in group:
                i = anchor - before
                if 0 <= i <= len(text) - WINDOW:
                    window, origin = text[i : i + WINDOW], (doc, text_hash, start + i)
                    own.append((window, origin))
                    if window not in earliest or origin < earliest[window]:
                        earliest[window] = origin
            yield from ((*o, o[2] + WINDOW) for w, o in own if earliest[w] != o)


def joined_spans(spans: Iterable[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The spans with those of one text that touch or overlap made one."""
    joined: list[tuple[int, int, int, int]] = []
    for doc, text_hash, start, end in sorted(spans):
        if joined and joined[-1][:2] == (doc, text_hash) and start <= joined[-1][3]:
            joined[-1] = (*joined[-1][:3], max(end, joined[-1][3]))
        else:
            joined.append((doc, text_hash, start, end))
    return joined


def _span_batch(spans: list[tuple[int, int, int, int]]) -> dict[str, pa.Array]:
    columns = list(zip(*spans)) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return dict(zip(("doc_id", "text_hash", "start", "end"), map(pa.array, columns, kinds)))


def _runs(splitters: list[bytes]):
    def close(rows: list[tuple[bytes, Origin]]) -> Iterator[pa.RecordBatch]:
        rows.sort()
        kept, spans = [], []
        for string, same in groupby(rows, lambda r: r[0]):
            kept.append(earliest := next(same))
            spans += [(*o, o[2] + len(string) - 1) for _, o in same if o != earliest[1]]  # repeats within the run
        spans = joined_spans(spans)
        runs = [
            (part, pack_run([s for s, _ in own], [o for _, o in own]))
            for part, same in groupby(kept, lambda r: bisect_right(splitters, r[0][:GRAM]))
            for own in [list(same)]
        ]
        own = _span_batch(spans)
        # Spans found here travel with the runs, to any range, so that the runs need not be stored to be read twice.
        dealt = pa.array([text_hash % (len(splitters) + 1) for _, text_hash, _, _ in spans], pa.int32())
        yield pa.record_batch({"range": dealt, "run": pa.nulls(len(spans), pa.binary())} | own)
        empty = {k: pa.nulls(len(runs), v.type) for k, v in own.items()}
        yield pa.record_batch({"range": pa.array([r[0] for r in runs], pa.int32()), "run": pa.array([r[1] for r in runs], pa.binary())} | empty)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for doc, text_hash, text in zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]):
                data = text.as_py().encode()
                rows += [(s, (doc, text_hash, start)) for s, start in anchored_strings(data)]
                held += len(data)
                if held >= RUN_BYTES:
                    yield from close(rows)
                    rows, held = [], 0
        if rows:
            yield from close(rows)

    return run


def _merged(group: pa.Table) -> pa.Table:
    is_run = pc.is_valid(group["run"])
    runs = [unpack_run(r.as_py()) for r in group["run"].filter(is_run)]
    found = pa.table(_span_batch(joined_spans(repeated_windows(merge_runs(runs)))))
    return pa.concat_tables([found, group.filter(pc.invert(is_run)).select(found.column_names).cast(found.schema)])


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data, joined = text.as_py().encode(), []
            for span in spans.as_py() or ():
                if joined and span["start"] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], span["end"])
                else:
                    joined.append([span["start"], span["end"]])
            edges = [0, *(e for s in joined for e in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(joined), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.record_batch([batch["doc_id"], *map(pa.array, columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of ``WINDOW``-byte strings that also start earlier.

    Earlier means a smaller ``doc_id``, or the same document further ahead. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``
    (the bytes that are left). Null texts are empty; documents without an id come
    last; rows that share an id follow each other by their texts' hashes, and rows
    equal in both count as one document.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    keyed = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    sample = keyed.select("text", "text_hash").orderBy("text_hash").limit(SPLITTER_TEXTS).select(F.substring("text", 1, 5_000).alias("text"))
    grams = sorted({s[:GRAM] for r in sample.collect() for s, _ in anchored_strings(r["text"].encode())})
    ranges = bucket_count(docs)
    splitters = sorted({grams[i * len(grams) // ranges] for i in range(1, ranges)}) if grams else []

    # Rows with id and text equal have the same origins, and a place is no repeat of itself.
    spans = keyed.mapInArrow(_runs(splitters), RUN_SCHEMA).groupBy("range").applyInArrow(_merged, SPAN_SCHEMA)
    by_document = spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    joined = keyed.join(by_document, ["doc_id", "text_hash"], "left")
    ids = joined.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", "spans")
    return ids.mapInArrow(_without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeated spans."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
