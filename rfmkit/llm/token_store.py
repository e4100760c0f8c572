"""Token ids of a corpus as one concatenated array with compact document boundaries.

A store is a folder of Parquet files. Each row is a *block*: the ids of a run of
documents in ascending ``doc_id`` order, joined into one array of fixed-width
little-endian integers, and the documents' end offsets in that array as an
Elias-Fano sequence (:class:`EliasFano`), about two bits a document plus the
logarithm of its mean length, where a table of 64-bit offsets takes 64. The
select structure returns the bounds of any document without decoding the others.

Block columns:

- ``part``, ``block``: place of the block in the store's order,
- ``ids``: the array, ``width`` bytes an id,
- ``n_docs``, ``n_ids``, and ``before``, the ids in earlier blocks of the part,
- ``low``, ``high``, ``low_bits``: the Elias-Fano sequence of end offsets,
- ``doc_ids``: the documents' ids, eight bytes each, with ``known`` telling
  null ids (0) from others (1).
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rfmkit.llm.corpus import bucket_count, read_table, text_or_empty
from rfmkit.session import checkpoint_dir

#: A block is closed once it holds so many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 20

#: Every ``SELECT_STEP``-th set bit's position is kept, for select.
SELECT_STEP = 256

#: A Python worker that remembers the ids of more distinct words than this starts afresh.
REMEMBERED_WORDS = 1_000_000

#: Letters that stay single letters when normalised, so that a sign behind them is a piece of its own.
PLAIN_LETTERS = frozenset(filter(str.isalpha, map(chr, range(256))))

BLOCK_SCHEMA = (
    "part int, block int, n_docs int, n_ids long, before long, width int, ids binary, "
    "low binary, high binary, low_bits int, doc_ids binary, known binary"
)


class EliasFano:
    """A non-decreasing sequence of integers below ``bound`` in near-minimal space.

    Each value's ``low_bits`` lowest bits are stored as they are; the rest,
    ``high``, is in unary: value ``i`` sets bit ``(value >> low_bits) + i``.
    """

    def __init__(self, low: bytes, high: bytes, low_bits: int, count: int):
        self.low_bits, self.count = low_bits, count
        self._low = np.frombuffer(low, np.uint8)
        self._high = np.frombuffer(high, np.uint8)
        ones = np.cumsum(np.bitwise_count(self._high), dtype=np.int64)
        wanted = np.arange(0, count, SELECT_STEP)
        #: The byte of ``high`` that holds each ``SELECT_STEP``-th set bit, and the set bits before it.
        self._byte = np.searchsorted(ones, wanted, side="right")
        self._before = np.where(self._byte > 0, ones[self._byte - 1], 0) if count else ones[:0]

    @staticmethod
    def build(values: np.ndarray, bound: int) -> tuple[bytes, bytes, int]:
        """``(low, high, low_bits)`` of ``values``, all at most ``bound``."""
        n = len(values)
        low_bits = max(0, int(bound // n).bit_length() - 1) if n else 0
        values = values.astype(np.int64)
        low = ((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
        high = np.zeros((bound >> low_bits) + n + 1, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        pack = lambda bits: np.packbits(bits.ravel(), bitorder="little").tobytes()
        return pack(low), pack(high), low_bits

    def select(self, i: int) -> int:
        """Value ``i``: from the nearest remembered set bit, count on to the ``i``-th."""
        at, seen = int(self._byte[i // SELECT_STEP]), int(self._before[i // SELECT_STEP])
        while True:
            bits = int(self._high[at])
            if seen + bits.bit_count() > i:
                break
            seen, at = seen + bits.bit_count(), at + 1
        for _ in range(i - seen):
            bits &= bits - 1
        high = at * 8 + (bits & -bits).bit_length() - 1 - i
        first = i * self.low_bits
        piece = int.from_bytes(self._low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | piece >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.count]
        low = np.unpackbits(self._low, bitorder="little")[: self.count * self.low_bits]
        low = low.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (ones - np.arange(self.count) << self.low_bits) + low.astype(np.int64)


class WordEncoder:
    """Encodes texts with a lower-case tokenizer that joins text neither across blanks nor letters with signs.

    Each distinct blank-separated word goes through the tokenizer once; a text's
    ids are those of its words, joined.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._signs = {s: array("I", self._tokenizer.encode(s, add_special_tokens=False).ids) for s in ("", ".", ",")}
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._starts = array("I"), array("q", [0])

    def _remember(self, word: str, ids: Iterable[int]) -> None:
        self._known[word] = len(self._known)
        self._ids.extend(ids)
        self._starts.append(len(self._ids))

    def _learn(self, words: set[str]) -> None:
        """Ids of new words: those of a known word in another case or with a sign behind it, or the tokenizer's."""
        new = []
        for word in words:
            stem = word[:1].lower() + word[1:] if "A" <= word[:1] <= "Z" else word
            sign = stem[-1:] if stem[-1:] in self._signs and stem[-2:-1] in PLAIN_LETTERS else ""
            known = self._known.get(stem[:-1] if sign else stem)
            if known is None:
                new.append(word)
            else:
                self._remember(word, self._ids[self._starts[known] : self._starts[known + 1]] + self._signs[sign])
        for word, encoding in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._remember(word, encoding.ids)

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        try:
            at = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        except KeyError:
            if len(self._known) > REMEMBERED_WORDS:
                self._forget()
            self._learn({w for w in words if w not in self._known})
            at = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        starts = np.frombuffer(self._starts, np.int64)
        first, n = starts[at], starts[at + 1] - starts[at]
        ends = np.cumsum(n)
        return np.frombuffer(self._ids or array("I", [0]), np.uint32)[np.repeat(first - ends + n, n) + np.arange(ends[-1])]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, which later tasks find with the words it has learnt."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return WordEncoder(tokenizer_json)


def _pack_blocks(tokenizer_json: str, end_id: int, width: int):
    """A function from sorted (part, doc_id, text) batches to block rows."""

    def block(part: int, number: int, docs: list[int | None], ids: list[np.ndarray], before: int) -> pa.RecordBatch:
        ends = np.cumsum([len(x) for x in ids])
        low, high, low_bits = EliasFano.build(ends, int(ends[-1]))
        row = {
            "part": part, "block": number, "n_docs": len(docs), "n_ids": int(ends[-1]), "before": before, "width": width,
            "ids": np.concatenate(ids).astype(f"<u{width}").tobytes(),
            "low": low, "high": high, "low_bits": low_bits,
            "doc_ids": np.array([d or 0 for d in docs], "<i8").tobytes(),
            "known": bytes(d is not None for d in docs),
        }
        types = {"n_ids": pa.int64(), "before": pa.int64(), **dict.fromkeys(("ids", "low", "high", "doc_ids", "known"), pa.binary())}
        return pa.record_batch({k: pa.array([v], types.get(k, pa.int32())) for k, v in row.items()})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer_json), np.array([end_id], np.uint32)
        docs, ids, held, before, number, part = [], [], 0, 0, 0, 0
        for batch in batches:
            for own, doc, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                part = own.as_py()
                docs.append(doc.as_py())
                ids.append(np.concatenate([encoder.encode(text.as_py()), end]))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield block(part, number, docs, ids, before)
                    docs, ids, held, before, number = [], [], 0, before + held, number + 1
        if docs:
            yield block(part, number, docs, ids, before)

    return pack


def write_store(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, vocabulary: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into a new store at ``folder``.

    ``end_id`` follows each document. A null text counts as empty, null ids come
    first, repeated rows are all kept (in the order of their texts' hashes), and
    other columns are ignored. An empty table makes a store without blocks.
    """
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    text = docs.select("doc_id", text_or_empty().alias("text"))
    ordered = (
        text.repartitionByRange(bucket_count(docs), F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    blocks = ordered.mapInArrow(_pack_blocks(tokenizer_json, end_id, width), BLOCK_SCHEMA)
    blocks.write.mode("errorifexists").parquet(folder)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = EliasFano(row["low"], row["high"], row["low_bits"], row["n_docs"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            known = np.frombuffer(row["known"], np.uint8) == 0
            yield pa.record_batch({
                "doc_id": pa.array(np.frombuffer(row["doc_ids"], "<i8"), pa.int64(), mask=known),
                "start": pa.array(starts + row["first"], pa.int64()),
                "n_tokens": pa.array(ends - starts, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
            })


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a store: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit integers).

    Only one sum for each part of the store reaches the driver.
    """
    blocks = spark.read.parquet(folder)
    parts = sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    starts, before = {}, 0
    for part, n in parts:
        starts[part] = before
        before += n
    base = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])[F.col("part")] if starts else F.lit(0)
    placed = blocks.withColumn("first", (base + F.col("before")).cast("long"))
    return placed.mapInArrow(_read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids to a new store in the shared checkpoint folder and read it back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = f"{checkpoint_dir(spark)}/token-store-{uuid.uuid4().hex}"
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    write_store(read_table(spark, tables_dir, "documents"), folder, tokenizer_json, 1, vocabulary)
    return read_store(spark, folder)
