"""Spelling variants: words one edit apart, each led to its most frequent form.

Comparing a vocabulary with all one-edit neighbours of its words over the full
alphabet would make thousands of strings a word. Here every letter is reduced to one
of ``SYMBOLS`` symbols first. A word's full neighbourhood (nothing, a deletion, a
replacement or an insertion changed) is made from the reduced word, joined with the
reduced vocabulary, and what meets there is compared in its original letters.

Most neighbours stand for no word at all. A bitmap of fixed size marks the reduced
words that exist, so that these never leave their task. It only saves work: with a
vocabulary far beyond its size more neighbours are joined, and the result is the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.llm.corpus import text_or_empty
from rfmkit.session import checkpoint_dir

SYMBOLS = 8

#: Bits of the map of reduced words, 16 MB in all, in pieces of the size that Spark's bitmaps have.
MAP_BITS, PIECE_BITS = 1 << 27, 1 << 15

#: Words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000

#: Keys that are made at a time.
KEYS_AT_ONCE = 1 << 18

#: Each byte of a Latin-1 text as part of a word (A to Z in lower case) or as a blank.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)


def words_of(text: str) -> list[bytes]:
    """The runs of Latin letters (``A-Z``, ``a-z``, ``\\u00C0-\\u00FF``) of a text, in Latin-1, A to Z in lower case."""
    return text.encode("latin-1", "replace").translate(WORD_BYTES).split()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def packed() -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in found], pa.string())
        return pa.record_batch([words, pa.array(list(found.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            found.update(words_of(text.as_py()))
            if len(found) >= COUNTED_WORDS:
                yield packed()
                found.clear()
    if found:
        yield packed()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts; null texts have none."""
    return docs.select(text_or_empty().alias("text")).mapInArrow(_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


POWER = 0x9E3779B97F4A7C15


def reduced_keys(letters: np.ndarray, neighbours: bool) -> np.ndarray:
    """Keys of the reduced forms of words of one length, one row a word.

    ``letters`` holds code points, one word a row. With ``neighbours`` a row has the
    keys of the full one-edit neighbourhood and of the word itself. Keys may repeat.
    """
    count, length = letters.shape
    symbols = (letters % SYMBOLS + 1).astype(np.uint64)
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(length + 1, POWER, np.uint64)))
    none = np.zeros((count, 1), np.uint64)
    # Sums over the letters before each place, and over those from it on, moved by -1, 0 or 1.
    before = np.hstack([none, np.cumsum(symbols * powers[:length], axis=1, dtype=np.uint64)])
    own = before[:, -1:]
    if not neighbours:
        return own
    later = np.hstack([none, np.cumsum(symbols * powers[1 : length + 1], axis=1, dtype=np.uint64)])
    earlier = np.hstack([none, none, np.cumsum(symbols[:, 1:] * powers[: length - 1], axis=1, dtype=np.uint64)])
    deleted = before[:, :-1] + earlier[:, -1:] - earlier[:, 1:]
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    replaced = (own - symbols * powers[:length])[:, :, None] + powers[:length, None] * every
    inserted = (before + later[:, -1:] - later)[:, :, None] + powers[: length + 1, None] * every
    return np.hstack([own, deleted, replaced.reshape(count, -1), inserted.reshape(count, -1)])


def map_bit(keys: np.ndarray) -> np.ndarray:
    """The bit that stands for a key in the map of reduced words."""
    return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(37)).astype(np.int64)


def _blocks(words: list[str], row_keys: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(places in words, letters)`` for words of equal length, few enough at a time."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        size = max(1, KEYS_AT_ONCE // (row_keys * int(length) + row_keys))
        for i in range(0, len(places), size):
            own = places[i : i + size]
            yield own, np.frombuffer("".join(words[p] for p in own).encode("utf-32-le"), np.uint32).reshape(len(own), -1)


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros(len(batch), np.uint64)
        for places, letters in _blocks(batch["word"].to_pylist(), 1):
            keys[places] = reduced_keys(letters, neighbours=False)[:, 0]
        columns = [pa.array(keys.view(np.int64)), pa.array(map_bit(keys)), batch["word"], batch["n"]]
        yield pa.record_batch(columns, ["key", "bit", "word", "n"])


def _neighbourhoods(exists):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(exists.value, np.uint8)
        for batch in batches:
            for places, letters in _blocks(batch["word"].to_pylist(), 2 * SYMBOLS + 1):
                keys = np.sort(reduced_keys(letters, neighbours=True), axis=1)
                bits = map_bit(keys)
                wanted = marks[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1
                wanted[:, 1:] &= keys[:, 1:] != keys[:, :-1]
                rows, _ = np.nonzero(wanted)
                words = batch["word"].take(pa.array(places[rows]))
                yield pa.record_batch([pa.array(keys[wanted].view(np.int64)), words], ["key", "word"])

    return run


def _existing(reduced: DataFrame) -> bytes:
    """The map of reduced words: one bit for each that occurs."""
    pieces = reduced.groupBy(F.floor(F.col("bit") / PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(F.col("bit") % PIECE_BITS).alias("bits"))
    marks = bytearray(MAP_BITS // 8)
    for row in pieces.collect():
        start = row["piece"] * PIECE_BITS // 8
        marks[start : start + PIECE_BITS // 8] = row["bits"]
    return bytes(marks)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all pairs of words that one edit sets apart, either way round."""
    spark = vocabulary.sparkSession
    reduced = vocabulary.mapInArrow(_reduced, "key long, bit long, word string, n long")
    exists = spark.sparkContext.broadcast(_existing(reduced))
    around = vocabulary.select("word").mapInArrow(_neighbourhoods(exists), "key long, word string")
    met = around.join(reduced.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that ``word`` leads to over ``forms`` (``word``, ``form``).

    Each round doubles the steps that a word has gone. Forms must not lead in circles.
    """
    state = forms.toDF("word", "root").checkpoint()
    while True:
        ahead = state.toDF("root", "ahead")
        state = state.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")).checkpoint()
        if state.where("moved").isEmpty():
            return state.drop("moved")
        state = state.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts with the form that each is most likely a variant of.

    Words are runs of Latin letters, A to Z in lower case, of at least ``least_length``
    letters and with ``least_count`` occurrences. Two words are near if one inserted,
    deleted or replaced letter sets them apart. A word's ``form`` is its most frequent near
    word (of equally frequent ones the first in code-point order), if that is at least
    ``ratio`` times (more than once) as frequent as the word; else it is null. ``root`` is the
    last word that forms lead to, and the word itself where it has no form. Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Null and empty texts have no
    words, and a text that comes in several rows counts each time.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    checkpoint_dir(docs.sparkSession)
    counted = word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)).checkpoint()
    nearest = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), nearest)
    strong = -F.col("best.order") >= ratio * F.col("n")
    known = counted.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(strong, F.col("best.form")).alias("form"),
        F.when(strong, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
