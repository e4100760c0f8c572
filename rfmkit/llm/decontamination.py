"""Benchmark items that leak into training texts, found by BM25 and confirmed by overlap.

The test items are indexed, and so are their questions and answers if long enough to
tell on their own. Each word has a posting for every entry that holds it: its BM25
weight there. Entries stand in blocks, and each word also has its highest weight in a
block. Every passage of every text is a query. As in block-max WAND, the sum of a
passage's highest weights bounds what it can score on any entry of the block, and only
passages whose bound reaches a block's least threshold are scored entry by entry. A
passage that scores a set share of what the entry scores on itself is a candidate, and
the share of the entry's five-word shingles found there decides.

Passages are twice as long as the longest item and overlap by half, so every
copy of an item lies whole in one of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from rfmkit.llm.corpus import read_table
from rfmkit.session import checkpoint_dir

#: Shingles in words, and the share of an item's shingles that a passage must have.
SHINGLE_WORDS, LEAST_OVERLAP = 5, 0.8

#: A question or answer of so many words gives its item away without the other; shorter ones may be common phrases.
TELLING_WORDS = 13

#: Share of an item's score on itself that makes a passage a candidate. An item with
#: four fifths of its shingles left has at least as large a share of its words.
LEAST_SCORE = 0.6

BLOCK_ENTRIES = 16

#: Passages of a text that are scored entry by entry at once.
SCORED_PASSAGES = 64

#: Items indexed at once; more are taken in turns, each over all texts.
INDEXED_ITEMS = 5_000

K1, B = 1.2, 0.75

WORDS = re.compile(r"\w+").findall

HIT_SCHEMA = "doc_id long, item_id long, score double, overlap double, question_overlap double, answer_overlap double"


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words before and after the last line break, or else the last full stop inside the text."""
    text = text.lower().strip()
    question, _, answer = text.rpartition("\n" if "\n" in text else ". ")
    return WORDS(question), WORDS(answer)


class Postings:
    """Weights by word row and column, found for many words at once."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_rows: int):
        """From postings in ascending order of their rows."""
        self._first = np.searchsorted(rows, np.arange(n_rows + 1))
        self._columns, self._weights = columns, weights

    def sums(self, rows: np.ndarray, groups: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Sum of the weights of each group's words, by column."""
        first, n = self._first[rows], self._first[rows + 1] - self._first[rows]
        ends = np.cumsum(n)
        at = np.repeat(first - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)
        cells = np.repeat(groups, n) * shape[1] + self._columns[at]
        return np.bincount(cells, self._weights[at], shape[0] * shape[1]).reshape(shape)


class ItemIndex:
    """Inverted index of ``(item_id, text)`` pairs, their long questions and their long answers.

    ``holders`` tells in how many of all ``n_items`` items each word is, and
    ``mean_words`` how long they are on average, so that weights do not depend on
    which items are indexed together.
    """

    def __init__(self, items: list[tuple[int, str]], holders: dict[str, int], n_items: int, mean_words: float):
        entries = []
        for item, text in items:
            if words := WORDS(text.lower()):
                parts = question_and_answer(text)
                entries += [(words, item, parts)] + [(part, item, parts) for part in parts if TELLING_WORDS <= len(part) < len(words)]
        entries.sort(key=lambda entry: len(entry[0]))  # entries of like length have like thresholds
        self.entries = entries
        self.row_of: dict[str, int] = {}
        postings = []
        self.needed = np.zeros(len(entries))
        for j, (words, _, _) in enumerate(entries):
            for word, n in Counter(words).items():
                rarity = log1p((n_items - holders[word] + 0.5) / (holders[word] + 0.5))
                weight = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean_words))
                postings.append((self.row_of.setdefault(word, len(self.row_of)), j, weight))
                self.needed[j] += LEAST_SCORE * weight
        postings.sort()
        rows, columns = np.array([p[:2] for p in postings], np.int64).reshape(-1, 2).T
        weights = np.array([p[2] for p in postings])
        self.postings = Postings(rows, columns, weights, len(self.row_of))
        blocks = columns // BLOCK_ENTRIES
        new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0))
        highest = np.maximum.reduceat(weights, new) if len(new) else weights
        self.highest = Postings(rows[new], blocks[new], highest, len(self.row_of))
        firsts = np.arange(0, len(entries), BLOCK_ENTRIES)
        self.least_needed = np.minimum.reduceat(self.needed, firsts) if len(firsts) else self.needed
        self.step = max((len(words) for words, _, _ in entries), default=1)
        self.shingles = [_shingles(words) for words, _, _ in entries]

    def candidates(self, words: list[str]) -> Iterator[tuple[int, int, float]]:
        """``(entry, first word, score)`` of the passages that reach an entry's threshold."""
        rows = np.fromiter(map(self.row_of.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(rows >= 0)
        n_rows, n_parts = len(self.row_of), -(-len(words) // self.step)
        if not len(at):
            return
        # Each word counts once in a passage, however often it is there.
        parts, rows = np.divmod(np.unique(at // self.step * n_rows + rows[at]), n_rows)
        bounds = self.highest.sums(rows, parts, (n_parts, len(self.least_needed)))
        bounds[:-1] += bounds[1:].copy()  # a passage is two neighbouring parts
        reached = np.flatnonzero((bounds >= self.least_needed - 1e-9).any(axis=1))
        first_row = np.searchsorted(parts, np.arange(n_parts + 2))
        for some in np.split(reached, range(SCORED_PASSAGES, len(reached), SCORED_PASSAGES)):
            own = [rows[first_row[p] : first_row[p + 2]] + k * n_rows for k, p in enumerate(some.tolist())]
            passages, distinct = np.divmod(np.unique(np.concatenate([rows[:0], *own])), n_rows)
            scores = self.postings.sums(distinct, passages, (len(some), len(self.entries)))
            for k, j in np.argwhere(scores >= self.needed - 1e-9).tolist():
                yield j, int(some[k]) * self.step, float(scores[k, j])

    def hits(self, text: str) -> dict[int, tuple[float, float, float, float]]:
        """Confirmed items of a text: score, overlap, and the overlaps of question and answer."""
        found: dict[int, tuple[float, float, float, float]] = {}
        words = WORDS(text.lower())
        passages: dict[tuple[int, int], set[tuple[str, ...]]] = {}

        def share(shingles: set[tuple[str, ...]], first: int) -> float:
            """Share of ``shingles`` in the passage; those of a text shorter than a shingle are as long as it is."""
            width = len(next(iter(shingles)))
            if (first, width) not in passages:
                passage = words[first : first + 2 * self.step]
                passages[first, width] = set(zip(*(passage[i:] for i in range(width))))
            return len(shingles & passages[first, width]) / len(shingles)

        for j, first, score in self.candidates(words):
            overlap = share(self.shingles[j], first)
            if overlap >= LEAST_OVERLAP:
                _, item, parts = self.entries[j]
                of_parts = (share(_shingles(part), first) if part else overlap for part in parts)
                found[item] = max(found.get(item, (0.0,) * 4), (score, overlap, *of_parts))
        return found


@F.pandas_udf(ArrayType(StringType()))
def _words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: WORDS(text.lower()))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the text holds the item, or its whole question or answer.

    A question or answer counts on its own from ``TELLING_WORDS`` words. ``score`` and
    ``overlap`` are those of the best match: the item, its question or its answer.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored. Null and wordless texts and items match nothing.
    Repeated rows of ``docs`` each give their pairs; repeated items count once. At
    most ``INDEXED_ITEMS`` items are held at once, with weights that come from all.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select("item_id", "text").dropna().distinct().withColumn("words", _words("text")).checkpoint()
    n_items, mean_words = items.where(F.size("words") > 0).agg(F.count(F.lit(1)), F.coalesce(F.avg(F.size("words")), F.lit(1.0))).first()
    each_word = items.select("item_id", "text", F.explode(F.array_distinct("words")).alias("word"))
    holders = each_word.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    turns = -(-n_items // INDEXED_ITEMS) or 1
    found = None
    for turn in range(turns):
        in_turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn
        own = sorted((r["item_id"], r["text"]) for r in items.where(in_turn).select("item_id", "text").collect())
        known = {r["word"]: r["n"] for r in holders.join(each_word.where(in_turn).select("word").distinct(), "word").collect()}
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(own, known, n_items, mean_words))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = [
                    (doc.as_py(), item, *values)
                    for doc, text in zip(batch["doc_id"], batch["text"])
                    for item, values in index.hits(text.as_py() or "").items()
                ]
                kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 4]
                columns = list(zip(*rows)) or [()] * 6
                yield pa.record_batch(list(map(pa.array, columns, kinds)), [c.split()[0] for c in HIT_SCHEMA.split(", ")])

        hits = docs.select("doc_id", "text").mapInArrow(search, HIT_SCHEMA)
        found = hits if found is None else found.union(hits)
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark items found in documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
