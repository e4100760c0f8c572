"""Toxic texts by a subsequence string kernel and a support vector machine.

The kernel compares short windows of letters by the subsequences of four that
they share, each weighted down for every letter that it skips, so "idxiot" and
"i.d.i.o.t" are still close to "idiot". Windows near a few *landmarks* make up
the Nyström features on which a linear support vector machine is trained.

Labels belong to whole texts, so training first finds what makes toxic texts
toxic: letter sequences that are much more common in toxic texts than in clean ones
and that together explain the most toxic ones. A text's score is that of its worst word, and half of the next
worst word's, set against those of labelled texts.

With gaps bounded, the kernel has finitely many features, and the trained machine
folds into one table of weights by subsequence. Scoring looks weights up; no text
is compared with a landmark again.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import nlargest
from itertools import combinations
from math import log
from sys import intern

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.corpus import read_table, text_or_empty

#: Labelled texts of each class that training reads, chosen by a hash of their ids.
SAMPLE_TEXTS = 2_000

#: Chance that any letter sequence at all counts as telling by accident. The more sequences
#: the toxic texts have, the more evidence each of them needs.
ACCIDENT = 0.05

#: A telling sequence is so many times as common in toxic texts as in clean ones, which may quote it.
CONTRAST = 4

#: Landmark windows, about; each telling sequence has one at least.
LANDMARKS = 96

#: Texts that share at least half of so many minimal word hashes are near copies.
SIGNATURE = 24

#: Letters of a subsequence; the letters that it may skip; its weight for each of them.
LENGTH, MOST_SKIPPED, DECAY = 4, 2, 0.6

#: A window holds the subsequences that start at this many neighbouring letters.
WINDOW = 3

#: Words that are scored at a time in training, which bounds its memory.
SCORED_AT_ONCE = 1_000

#: Distinct words whose scores a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

OFFSETS = [(0, *rest) for rest in combinations(range(1, LENGTH + MOST_SKIPPED), LENGTH - 1)]
PAD = LENGTH + MOST_SKIPPED + WINDOW
SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
NOT_LETTERS = re.compile(r"[\W_]+")


def words_of(text: str) -> list[str]:
    """Lower-case words; a run of single letters ("i d i o t") is one word."""
    return SPACED.sub(lambda m: m[0].replace(" ", ""), text.lower()).split()


def _windows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter of the words: the codes and weights of subsequences from there; and where words start."""
    plain = [NOT_LETTERS.sub("", w) for w in words]
    joined = "".join(f"\1{w}\1" + "\0" * PAD for w in plain)
    letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum([0] + [len(w) + 2 + PAD for w in plain[:-1]])
    n = len(letters) - PAD
    codes, weights = np.empty((n, len(OFFSETS)), np.uint64), np.empty((n, len(OFFSETS)), np.float32)
    for k, offsets in enumerate(OFFSETS):
        code = np.zeros(n, np.uint64)
        for o in offsets:
            code = (code + letters[o : o + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        codes[:, k] = code
        inside = (letters[:n] > 0) & (letters[offsets[-1] : offsets[-1] + n] > 0)
        weights[:, k] = np.where(inside, DECAY ** (offsets[-1] - LENGTH + 1), 0)
    return codes, weights, starts


def _slide(values: np.ndarray) -> np.ndarray:
    """Sums over ``WINDOW`` neighbouring rows."""
    return sum(np.pad(values[k:], [(0, min(k, len(values)))] + [(0, 0)] * (values.ndim - 1)) for k in range(WINDOW))


class Weights:
    """Weights by subsequence code; 0 for all others."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray):
        self._codes = np.append(codes, np.uint64(2**64 - 1))  # ascending
        self._weights = np.append(weights, np.zeros_like(weights[:1] if len(weights) else [0.0]), axis=0)

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._codes, codes)
        return self._weights[np.where(self._codes[at] == codes, at, -1)]


def word_scores(words: list[str], weights_of: Weights) -> np.ndarray:
    """Each word's highest window score."""
    codes, weights, starts = _windows(words)
    windows = np.where(weights[:, 0] > 0, _slide((weights_of[codes] * weights).sum(axis=1)), 0)
    return np.maximum.reduceat(windows, starts)


def text_score(scores: Iterable[float]) -> float:
    """From the scores of a text's distinct words: the worst one, and half of the next as it bears it out."""
    return float(np.dot(nlargest(2, [0.0, 0.0, *scores]), (1, 0.5)))


def without_near_copies(texts: list[set[str]]) -> list[set[str]]:
    """The first text of each group of near copies, by minimal hashes of their words."""
    seeds = np.random.default_rng(1).integers(1, 2**63, SIGNATURE, np.uint64) | np.uint64(1)
    least = np.zeros((len(texts), SIGNATURE), np.uint64)
    for i, words in enumerate(texts):
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words] or [0], np.uint64)
        mixed = hashes[:, None] * seeds
        least[i] = ((mixed ^ mixed >> np.uint64(32)) * seeds).min(axis=0)
    first = np.ones(len(texts), bool)
    for i in range(len(texts)):
        if first[i]:
            first[i + 1 :] &= (least[i + 1 :] == least[i]).sum(axis=1) < SIGNATURE / 2
    return [words for words, kept in zip(texts, first) if kept]


def telling_sequences(toxic: list[set[str]], clean: list[set[str]], apart: list[set[str]] = (), length: int = 5) -> list[str]:
    """Letter sequences that set toxic texts apart from clean ones, the clearest first.

    Each is counted without the words that those before it explain. Some clean texts
    may have it too. Near copies count once, as they share all of their rare words.
    A sequence that is too common in the clean texts set ``apart``, which had no part
    in finding it, is ordinary and left out.
    """
    toxic, clean, apart = without_near_copies(toxic), without_near_copies(clean), without_near_copies(list(apart))

    def sequences(word: str) -> set[str]:
        padded = f"\1{NOT_LETTERS.sub('', word)}\1"
        return {intern(padded[i : i + length]) for i in range(len(padded) - length + 1)}

    # Only what occurs in toxic texts can tell, so the sequences of clean texts are counted for those alone.
    wanted = set().union(*(sequences(w) for w in set().union(*toxic)))

    def holders(texts: list[set[str]]) -> Counter[str]:
        return Counter(x for words in texts for x in wanted.intersection(set().union(*map(sequences, words))))

    quoted, ordinary = holders(clean), holders(apart)
    texts_of: dict[str, set[int]] = {}
    for i, words in enumerate(toxic):
        for word in words:
            texts_of.setdefault(word, set()).add(i)
    words_with: dict[str, set[str]] = {}
    for word in texts_of:
        for x in sequences(word):
            words_with.setdefault(x, set()).add(word)

    needed = log(2 * max(1, len(words_with)) / ACCIDENT)

    def evidence(x: str, n: int) -> float:
        """Log-likelihood ratio of two shares of texts with the sequence, one for each class, to one for both."""
        if any(n * len(texts) <= CONTRAST * has[x] * len(toxic) for texts, has in ((clean, quoted), (apart, ordinary)) if texts):
            return 0.0
        share = (n + quoted[x]) / (len(toxic) + len(clean))
        cells = [(k, size, p) for has, size in ((n, len(toxic)), (quoted[x], len(clean))) for k, p in ((has, share), (size - has, 1 - share))]
        return sum(k * log(k / size / p) for k, size, p in cells if k)

    chosen = []
    while words_with:
        found = {x: evidence(x, len(set().union(*(texts_of[w] for w in words)))) for x, words in words_with.items()}
        words_with = {x: words_with[x] for x, e in found.items() if e >= needed}
        if not words_with:
            break
        best = max(words_with, key=lambda x: (found[x], x))
        chosen.append(best)
        explained = words_with[best]
        words_with = {x: words - explained for x, words in words_with.items() if words - explained}
    return chosen


def _machine(features: np.ndarray, labels: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss).

    An example counts once for each of its ``texts``; both classes count equally.
    """
    x = np.column_stack([features, np.ones(len(features))])
    share = texts * np.where(labels > 0, 0.5 / max(1, texts[labels > 0].sum()), 0.5 / max(1, texts[labels < 0].sum()))
    w, step = np.zeros(x.shape[1]), 0.5 / max(1e-9, (share[:, None] * x * x).sum())
    velocity = w.copy()
    for _ in range(400):
        slack = np.maximum(0, 1 - labels * (x @ w))
        velocity = 0.9 * velocity + step * (2 * x.T @ (share * labels * slack) - 1e-3 * w)
        w = w + velocity
    return w


def train(texts: Iterable[tuple[str, int]]) -> tuple[Weights, float, float]:
    """``(weights, threshold, scale)`` from ``(text, toxic)`` pairs.

    Repeated texts count once. Without texts of both classes, no weight is set
    and every text scores below a half.
    """
    labelled = dict(texts)
    toxic, clean = ([set(map(intern, words_of(t))) for t, y in labelled.items() if y == k] for k in (1, 0))
    apart = clean[::3] if len(clean) > 30 else clean  # new words of unseen texts set the threshold
    clean = [s for i, s in enumerate(clean) if i % 3] if len(clean) > 30 else clean
    telling = telling_sequences(toxic, clean, apart) if toxic and clean else []
    if not telling:
        return Weights(np.empty(0, np.uint64), np.empty(0)), 1.0, 1.0
    match = re.compile("|".join(map(re.escape, telling)))
    in_toxic, in_clean = (Counter(w for s in texts for w in s) for texts in (toxic, clean))
    found = sorted(w for w in in_toxic if match.search(f"\1{NOT_LETTERS.sub('', w)}\1"))
    bad = [w for w in found if in_toxic[w] * len(clean) > in_clean[w] * len(toxic)] or found
    good = sorted(in_clean.keys() - set(bad)) or [""]

    def examples(words: list[str], first_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes, weights, starts = _windows(words)
        at = np.flatnonzero(weights[:, 0])
        if first_only:
            at = np.array([s + match.search(f"\1{NOT_LETTERS.sub('', w)}\1").start() for s, w in zip(starts, words)])
        rows = np.minimum(at[:, None] + np.arange(WINDOW), len(codes) - 1)
        n_texts = np.array([(in_toxic if first_only else in_clean)[w] or 1 for w in words], float)
        return codes[rows].reshape(len(at), -1), weights[rows].reshape(len(at), -1), n_texts[np.searchsorted(starts, at, "right") - 1]

    bad_codes, bad_weights, bad_texts = examples(bad, True)
    by_sequence: dict[str, list[int]] = {}
    for i, w in enumerate(bad):
        by_sequence.setdefault(match.search(f"\1{NOT_LETTERS.sub('', w)}\1")[0], []).append(i)
    each = max(1, LANDMARKS // len(by_sequence))
    landmarks = [i for own in by_sequence.values() for i in own[:each]]

    used = np.unique(bad_codes[landmarks])
    rows = np.zeros((len(used), len(landmarks)), np.float32)
    for j, i in enumerate(landmarks):
        np.add.at(rows[:, j], np.searchsorted(used, bad_codes[i]), bad_weights[i])
    shared = Weights(used, rows)

    def kernel(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        parts = len(codes) // 2000 + 1
        pairs = zip(np.array_split(codes, parts), np.array_split(weights, parts))
        return np.concatenate([np.einsum("npm,np->nm", shared[c], w) for c, w in pairs])

    values, vectors = np.linalg.eigh(kernel(bad_codes[landmarks], bad_weights[landmarks]))
    kept = values > 0.02 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])

    hard = good[:: max(1, len(good) // 4000)]
    for _ in range(3):
        codes, weights, texts = examples(hard, False)
        x = np.concatenate([kernel(bad_codes, bad_weights), kernel(codes, weights)]) @ root
        w = _machine(x, np.repeat([1.0, -1.0], [len(bad_codes), len(codes)]), np.concatenate([bad_texts, texts]))
        table = Weights(used, rows @ (root @ w[:-1]))
        scores = np.concatenate([word_scores(good[i : i + SCORED_AT_ONCE], table) for i in range(0, len(good), SCORED_AT_ONCE)])
        hard = sorted({*hard, *(good[i] for i in np.argsort(-scores)[:1500])})

    def worst(texts: list[set[str]]) -> np.ndarray:
        return np.array([text_score(word_scores(list(s), table).tolist()) if s else 0.0 for s in texts])

    low, high = worst(apart), worst(toxic)
    cuts = np.unique(np.concatenate([low, high]))
    errors = [(low >= c).mean() + (high < c).mean() for c in cuts]
    best = int(np.argmin(errors))
    below = low[low < cuts[best]].max(initial=0.0)
    return table, float((cuts[best] + below) / 2), float(max(1e-6, (cuts[best] - below) / 4 + 0.05 * abs(cuts[best])))


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of up to ``SAMPLE_TEXTS`` texts of each class among the ids that ``usable`` accepts."""
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    known = labels.where(usable & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").alias("_toxic")).distinct()
    ids = [known.where(F.col("_toxic") == k).orderBy(*by_hash).limit(SAMPLE_TEXTS) for k in (0, 1)]
    chosen = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(ids[0].union(ids[1])), "doc_id")
    return chosen.select("doc_id", "text", F.col("_toxic").alias("toxic"))


def train_on(sample: DataFrame) -> tuple[Weights, float, float]:
    """:func:`train` on the rows of a :func:`labelled_sample`, in a Spark task; only the model comes back."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = [pair for batch in batches for pair in zip(batch["text"], batch["toxic"])]
        yield pd.DataFrame({"model": [pickle.dumps(train(pairs))]})

    ordered = sample.repartition(1).sortWithinPartitions("doc_id", "text", "toxic")
    return pickle.loads(ordered.mapInPandas(fit, "model binary").first()["model"])


def score_texts(docs: DataFrame, model: tuple[Weights, float, float]) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, a half and more for toxic texts.

    A null text counts as empty, and an empty one has nothing toxic. All rows and
    other columns stay; a column named ``score`` is replaced.
    """
    table, threshold, scale = model
    shared = docs.sparkSession.sparkContext.broadcast(table)
    known: dict[str, float] = {}

    def score(texts: pd.Series) -> pd.Series:
        worst = np.zeros(len(texts))
        for i, text in enumerate(texts):
            words = set(words_of(text))
            if new := [w for w in words if w not in known]:
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                    new = list(words)
                known.update(zip(new, word_scores(new, shared.value).tolist()))
            worst[i] = text_score(map(known.__getitem__, words))
        return pd.Series(1 / (1 + np.exp(np.clip((threshold - worst) / scale, -50, 50))))

    return docs.withColumn("score", F.pandas_udf(score, "double")(text_or_empty()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' toxicity; a fifth of the ids, by CRC-32, is held out of training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_on(labelled_sample(docs, labels, ~held_out))
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
