"""Spelling variants against a plain loop over the vocabulary. Misspellings are made up for the tests."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rfmkit.llm.corpus import read_table
from rfmkit.llm.spelling import follow_forms, reduced_keys, spelling_variants

ORDER = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def plain(texts, least_length=5, least_count=3):
    lower = lambda run: "".join(c.lower() if c.isascii() else c for c in run)
    counts = Counter(lower(r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    wildcard = {}
    for w in counts:  # words one edit apart share a pattern with one letter left open
        for i in range(len(w) + 1):
            for pattern in {w[:i] + "." + w[i + 1 :], w[:i] + "." + w[i:]}:
                wildcard.setdefault(pattern, set()).add(w)
    near = {w: set() for w in counts}
    for group in wildcard.values():
        for w in group:
            near[w] |= {v for v in group if one_edit(w, v)}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(df):
    rows = [tuple(r[c] for c in ORDER) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_loop(spark, data_root, folder):
    docs = read_table(spark, os.path.join(data_root, folder), "documents")
    want = plain([r["text"] for r in docs.select("text").collect()])
    assert sum(row[1] is not None for row in want) > 10
    assert found(spelling_variants(docs)) == want


def reduced(word):
    return [ord(c) % 8 for c in word]


def key(symbols):
    return int(reduced_keys(np.array([symbols], np.uint32), neighbours=False)[0, 0])


@settings(max_examples=40, deadline=None)
@given(st.text("abcdefghéÿ", min_size=1, max_size=7))
def test_neighbourhood_is_complete(word):
    letters = reduced(word)
    n = len(letters)
    wanted = {key(letters)}
    wanted |= {key(letters[:i] + letters[i + 1 :]) for i in range(n)} if n > 1 else {0}
    wanted |= {key([*letters[:i], s, *letters[i + 1 :]]) for i in range(n) for s in range(8)}
    wanted |= {key([*letters[:i], s, *letters[i:]]) for i in range(n + 1) for s in range(8)}
    assert set(reduced_keys(np.array([letters], np.uint32), neighbours=True)[0].tolist()) == wanted


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{i:02}", f"w{i + 1:02}") for i in range(20)] + [("a", "b")]
    roots = follow_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {r["word"]: r["root"] for r in roots} == {f"w{i:02}": "w20" for i in range(20)} | {"a": "b"}


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, "", "世界 \U0001f600", "ab cd"],
        ["letter " * 40 + "lettr LETTER letterr lettre " * 3 + "létter LÉTTER " * 4],
        ["y" * 2_000 + " " + "y" * 1_999] * 3 + ["y" * 2_000] * 9,
        ["aaaaa aaaaaa aaaaaaa"] * 3 + ["aaaaaa"] * 3 + ["aaaaaaa"] * 9,
    ],
)
def test_odd_texts(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumns({"word": F.lit("clash"), "n": F.lit(1)})
    assert found(spelling_variants(docs)) == plain(texts)
