"""Leaked test items are found whole, slightly changed, and across passage ends."""

import random
from collections import Counter
from math import log1p

from rfmkit.llm import decontamination
from rfmkit.llm.decontamination import K1, LEAST_SCORE, ItemIndex, find_leaks


def test_finds_planted_items_and_nothing_else(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(12, 60))) + ". the answer " + str(i) + " is here") for i in range(60)]
    docs, want = [], set()
    for d in range(200):
        text = rng.choices(words, k=rng.randint(0, 700))
        if d % 3 == 0:
            item, planted = items[d % 60]
            at = rng.randint(0, len(text))
            text[at:at] = planted.upper().split()
            want.add((d, item))
        docs.append((d, " ".join(text), "clash"))
    docs += [(900, None, ""), (901, "", ""), (None, items[3][1], "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, ""), items[0]], "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark).collect()]
    assert sorted(got, key=str) == sorted([*want, (None, 3)], key=str)
    assert find_leaks(frame, benchmark.limit(0)).count() == find_leaks(frame.limit(0), benchmark).count() == 0


def test_quoted_questions_and_answers_are_found_alone(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, f"{text(40)}?\n{text(20)}") for i in range(20)] + [(99, f"{text(30)}?\nyes it is")]
    question, answer = items[4][1].split("\n")
    rows = [(0, f"{text(200)} {question} {text(50)}"), (1, f"{text(90)} {answer}"), (2, text(400)), (3, f"{text(50)} yes it is {text(50)}")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.question_overlap, r.answer_overlap) for r in found.collect()}
    assert got == {(0, 4): (1.0, 0.0), (1, 4): (0.0, 1.0)}


def test_results_do_not_depend_on_how_many_items_are_indexed_at_once(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(30)]
    docs = spark.createDataFrame([(i, f"{' '.join(rng.choices(words, k=90))} {items[i][1]}") for i in range(30)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rounded = lambda: sorted((r.doc_id, r.item_id, round(r.score, 6)) for r in find_leaks(docs, benchmark).collect())
    at_once = rounded()
    monkeypatch.setattr(decontamination, "INDEXED_ITEMS", 7)
    assert rounded() == at_once and len(at_once) >= 30


def test_pruned_search_scores_like_a_full_one():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=20))) for i in range(50)]
    holders = Counter(w for _, text in items for w in set(text.split()))
    index = ItemIndex(items, holders, 50, 20.0)

    def score(query, item):
        """BM25 of an item of mean length, word by word."""
        n = Counter(item)
        return sum(log1p((50 - holders[w] + 0.5) / (holders[w] + 0.5)) * n[w] * (K1 + 1) / (n[w] + K1) for w in set(query) if n[w])

    for _ in range(30):
        text = rng.choices(words, k=100)
        got = {(index.entries[j][1], first): s for j, first, s in index.candidates(text)}
        for first in range(0, 100, index.step):
            for i, item in items:
                item = item.split()
                full, needed = score(text[first : first + 2 * index.step], item), LEAST_SCORE * score(item, item)
                if abs(full - needed) > 1e-6:
                    assert ((i, first) in got) == (full > needed)
                if (i, first) in got:
                    assert abs(got[i, first] - full) < 1e-6
