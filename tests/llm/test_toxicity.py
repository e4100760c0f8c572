"""Toxicity: held-out accuracy, gapped insults, odd rows. All insults are made up."""

import random

import pytest

from rfmkit.llm.toxicity import score_texts, train, train_on, word_scores, words_of


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    parts = ["ka", "lo", "mi", "ren", "tu", "sel", "bo", "van", "qui", "dra"]

    def text(toxic):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 120))]
        for _ in range(2 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(["grumpfid", "zwickelo", "hexbrot"]))
        return " ".join(words), toxic

    return [text(i % 3 == 0) for i in range(900)]


def test_held_out_accuracy_and_gapped_insults(spark, texts):
    model = train(texts[:600])
    gapped = ["you g.r.u.m.p.f.i.d", "h e x b r o t ka lo", "Zwickkelo"]
    rows = [(i, t, "clash") for i, (t, _) in enumerate(texts[600:])] + [(-1 - i, t, "") for i, t in enumerate(gapped)] + [(500, None, ""), (501, "", "")]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()}
    right = sum((got[i] >= 0.5) == bool(y) for i, (_, y) in enumerate(texts[600:]))
    assert right >= 297
    assert min(got[-1], got[-2], got[-3]) >= 0.5
    assert max(got[500], got[501]) < 0.5


@pytest.mark.parametrize("texts", [[], [("a b", 0)], [("a b", 1)], [("", 0), ("", 1)]])
def test_training_needs_both_classes(spark, texts):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs, train(texts)).first().score < 0.5


def test_learns_rare_insults_that_clean_texts_quote():
    """Each made-up insult is in about 2.5% of the toxic texts and in one clean text or more."""
    rng = random.Random(5)
    parts = ["ka", "lo", "mi", "ren", "tu", "sel", "bo", "van", "qui", "dra"]
    insults = ["".join(rng.choices("bcdfghjkpxyz", k=8)) for _ in range(40)]

    def text(*insult):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(8, 20))]
        return " ".join([*words, *insult])

    learnt = [(text(rng.choice(insults)), 1) for _ in range(2000)] + [(text(), 0) for _ in range(1920)] + [(text(w), 0) for w in insults * 2]
    rng.shuffle(learnt)
    weights, threshold, _ = train(learnt)
    assert sum(word_scores([w], weights)[0] >= threshold for w in insults) >= 38
    assert sum(word_scores(words_of(text()), weights).max() >= threshold for _ in range(200)) <= 4


def test_learns_from_few_labels():
    """Seventeen texts of each class, where all toxic ones hold one made-up insult."""
    rng = random.Random(6)
    parts = ["ka", "lo", "mi", "ren", "tu", "sel", "bo", "van", "qui", "dra"]
    text = lambda: " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(15))
    weights, threshold, _ = train([(f"{text()} grumpfid", 1) for _ in range(17)] + [(text(), 0) for _ in range(17)])
    assert word_scores(["grumpfid"], weights)[0] >= threshold
    assert sum(word_scores(words_of(text()), weights).max() >= threshold for _ in range(50)) <= 2


def test_training_sends_back_only_the_model(spark, monkeypatch):
    """Trained in a task or at hand, the model is the same. The insult is made up."""
    rows = [(i, f"word{i} plain text {'blorpwit' if i % 3 == 0 else 'nothing'} more{i}", int(i % 3 == 0)) for i in range(120)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(5)
    collect, fetched = type(sample).collect, []
    monkeypatch.setattr(type(sample), "collect", lambda df: fetched.append(df.columns) or collect(df))
    (found, *cuts), (wanted, *same_cuts) = train_on(sample), train([r[1:] for r in rows])
    assert fetched == [["model"]]
    assert cuts == same_cuts
    assert (found._codes == wanted._codes).all() and (found._weights == wanted._weights).all()
