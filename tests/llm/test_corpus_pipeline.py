"""The corpus pipeline judges each row on its own text. All texts, secrets among them, are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, key long, row string, score double, _score double"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(2000)]
    return lambda n: " ".join(rng.choices(vocabulary, k=n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "team/a", len(t or ""), 1, "clash", 0.5, 0.25) for i, t in rows], SCHEMA).repartition(3)


def rows_of(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_group_of_copies_stays(spark, words):
    a, b, c, d = (words(100) for _ in range(4))
    rows = [(5, a), (3, a + " more"), (None, a), (7, b), (7, b), (7, c), (None, d), (None, d + " end"), (9, None), (10, ""), (None, None)]
    docs = frame(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = rows_of(kept)
    one_of_d = [r for r in got if r[1] and r[1].startswith(d)]
    assert len(one_of_d) == 1
    want = [(3, a + " more"), (7, b), (7, c), (9, None), (10, ""), (None, None), *one_of_d]
    assert got == sorted(want, key=str)


def test_leaks_go_without_their_namesakes(spark, words, scratch_dir):
    item = words(40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = words(80)
    docs = frame(spark, [(1, f"{words(30)} {item}"), (1, clean), (None, item), (None, None), (2, "")])
    kept = corpus_pipeline.drop_leaks(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert rows_of(kept) == sorted([(1, clean), (None, None), (2, "")], key=str)


def test_all_stages_keep_clean_rows_and_columns(spark, words, scratch_dir):
    item = words(40)
    insults = [f"{words(40)} you blorpwit {words(10)}" for _ in range(40)]
    clean = [words(60) for _ in range(80)]
    texts = [*insults, *clean, f"{words(20)} {item}", clean[0], f"{words(20)} password=hunter2222"]
    docs = frame(spark, [*enumerate(texts), (None, None)])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    labels = [(i, 1, int(i < 40)) for i in range(0, 120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    out = corpus_pipeline.run(spark, scratch_dir)
    assert out.columns == [*docs.columns, "ids"]
    got = {r.doc_id: r.text for r in out.collect()}
    assert set(got) == {*range(40, 120), 122, None}
    assert got[122].endswith("password=[secret]")
