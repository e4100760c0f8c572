"""Token stores: exact ids, compact boundaries, odd rows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rfmkit.llm.token_store import EliasFano, WordEncoder, read_store, write_store

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("values", [[], [0], [0, 0, 5], [7] * 600, list(range(0, 90_000, 31)), [3, 1 << 20]])
def test_elias_fano_round_trip(values):
    low, high, bits = EliasFano.build(np.array(values, np.int64), max(values, default=0))
    sequence = EliasFano(low, high, bits, len(values))
    assert sequence.values().tolist() == values
    assert [sequence.select(i) for i in range(len(values))] == values


def test_elias_fano_is_near_minimal():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    low, high, _ = EliasFano.build(ends, int(ends[-1]))
    assert 8 * (len(low) + len(high)) / len(ends) < 2 + np.log2(ends[-1] / len(ends)) + 1


def test_store_holds_the_ids_of_whole_texts(spark, scratch_dir):
    texts = [
        "Hello  World's 1234 ", "", None, "É é ΣΑΣ x\x1cy\n\n\tz", "<|endoftext|> a<|startoftext|>b",
        "same text", "same text", "x" * 3000, "á ́b 'S 'll don't",
    ]
    rows = [(i * 3 % 10, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (4, "same id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3)
    with open(TOKENIZER, encoding="utf-8") as file:
        source = file.read()
    write_store(docs, f"{scratch_dir}/store", source, 1, 49_408)
    got = read_store(spark, f"{scratch_dir}/store").orderBy("start").collect()

    own = Tokenizer.from_str(source)
    want = {}
    for doc, text, _ in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.setdefault(doc, []).append((len(ids), zlib.crc32(ids.tobytes())))
    at = 0
    for row in got:
        assert row.start == at
        want[row.doc_id].remove((row.n_tokens, row.ids_crc32))
        at += row.n_tokens
    assert not any(want.values())
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))


def test_ids_do_not_depend_on_the_words_seen_before():
    with open(TOKENIZER, encoding="utf-8") as file:
        source = file.read()
    own, encoder = Tokenizer.from_str(source), WordEncoder(source)
    stems = ["'\u0130", "'\u0958", "\u01f0", "a\u0301", "word", "\u00e9t\u00e9", "don't", "'s", "\u00df", "\u00aa", "x1", "(a"]
    for word in [form for s in stems for form in (s, s + ",", s + ".", s.capitalize() + ",", s.upper())]:
        assert encoder.encode(word).tolist() == own.encode(word, add_special_tokens=False).ids, ascii(word)


def test_store_of_an_empty_table(spark, scratch_dir):
    with open(TOKENIZER, encoding="utf-8") as file:
        source = file.read()
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_store(docs, f"{scratch_dir}/store", source, 1, 49_408)
    assert read_store(spark, f"{scratch_dir}/store").count() == 0


def test_store_refuses_to_overwrite(spark, scratch_dir):
    docs = spark.range(2).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    with open(TOKENIZER, encoding="utf-8") as file:
        source = file.read()
    write_store(docs, f"{scratch_dir}/store", source, 1, 49_408)
    with pytest.raises(Exception, match="(?i)exist"):
        write_store(docs, f"{scratch_dir}/store", source, 1, 49_408)
