"""Byte-level BPE: the same ids as the tiktoken library, exact round trips."""

import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rfmkit.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_documents, ids_of, read_ranks

RANKS = read_ranks()
OWN = ByteBpe.from_lines(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=OWN.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("abehinort 'ßé\n1,", max_size=80))
def test_ids_match_the_library(text):
    ids = OWN.encode(text)
    assert ids == LIBRARY.encode_ordinary(text)
    assert OWN.decode(ids).decode() == text


def test_very_long_pieces():
    for text in ("a" * 20_000, "thisisone" * 3_000, "ñandú" * 2_000, " " * 5_000 + "x"):
        assert OWN.encode(text) == LIBRARY.encode_ordinary(text)


def test_a_new_merge_of_lower_rank_goes_first():
    # Ranks in an order that no training gives: "abc" comes before "ab".
    letters = {bytes([c]): i for i, c in enumerate(b"abc")}
    ranks = letters | {b"abc": 3, b"ab": 4, b"abcab": 5}
    text = "ababcabab"
    library = tiktoken.Encoding("odd", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}, explicit_n_vocab=6)
    assert ByteBpe(ranks).encode(text) == library.encode_ordinary(text)


def test_documents_round_trip(spark):
    rows = [(1, "Hello there"), (1, "Hello there"), (2, None), (None, ""), (3, "é" * 1000 + " x")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, ids string")
    got = encode_documents(docs, RANKS).withColumn("back", decode_ids(RANKS).cast("string")).collect()
    assert [r.back for r in got] == [t or "" for _, t in rows]
    assert [r.ids for r in got] == [LIBRARY.encode_ordinary(t or "") for _, t in rows]
    assert encode_documents(docs.where(F.lit(False)), RANKS).count() == 0


def test_a_batch_is_encoded_once_however_often_its_ids_are_used(monkeypatch):
    calls = []
    monkeypatch.setattr(OWN, "encode_all", lambda texts: calls.append(1) or ByteBpe.encode_all(OWN, texts))
    for _ in range(2):
        assert ids_of(pa.array(["Hello there", ""]), OWN).to_pylist() == [LIBRARY.encode_ordinary("Hello there"), []]
    assert len(calls) == 1


def test_a_lower_merge_in_one_piece_leaves_the_others_in_order():
    letters = {bytes([c]): i for i, c in enumerate(b" abc")}
    ranks = letters | {b"abc": 4, b"ab": 5, b"abcab": 6, b" a": 7}
    library = tiktoken.Encoding("odd", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}, explicit_n_vocab=8)
    texts = ["ababcabab abab", "", "abcabab", "cab ab abc", "ababcabab"]
    assert [ids.tolist() for ids in ByteBpe(ranks).encode_all(texts)] == [library.encode_ordinary(t) for t in texts]
