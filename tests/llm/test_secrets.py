"""Secret scan against a plain loop; ownership decides what looks live. All credentials here are made up."""

import re
import time

import pytest

from rfmkit.llm.secrets import MASK, PATTERNS, find_secrets, mask_secrets

COPIED = "AKIA" + "ABCDEFGH12345678"
MIXED_KEY = "q7Rt_9LmZx2Vb8Nc4Kp6Ws1Yh3"
TEXTS = [
    "password=hunter22 and Token: 'abc' then API_KEY = \"ZZZ-yyy.123\"",
    "ä secret=token=abcdef €  passwd : x password=second99",
    "deadbeefdeadbeefdeadbeef0 x " + "0123456789abcdef" * 3, f"key {COPIED} end", f"{COPIED}", f"use {COPIED}.",
    MIXED_KEY, "", None, "token= secret: abcdefg", "password=hunter22", "AKIASHORT AKIAAKIA" + "Z" * 20,
    "secret=" + "a1b2" * 8,
]


def plain_spans(text):
    found = []
    for place, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in re.finditer(pattern.replace("{24,}", "+"), text or "", re.ASCII):
            if len(m.group(group)) >= least:
                found.append((m.start(), place, kind, m.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, f"team{i}", "clash") for i, t in enumerate(TEXTS)] + [(None, "password=hunter22", None, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, owner string").repartition(2)


def test_spans_match_a_plain_loop(docs):
    got = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in got[i].base] == plain_spans(text), text
    assert [s.kind for s in got[6].judged] == ["mixed"] and not got[6].base
    assert [s.live for s in got[3].judged] == [False]


def test_masks_live_secrets_only(docs):
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[3] == TEXTS[3] and masked[8] is None and masked[7] == ""
    assert masked[6] == MASK
    assert masked[12] == "secret=" + MASK
    assert "ZZZ-yyy.123" not in masked[0] and "hunter22" in masked[10]


def test_long_texts_take_time_in_proportion(spark):
    many = " ".join(f"token={i:08d}" for i in range(20_000))
    rows = [(1, "a-" * 100_000, "x"), (2, many, "y"), (3, f"--{MIXED_KEY} _{MIXED_KEY}", "z")]
    started = time.monotonic()
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert time.monotonic() - started < 30
    assert not got[1].base and not got[1].judged
    assert [f"{s.kind}:{s.start}:{s.end}" for s in got[2].base] == plain_spans(many)
    assert [(s.start, s.end) for s in got[3].judged] == [(2, 2 + len(MIXED_KEY)), (3 + len(MIXED_KEY), 4 + 2 * len(MIXED_KEY))]


def test_empty_table(spark, docs):
    assert find_secrets(docs.limit(0)).count() == mask_secrets(docs.limit(0)).count() == 0
