"""Tokenizer cases: each cleaning step and the split, including the odd inputs."""

import pytest
from pyspark.sql import functions as F

from gapwise.functions import text as tx
from gapwise.operators import tokens as tk
from gapwise.params import ModelParams

# Made-up input texts, their expected tokens, and whether the three-token minimum keeps them.
CASES = [
    ("Important messages regarding your checking account",
     ["important", "messages", "regarding", "your", "checking", "account"], True),
    ("Hi {{DYNAMIC}}, act now!", ["hi", "act", "now", "!"], True),
    ("pre{{dynamic}}paid card offer", ["prepaid", "card", "offer"], True),
    ("Dear {{name}} hello", ["dear", "name", "hello"], True),
    ("Don't re-send it", ["don", "t", "re", "send", "it"], True),
    ("Café déjà vu", ["caf", "d", "j", "vu"], True),
    ("a\tb\nc", ["a", "b", "c"], True),
    ("Only $5.99 today", ["only", "$5", ".99", "today"], True),
    ("visit example.com now", ["visit", "example", ".com", "now"], True),
    ("Wait... what?!", ["wait", ".", ".", ".", "what", "?", "!"], True),
    ("{{dynamic}} now!", ["", "now", "!"], True),
    ("Été en ville", ["", "t", "en", "ville"], True),
    ("big sale :)", ["big", "sale"], False),
    ("user_1 won 50%", ["user_1", "won", "50"], True),
    ("Hi there", ["hi", "there"], False),
    ("", [""], False),
    ("   ", [], False),
    (None, None, False),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, t) for i, (t, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id int, subject string")


def test_tokens(cases):
    got = {r["id"]: r["tokens"] for r in cases.select("id", tx.tokens_of("subject").alias("tokens")).collect()}
    for i, (_, expected, _) in enumerate(CASES):
        assert got[i] == expected, CASES[i][0]


def test_length_filter(cases):
    kept = {r["id"] for r in tk.tokenize(cases, ModelParams()).collect()}
    assert kept == {i for i, (_, _, k) in enumerate(CASES) if k}


def test_lowercase_is_unicode_default(spark):
    df = spark.createDataFrame([("İSTANBUL ß ÉTÉ",)], "s string")
    assert df.select(tx.lowercase("s")).first()[0] == "i̇stanbul ß été"


def test_placeholder_single_pass(spark):
    df = spark.createDataFrame([("{{dyn{{dynamic}}amic}} x {{ dynamic }}",)], "s string")
    assert df.select(tx.strip_placeholder(tx.lowercase("s"))).first()[0] == "{{dynamic}} x {{ dynamic }}"


def test_scrub_keeps_spaces(spark):
    df = spark.createDataFrame([("a - b 😀😀c",)], "s string")
    assert df.select(tx.scrub("s")).first()[0] == "a   b  c"


def test_padding_and_windows(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, [])], "id int, tokens array<string>")
    padded = tk.pad_tokens(df, ModelParams(num_start=2))
    got = {r["id"]: r["padded"] for r in padded.collect()}
    assert got == {1: ["<sos>", "<sos>", "a", "b", "<eos>"], 2: ["<sos>", "<sos>", "<eos>"]}
    grams = tk.ngram_generate(padded, ModelParams(), keep=("id",)).orderBy("id", "position").collect()
    assert [(r["id"], r["position"], r["ngram"]) for r in grams] == [
        (1, 1, "<sos> <sos> a"), (1, 2, "<sos> a b"), (1, 3, "a b <eos>"), (2, 1, "<sos> <sos> <eos>")
    ]
