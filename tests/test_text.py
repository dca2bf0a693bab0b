"""Golden cases for line splitting, tokenizing, integers and stored pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexitally.functions import plain_int, position_weight, text_lines_array, token_array
from lexitally.plans import wordfreq
from lexitally.sources.pairs import split_record


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


@pytest.mark.parametrize(
    "text,lines",
    [
        ("a\r\nb\rc\n\nd\n", ["a", "b", "c", "", "d"]),
        ("a\r\n", ["a"]),
        ("\n", [""]),
        ("a\n\n", ["a", ""]),
        ("", None),
        (None, None),
    ],
)
def test_text_lines(spark, text, lines):
    assert _one(spark, text_lines_array("v"), text) == lines


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a b", ["a", "b"]),
        ("a, b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a!!", ["a"]),
        ("", [""]),
        ("!!!", []),
        ("don't", ["don", "t"]),
        ("a_b", ["a", "b"]),
        ("café au", ["caf", "", "au"]),
        ("Straße", ["Stra", "e"]),
        ("a\U0001F600b", ["a", "b"]),
        ("-5 3.14", ["", "5", "3", "14"]),
        ("x\r", ["x"]),
        ("\ta\tb\t", ["", "a", "b"]),
    ],
)
def test_tokens(spark, line, tokens):
    assert _one(spark, token_array("v"), line) == tokens


@pytest.mark.parametrize(
    "token,num",
    [
        ("007", 7),
        ("00000000000000000012", 12),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("12AB", None),
        ("1E5", None),
        ("0x1F", None),
        ("0b11", None),
        ("1L", None),
        ("", None),
        (" 5", None),
        ("5\r", None),
    ],
)
def test_plain_int(spark, token, num):
    assert _one(spark, plain_int("v"), token) == num


@pytest.mark.parametrize(
    "record,key,value",
    [("a\t1", "a", "1"), ("\t2", "", "2"), ("notab", "notab", ""), ("b\t1\t2", "b", "1\t2"), ("", "", "")],
)
def test_split_record(spark, record, key, value):
    k, v = split_record("v")
    row = spark.createDataFrame([(record,)], "v string").select(k, v).first()
    assert (row[0], row[1]) == (key, value)


# Small made-up corpora, one document each.
PLAIN = "the cat sat\nThe cat ran\nthe end\n"
EMPTY_TOKENS = "Hello, world!\n\n hello\n!!!\n"
NUMERIC = "3 b 007\nb 3 b\n"


def _lines(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    return docs.select("doc_id", F.posexplode(text_lines_array("text")).alias("line_no", "line"))


def _pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_corpora_counts(spark):
    assert _pairs(wordfreq.word_counts(_lines(spark, PLAIN))) == [
        ("cat", 2), ("end", 1), ("ran", 1), ("sat", 1), ("the", 3)]
    assert _pairs(wordfreq.word_counts(_lines(spark, EMPTY_TOKENS))) == [("", 3), ("hello", 2), ("world", 1)]
    assert _pairs(wordfreq.upper_word_counts(_lines(spark, NUMERIC))) == [("007", 1), ("3", 2), ("B", 3)]


def test_small_corpora_running_and_histograms(spark):
    running = wordfreq.running_word_counts(wordfreq.upper_word_counts(_lines(spark, PLAIN)))
    assert _pairs(running) == [("CAT", 2), ("END", 3), ("RAN", 4), ("SAT", 5), ("THE", 8)]
    running = wordfreq.running_word_counts(wordfreq.upper_word_counts(_lines(spark, EMPTY_TOKENS)))
    assert _pairs(running) == [("", 3), ("HELLO", 5), ("WORLD", 6)]
    hist = wordfreq.word_histogram(wordfreq.word_counts(_lines(spark, PLAIN)))
    assert _pairs(hist) == [(1, 3), (2, 1), (3, 1)]
    for text, want in [
        (PLAIN, [(2, 1), (3, 2), (4, 3), (5, 4), (8, 5)]),
        (EMPTY_TOKENS, [(3, 1), (5, 2), (6, 3)]),
        (NUMERIC, [(1, 1), (3, 3), (6, 4), (7, 5)]),
    ]:
        running = wordfreq.running_word_counts(wordfreq.upper_word_counts(_lines(spark, text)))
        assert _pairs(wordfreq.integer_running_histogram(running)) == want


def test_small_corpora_weights(spark):
    for text, want in [
        (PLAIN, [("cat", 1), ("end", 0), ("ran", 3), ("sat", 0), ("the", 10)]),
        (EMPTY_TOKENS, [("", 16), ("hello", 1), ("world", 0)]),
        (NUMERIC, [("007", 0), ("3", -5), ("b", 17)]),
    ]:
        sums = wordfreq.weight_sums(wordfreq.weighted_words(_lines(spark, text), "doc_id"))
        assert _pairs(sums) == want


def test_weight_distribution(spark):
    draws = spark.range(200000).select(position_weight(F.lit(1), F.lit(0), F.col("id")).alias("w"))
    counts = {r["w"]: r["count"] for r in draws.groupBy("w").count().collect()}
    assert set(counts) == set(range(-9, 10))
    assert abs(counts[0] / 200000 - 0.1) < 0.005
    assert all(abs(counts[v] / 200000 - 0.05) < 0.004 for v in range(-9, 10) if v != 0)


def test_swap_and_unit_weights(spark):
    from lexitally.operators.tokens import swap_key_value, unit_weights

    counts = spark.createDataFrame([("a", 2), ("", 1)], "word string, cnt bigint")
    assert sorted(tuple(r) for r in swap_key_value(counts).collect()) == [(1, ""), (2, "a")]
    weighted = unit_weights(counts.select("word"))
    assert [r["weight"] for r in weighted.collect()] == [1, 1]
    assert dict(weighted.dtypes)["weight"] == "bigint"
