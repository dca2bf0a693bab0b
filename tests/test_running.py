"""Distributed running totals and ranks against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from lexitally.operators.ranking import top_k, top_k_per_group
from lexitally.operators.running import global_rank, running_total


def _brute_running(rows, group_of, key_of, value_of):
    out = {}
    ordered = sorted(rows, key=lambda r: (group_of(r), key_of(r)))
    for _, grp in itertools.groupby(ordered, key=group_of):
        acc = 0
        for r in grp:
            acc += value_of(r)
            out[(group_of(r), key_of(r))] = acc
    return out


@pytest.mark.parametrize("buckets", [1, 3, 8, 50])
def test_running_total_matches_brute_force(spark, buckets):
    rng = random.Random(buckets)
    words = {"".join(rng.choice("abéZ09") for _ in range(rng.randint(0, 6))) for _ in range(400)}
    rows = [(w, rng.randint(-5, 20)) for w in sorted(words)]
    df = spark.createDataFrame(rows, "word string, v bigint").repartition(5)
    got = {r["word"]: r["run"] for r in running_total(df, ["word"], {"run": "v"}, buckets=buckets).collect()}
    want = _brute_running(rows, lambda r: 0, lambda r: r[0].encode("utf-8"), lambda r: r[1])
    assert got == {k[1].decode("utf-8"): v for k, v in want.items()}


def test_running_total_per_group_with_a_hot_group(spark):
    rng = random.Random(7)
    # One group holds about a third of the rows.
    rows = [(0 if rng.random() < 0.34 else rng.randint(1, 30), n, rng.randint(1, 9)) for n in range(3000)]
    df = spark.createDataFrame(rows, "g bigint, num bigint, n bigint")
    got = {
        (r["g"], r["num"]): r["running_n"]
        for r in running_total(df, ["num"], {"running_n": "n"}, partition_by=["g"], buckets=6).collect()
    }
    assert got == _brute_running(rows, lambda r: r[0], lambda r: r[1], lambda r: r[2])


def test_global_rank_and_cumulative(spark):
    rows = [(f"w{i:03d}", (i * 37) % 11 + 1) for i in range(300)]
    df = spark.createDataFrame(rows, "word string, cnt bigint")
    ranked = global_rank(df, [F.col("cnt").desc(), F.col("word").asc()], cumulative={"cum": "cnt"}, buckets=4)
    got = sorted((r["rank"], r["word"], r["cum"]) for r in ranked.collect())
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    acc, want = 0, []
    for i, (w, c) in enumerate(order, 1):
        acc += c
        want.append((i, w, acc))
    assert got == want


def test_running_total_is_independent_of_input_partitioning(spark):
    rows = [(f"k{i % 97:02d}{i}", i % 13) for i in range(2000)]
    base = spark.createDataFrame(rows, "word string, v bigint")
    a = {tuple(r) for r in running_total(base.repartition(1), ["word"], {"run": "v"}).collect()}
    b = {tuple(r) for r in running_total(base.repartition(17), ["word"], {"run": "v"}).collect()}
    assert a == b


def test_top_k_breaks_ties_by_word(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, cnt bigint")
    got = [tuple(r) for r in top_k(df, [F.col("cnt").desc(), F.col("word").asc()], 3).orderBy("rank").collect()]
    assert got == [("c", 5, 1), ("a", 2, 2), ("b", 2, 3)]


def test_top_k_per_group_keeps_null_group(spark):
    rows = [(None, "x", 3), (None, "y", 1), ("g", "x", 1), ("g", "z", 1), ("g", "a", 1)]
    df = spark.createDataFrame(rows, "grp string, word string, cnt bigint")
    got = sorted(
        (r["grp"] or "", r["rank"], r["word"])
        for r in top_k_per_group(df, ["grp"], [F.col("cnt").desc(), F.col("word").asc()], 2).collect()
    )
    assert got == [("", 1, "x"), ("", 2, "y"), ("g", 1, "a"), ("g", 2, "x")]
