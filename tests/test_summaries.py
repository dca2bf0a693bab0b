"""Approximate summaries, the Zipf fit and the histogram fixpoint against
exact values computed independently."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from table_checks import duck_for, sf_dir
from lexitally.plans import corpus, expected_sql as R


@pytest.fixture(scope="module")
def exact_counts():
    con = duck_for(sf_dir("sf0.01"))
    return dict(con.execute(R.CORPUS_WORD_COUNTS).fetchall())


def test_vocabulary_estimate_within_two_percent(spark, exact_counts):
    est = corpus.approx_vocabulary_size(spark, sf_dir("sf0.01")).first()["vocabulary_estimate"]
    assert abs(est - len(exact_counts)) <= 0.02 * len(exact_counts)


def test_heavy_hitters_bounds(spark, exact_counts):
    n = sum(exact_counts.values())
    got = {r["word"]: r["cnt_estimate"] for r in corpus.approx_heavy_hitters(spark, sf_dir("sf0.01")).collect()}
    for word, cnt in exact_counts.items():
        if cnt >= 0.001 * n:
            assert word in got
        if cnt < 0.0009 * n:
            assert word not in got
    for word, est in got.items():
        assert exact_counts[word] <= est <= exact_counts[word] + 0.0001 * n


def test_quantiles_rank_error(spark, exact_counts):
    xs = sorted(exact_counts.values())
    n = len(xs)
    for row in corpus.approx_frequency_quantiles(spark, sf_dir("sf0.01")).collect():
        q = row["q"]
        lo = max(1, math.floor((q - 0.001) * n))
        hi = min(n, math.ceil((q + 0.001) * n))
        assert xs[lo - 1] <= row["cnt_at_q"] <= xs[hi - 1]


def test_zipf_fit_matches_numpy(spark, exact_counts):
    pts = sorted(((c, w) for w, c in exact_counts.items() if w != "" and c >= 5), key=lambda p: (-p[0], p[1].encode()))
    x = np.log(np.arange(1, len(pts) + 1))
    y = np.log([c for c, _ in pts])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    row = corpus.zipf_exponent_fit(spark, sf_dir("sf0.01")).first()
    assert row["n_points"] == len(pts)
    assert row["s"] == pytest.approx(-slope, rel=1e-9)
    assert row["a"] == pytest.approx(intercept, rel=1e-9)
    assert row["r2"] == pytest.approx(r2, rel=1e-9)


def test_fixpoint_matches_brute_force(spark, exact_counts):
    prev = list(exact_counts.values())
    want, step = [], 0
    while True:
        step += 1
        cur = list(Counter(prev).values())
        want.extend((step, v, n) for v, n in Counter(cur).items())
        if Counter(cur) == Counter(prev):
            break
        prev = cur
    got = sorted(tuple(r) for r in corpus.iterated_histogram_fixpoint(spark, sf_dir("sf0.01")).collect())
    assert got == sorted(want)
    assert got[-1][1:] == (1, 1)
