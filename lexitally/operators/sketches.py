"""Approximate summaries of word counts in bounded memory.

* distinct words: HyperLogLog++ (``approx_count_distinct``), one small
  register array per task merged across tasks;
* quantiles of the count distribution: Spark's mergeable
  Greenwald-Khanna summaries (``percentile_approx``), rank error
  ``1 / accuracy``;
* heavy hitters: a frequent-items sketch (``approx_top_k``) with a fixed number of
  tracked values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005, out: str = "estimate") -> DataFrame:
    """One row: HLL++ estimate of the number of distinct ``col`` values
    (standard error ``rsd``). Null values are counted as one value."""
    # approx_count_distinct skips nulls; words are never null here.
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles(
    df: DataFrame, col: str, quantiles: Sequence[float], accuracy: int = 10000, out: str = "value"
) -> DataFrame:
    """One row per quantile q: (q, value) where value's rank is within
    ``1/accuracy`` of q times the row count."""
    qs = [float(q) for q in quantiles]
    est = df.agg(F.percentile_approx(col, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_est"))
    return est.select(
        F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_est").alias("v")).alias("_z")
    ).select(F.explode("_z").alias("_p")).select(
        F.col("_p.q").cast("double").alias("q"), F.col("_p.v").cast("bigint").alias(out)
    )


def heavy_hitters(
    df: DataFrame, col: str, share: float, tracked: int = 65_536, out: str = "cnt_estimate"
) -> DataFrame:
    """Values that make up at least ``share`` of all rows, with estimated counts.

    Each task tracks ``tracked`` values at most, so memory does not grow with the
    number of distinct values. At most ``1 / share`` values can qualify; twice as many
    are taken from the sketch, as estimates may be too high.
    """
    top = F.call_function("approx_top_k", F.col(col), F.lit(int(2 / share)), F.lit(tracked))
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.explode("top").alias("t"))
    return found.where(F.col("t.count") >= F.lit(share) * F.col("n")).select(
        F.col("t.item").alias(col), F.col("t.count").cast("bigint").alias(out)
    )
