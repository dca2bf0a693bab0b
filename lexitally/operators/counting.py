"""Aggregations: counts and sums per key, and frequency-of-frequency histograms.

All are ``groupBy().agg()`` with algebraic aggregates, so Spark aggregates
partially before the shuffle (the map-side combine the original jobs set up by
hand). A hot key such as the empty word collapses to one partial row per task
before it is shuffled, so it needs no salting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[str] | str, out: str = "cnt") -> DataFrame:
    """Number of rows per key (not a distinct count)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, keys: Sequence[str] | str, value: str, out: str) -> DataFrame:
    """Sum of ``value`` per key as ``bigint``; zero and negative sums are kept."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(out))


def histogram(
    counts: DataFrame,
    count_col: str = "cnt",
    groups: Sequence[str] = (),
    freq_col: str = "freq",
    n_col: str = "n_words",
) -> DataFrame:
    """How many keys share each count value, optionally within groups."""
    return counts.groupBy(*groups, F.col(count_col).alias(freq_col)).agg(F.count(F.lit(1)).alias(n_col))


def sort_by_key(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows in ascending key order: byte order for strings, numeric order for
    numbers. Spark range-partitions the rows, so the sort is distributed and
    the output partitions read in order give the sorted sequence."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(*keys)
