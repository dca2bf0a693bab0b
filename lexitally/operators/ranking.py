"""Top-k rankings, globally and per group.

Global top-k is ``orderBy().limit()``, which Spark runs as a per-task top-k
followed by one merge of k rows per task (TakeOrderedAndProject), never a
full sort. Per-group top-k is ``row_number() <= k`` over a window; Spark's
window-group-limit rule keeps only the first k rows of each group inside every
task before the shuffle, so a group holding a large share of the rows sends
at most k rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order_by`` order with their 1-based rank.

    ``order_by`` must be a total order so that the rows at the boundary are
    chosen deterministically.
    """
    head = df.orderBy(*order_by).limit(k)
    # At most k rows remain, so a window over all of them is small.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group with their 1-based rank in the group."""
    w = Window.partitionBy(*groups).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("bigint"))
