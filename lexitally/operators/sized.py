"""Broadcast joins behind a check of the table's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.session import checkpoint_dir


def broadcast_if_small(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``rows``, stored and counted; up to ``most`` of them are marked for a broadcast.

    Meant for narrow rows such as ids and words, of which half a million take some
    40 MB in each executor. More rows are left to Spark, which then joins by shuffle.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows
