"""Keep a stored table of word totals current by merging in new counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.plans import corpus
from lexitally.sources.snapshots import SnapshotTable

TOTALS_SCHEMA = "word string, cnt bigint, updated_at timestamp"


def merge_totals(stored: DataFrame, new_counts: DataFrame, updated_at: Column) -> DataFrame:
    """word, cnt, updated_at: stored totals plus new counts, matched exactly.

    ``new_counts`` has (word, cnt) and may carry its own per-word
    ``updated_at``; otherwise ``updated_at`` (for example a batch time) is
    stamped on every word with a new count. Words without a new count keep
    their stored row unchanged.
    """
    new = new_counts.select(
        "word",
        F.col("cnt").alias("_new_cnt"),
        (F.col("updated_at") if "updated_at" in new_counts.columns else updated_at).alias("_new_at"),
    )
    old = stored.select("word", F.col("cnt").alias("_old_cnt"), F.col("updated_at").alias("_old_at"))
    joined = old.join(new, on="word", how="full_outer")
    return joined.select(
        "word",
        (F.coalesce("_old_cnt", F.lit(0)) + F.coalesce("_new_cnt", F.lit(0))).cast("bigint").alias("cnt"),
        F.when(F.col("_new_cnt").isNotNull(), F.col("_new_at")).otherwise(F.col("_old_at")).alias("updated_at"),
    )


def upsert_into(table: SnapshotTable, new_counts: DataFrame, batch: str, updated_at: Column) -> bool:
    """Merge ``new_counts`` into the snapshot table as one atomic commit.

    A batch already applied (same name) is skipped, so a restart after a
    crash cannot add the same counts twice. Returns True when committed.
    """
    if table.is_applied(batch):
        return False
    stored = table.read()
    if stored is None:
        stored = table.spark.createDataFrame([], TOTALS_SCHEMA)
    return table.commit(merge_totals(stored, new_counts, updated_at), batch)


def upsert_corpus_counts(
    spark: SparkSession, base_dir: str, table_root: str, batch: str, batch_time: dt.datetime | Column
) -> DataFrame:
    """Count the corpus under ``base_dir`` and merge the counts into the word
    totals kept under ``table_root``; returns the current totals."""
    stamp = batch_time if isinstance(batch_time, Column) else F.lit(batch_time).cast("timestamp")
    table = SnapshotTable(spark, table_root)
    upsert_into(table, corpus.word_counts(spark, base_dir), batch, stamp)
    return table.read()
