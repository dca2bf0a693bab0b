"""Stored key<TAB>value output of counting jobs, and the log of job runs.

``pair_files`` holds one row per text line found in a run's output folder
(``run_id``, ``part_file``, ``line_no``, ``record``); ``job_runs`` holds one
row per submitted run. Only finished, successful runs count, and files whose
path has a hidden component (``_temporary/...`` attempt files, ``.crc``
checksums) are skipped, as a file reader would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import is_hidden_path
from lexitally.session import read_table, spread

def split_record(record: str | Column) -> tuple[Column, Column]:
    """(key, value) of a stored line: key up to the first tab; value after it,
    or '' without a tab. Later tabs stay in the value; nothing is trimmed."""
    parts = F.split(F.col(record) if isinstance(record, str) else record, "\t", 2)
    return parts.getItem(0), F.coalesce(F.get(parts, 1), F.lit(""))


def has_tab(record: str | Column) -> Column:
    rec = F.col(record) if isinstance(record, str) else record
    return F.instr(rec, "\t") > 0


def count_value(value: str | Column) -> Column:
    """The value as a bigint when it is a plain non-negative count (ASCII
    digits only, at most 2^63-1), else null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.rlike("^[0-9]+\\z"), v.try_cast("bigint"))


def usable_records(pair_files: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Stored lines of successful runs in visible part files, with the run's
    job_name, output_path and submitted_at."""
    runs = job_runs.where(F.col("state") == "SUCCEEDED").select(
        "run_id", "job_name", "output_path", "submitted_at"
    )
    # The run log is small; Spark broadcasts it when its measured size allows.
    return pair_files.where(~is_hidden_path("part_file")).join(runs, on="run_id", how="inner")


def parse_records(records: DataFrame) -> DataFrame:
    """Add key, value, has_tab and cnt (null unless the value is a valid count)."""
    key, value = split_record("record")
    return (
        records.withColumn("key", key)
        .withColumn("value", value)
        .withColumn("has_tab", has_tab("record"))
        .withColumn("cnt", F.when(F.col("has_tab"), count_value("value")))
    )


def latest_runs(job_runs: DataFrame, where: Column | None = None) -> DataFrame:
    """Per output_path, the run with the greatest (submitted_at, run_id) among
    the rows matching ``where``, plus the number of all its runs.

    ``max_by`` is an ordinary aggregate, so Spark combines it per task before
    the shuffle: a folder with very many reruns never lands in one task as a
    whole group.
    """
    order = F.struct("submitted_at", "run_id")
    run = F.struct("run_id", "job_name", "input_path", "submitted_at", "finished_at", "state")
    cond = F.lit(True) if where is None else where
    return job_runs.groupBy("output_path").agg(
        F.max_by(F.when(cond, run), F.when(cond, order)).alias("run"),
        F.count(F.lit(1)).cast("bigint").alias("n_attempts"),
        F.count(F.when(F.col("state").isin("FAILED", "KILLED"), 1)).cast("bigint").alias("n_failed"),
    )


def load_pairs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(pair_files, job_runs)`` stored under ``base_dir``."""
    return spread(read_table(spark, base_dir, "pair_files"), key="pair_id"), read_table(spark, base_dir, "job_runs")
