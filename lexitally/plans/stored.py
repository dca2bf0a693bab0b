"""Queries over stored job output and the run log: parsing, validation,
histograms from saved counts, merging outputs, and restart bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import is_plain_int, plain_int, token_array
from lexitally.operators.counting import histogram
from lexitally.plans.wordfreq import running_count_of_values
from lexitally.session import work_path
from lexitally.sources.pairs import latest_runs, load_pairs, parse_records, usable_records


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_records(usable_records(*load_pairs(spark, base_dir)))


def parse_pair_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """pair_id, run_id, part_file, line_no, key, value of usable stored lines."""
    return _parsed(spark, base_dir).select("pair_id", "run_id", "part_file", "line_no", "key", "value")


def bad_pair_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable stored lines whose value is not a plain count, with the reason."""
    parsed = _parsed(spark, base_dir)
    return parsed.where(F.col("cnt").isNull()).select(
        "pair_id",
        "run_id",
        "part_file",
        "line_no",
        "record",
        F.when(F.col("has_tab"), F.lit("bad_value")).otherwise(F.lit("no_tab")).alias("reason"),
    )


def saved_count_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """run_id, freq, n_words from the stored word counts of each wordfreq run;
    a key stored more than once in a run has its counts summed first."""
    valid = _parsed(spark, base_dir).where((F.col("job_name") == "wordfreq") & F.col("cnt").isNotNull())
    per_key = valid.groupBy("run_id", "key").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return histogram(per_key, "cnt", groups=["run_id"])


def merge_pair_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """key, total, n_outputs over the current wordfreq output of every folder."""
    pair_files, job_runs = load_pairs(spark, base_dir)
    current = latest_runs(
        job_runs, (F.col("state") == "SUCCEEDED") & (F.col("job_name") == "wordfreq")
    ).where(F.col("run").isNotNull())
    current_ids = current.select(F.col("run.run_id").alias("run_id"))
    records = parse_records(usable_records(pair_files, job_runs).join(current_ids, "run_id", "left_semi"))
    valid = records.where(F.col("cnt").isNotNull())
    # Partial aggregation per (key, output_path) first keeps the distinct count
    # of folders cheap: one row per key and folder crosses the network.
    per_folder = valid.groupBy("key", "output_path").agg(F.sum("cnt").alias("cnt"))
    return per_folder.groupBy("key").agg(
        F.sum("cnt").cast("bigint").alias("total"), F.count(F.lit(1)).cast("bigint").alias("n_outputs")
    )


def pair_file_integer_running_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """run_id, num, running_n: integers among the tokens of stored upper-chain
    lines (malformed lines included), counted cumulatively per run."""
    records = _parsed(spark, base_dir).where(F.col("job_name") == "upper-chain")
    tokens = records.select("run_id", F.explode(token_array("record")).alias("token"))
    nums = tokens.where(is_plain_int("token")).select("run_id", plain_int("token").alias("num"))
    return running_count_of_values(nums, groups=["run_id"])


def latest_successful_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """output_path, run_id, job_name, submitted_at, finished_at, n_attempts."""
    _, job_runs = load_pairs(spark, base_dir)
    latest = latest_runs(job_runs, F.col("state") == "SUCCEEDED").where(F.col("run").isNotNull())
    return latest.select(
        "output_path", "run.run_id", "run.job_name", "run.submitted_at", "run.finished_at", "n_attempts"
    )


def runs_to_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """output_path, job_name, input_path, last_run_id, last_state, n_failed for
    folders whose latest run failed or was killed."""
    _, job_runs = load_pairs(spark, base_dir)
    latest = latest_runs(job_runs).where(F.col("run.state").isin("FAILED", "KILLED"))
    return latest.select(
        "output_path",
        "run.job_name",
        "run.input_path",
        F.col("run.run_id").alias("last_run_id"),
        F.col("run.state").alias("last_state"),
        "n_failed",
    )


def quarantine_bad_pair_records_job(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the invalid stored lines to their own parquet table and return it."""
    target = quarantine_dir or work_path(spark, "bad-pair-records")
    bad_pair_records(spark, base_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
