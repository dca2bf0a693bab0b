"""The corpus as a line reader sees it: listed files, their lines, quarantine.

Inputs are two tables: ``corpus_files`` (one row per listed file) and
``text_lines`` (one row per line read; a block read twice repeats its rows
with the same ``line_id``; undecodable lines are null).

A file reader skips hidden files (a path component starting with ``_`` or
``.``), drops lines of files it was not asked to read, reads each line once,
and removes one leading byte-order mark from a file's first line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import is_hidden_path, strip_bom
from lexitally.session import read_table


def visible_files(corpus_files: DataFrame) -> DataFrame:
    """Listed files a file reader would open."""
    return corpus_files.where(~is_hidden_path("path"))


# Bytes of one file that meet in one task, and the most files that may be dealt into parts.
PART_BYTES = 64 << 20
MOST_LARGE_FILES = 500_000


def _parts(corpus_files: DataFrame) -> tuple[DataFrame, int]:
    """(file_id, _parts) of visible files with more than one part, and their largest size.

    At most ``MOST_LARGE_FILES`` files can be larger than the total divided by that
    number, so the list is small whatever the corpus holds.
    """
    sizes = visible_files(corpus_files).select("file_id", "size_bytes")
    total, largest = sizes.agg(F.sum("size_bytes"), F.max("size_bytes")).first()
    part = max(PART_BYTES, (total or 0) // MOST_LARGE_FILES)
    parts = F.ceil(F.col("size_bytes") / part).cast("int").alias("_parts")
    return sizes.where(F.col("size_bytes") > part).select("file_id", parts), (largest or 0) // part


def _visible_rows(corpus_files: DataFrame, text_lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Lines of visible files with ``keep`` columns of the file list and ``_part``.

    A merged log can hold a tenth of all lines. Joined on file_id alone, they would
    meet in one task. So the lines of a large file are dealt by line_id into parts of
    about ``PART_BYTES``, and the file's row is repeated once for each part.
    """
    files = visible_files(corpus_files).select("file_id", *keep)
    large, over = _parts(corpus_files)
    if not over:
        return text_lines.join(files.withColumn("_part", F.lit(0)), on="file_id", how="inner")
    parts = F.coalesce("_parts", F.lit(1))
    files = files.join(F.broadcast(large), "file_id", "left")
    files = files.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    lines = text_lines.join(F.broadcast(large), "file_id", "left")
    lines = lines.withColumn("_part", F.pmod("line_id", parts).cast("int")).drop("_parts")
    return lines.join(files, on=["file_id", "_part"], how="inner")


def visible_lines(
    corpus_files: DataFrame, text_lines: DataFrame, keep: Sequence[str] = ("path", "collection")
) -> DataFrame:
    """One row per distinct non-null line of a visible listed file.

    Columns: line_id, file_id, ``keep`` columns of the file list, line_no, line (BOM
    removed).
    """
    rows = _visible_rows(corpus_files, text_lines.where(F.col("line").isNotNull()), keep)
    # Copies share line_id and are equal rows, so grouping by the whole row keeps one
    # of each, as a hash aggregate. The join's partitioning serves it too, so the text
    # is shuffled once.
    deduped = rows.select("file_id", "_part", "line_id", "line_no", "line", *keep).distinct()
    return deduped.select("line_id", "file_id", *keep, "line_no", strip_bom("line").alias("line"))


def unreadable_lines(corpus_files: DataFrame, text_lines: DataFrame) -> DataFrame:
    """Lines of visible files that did not decode (null line), one per line_id."""
    rows = _visible_rows(corpus_files, text_lines.where(F.col("line").isNull()), ["path"])
    return rows.dropDuplicates(["line_id"]).select("line_id", "file_id", "path", "line_no", "byte_offset")


def input_files(corpus_files: DataFrame, text_lines: DataFrame) -> DataFrame:
    """Visible listed files with their number of lines and of null lines.

    A file without any line gets 0 for both.
    """
    files = visible_files(corpus_files).select("file_id", "path", "collection")
    # Copies of a line are equal rows, so the distinct (line_id, file_id,
    # null flag) triples are the distinct lines; only ids are shuffled.
    per_line = (
        text_lines.join(files.select("file_id"), on="file_id", how="left_semi")
        .select("line_id", "file_id", F.col("line").isNull().cast("int").alias("is_null"))
        .distinct()
    )
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("is_null").cast("bigint").alias("n_null_lines")
    )
    return files.join(per_file, on="file_id", how="left").select(
        "file_id",
        "path",
        "collection",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_null_lines", F.lit(0)).cast("bigint").alias("n_null_lines"),
    )


def load_corpus(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(corpus_files, text_lines)`` stored as parquet under ``base_dir``."""
    files = read_table(spark, base_dir, "corpus_files")
    return files, read_table(spark, base_dir, "text_lines")


def read_corpus_lines(spark: SparkSession, base_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`visible_lines` over the tables stored under ``base_dir``."""
    return visible_lines(*load_corpus(spark, base_dir), keep)
