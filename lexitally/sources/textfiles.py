"""Plain text files: lines in, ``key<TAB>value`` lines out and back.

Output is unquoted with no header, so the empty key is stored as a line that
starts with a tab (a CSV writer would quote it and a CSV reader would turn it
into null). Sorted output is range-partitioned by Spark, so the part files
read in name order give the lines in order without a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import strip_bom, text_lines_array
from lexitally.sources.pairs import split_record


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``line``).

    Files and folders whose names start with '_' or '.' are skipped, and LF,
    CR LF and CR all end a line.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """path, line_no, line for every line of the text files under ``path``.

    Each file is read whole to number its lines, so a single file must fit in
    one task's memory; :func:`read_lines` has no such limit.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    files = files.select(F.input_file_name().alias("path"), F.col("value"))
    return files.select("path", F.posexplode(text_lines_array(strip_bom("value"))).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("bigint")
    )


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """key, value of every stored line: split at the first tab; a line without
    a tab has value ''."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    key, value = split_record("value")
    return lines.select(key.alias("key"), value.alias("value"))


def write_key_values(
    df: DataFrame,
    key: str | Column,
    value: str | Column,
    path: str,
    mode: str = "errorifexists",
    order_by: list[Column] | None = None,
) -> None:
    """Write ``key<TAB>value`` lines sorted by ``order_by`` (default: the key).

    ``mode='errorifexists'`` fails when ``path`` exists; ``'overwrite'``
    replaces earlier output.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    order = order_by if order_by is not None else [k]
    out = df.orderBy(*order).select(F.concat(k.cast("string"), F.lit("\t"), v.cast("string")).alias("value"))
    out.write.mode(mode).text(path)


def overwrite_key_values(
    df: DataFrame, key: str | Column, value: str | Column, path: str, order_by: list[Column] | None = None
) -> None:
    """:func:`write_key_values` replacing any earlier output at ``path``."""
    write_key_values(df, key, value, path, mode="overwrite", order_by=order_by)
