"""Word counts kept current while new corpus files land in a folder.

Each landed file holds the lines read from one or more corpus files
(line_id, file_id, line_no, byte_offset, line). Spark's file stream source
takes up every new file exactly once (its checkpoint lists the files already
read) and, like a batch file reader, skips files and folders whose names
start with '_' or '.'. Lines of files that are not listed as visible in
``corpus_files`` are dropped by a stream-static join, and a line read twice,
even in different batches, counts once thanks to streaming deduplication on
line_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.functions import strip_bom
from lexitally.operators.counting import sum_by_key
from lexitally.plans.wordfreq import word_counts
from lexitally.sources.corpus import visible_files
from lexitally.sources.snapshots import BatchLogTable
from lexitally.streaming.sinks import append_into, run_batches

LINES_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, byte_offset bigint, line string"
COUNTS_SCHEMA = "file_id bigint, word string, cnt bigint"


def read_line_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def folder_word_count_stream(
    lines: DataFrame, counts_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each batch's word counts by file to the log under ``counts_root``."""
    log = BatchLogTable(lines.sparkSession, counts_root)

    def handle(batch: DataFrame, name: str) -> None:
        text = batch.select("file_id", strip_bom("line").alias("line"))
        append_into(log, word_counts(text, ["file_id"]), name)

    new_lines = lines.where(F.col("line").isNotNull()).dropDuplicates(["line_id"])
    return run_batches(new_lines, "append", handle, checkpoint, available_now)


def folder_word_counts(corpus_files: DataFrame, counts_root: str) -> DataFrame:
    """word, cnt over all lines taken up so far of the files that are listed and visible now."""
    counts = BatchLogTable(corpus_files.sparkSession, counts_root).read(COUNTS_SCHEMA)
    listed = visible_files(corpus_files).select("file_id")
    return sum_by_key(counts.join(listed, on="file_id", how="left_semi"), ["word"], "cnt", "cnt")
