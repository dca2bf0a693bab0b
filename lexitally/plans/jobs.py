"""End-to-end counting jobs that store their result as sorted text.

These are the batch jobs of a classic word-frequency toolkit: word count,
weighted word sums, the upper-case chain, running counts, and the two-stage
histogram jobs that hand their first result to the second stage through a
stored text folder. Each job

* reads the corpus tables under a folder (visible files, each line once), or
  any DataFrame of lines, for example text files read with
  :mod:`lexitally.sources.textfiles`,
* writes ``key<TAB>value`` lines sorted by key (UTF-8 byte order for words,
  numeric order for numbers) to its output folder, and
* returns the stored result read back as typed columns, so what a caller
  sees is exactly what was written.

Output folders default to fresh folders under the session's checkpoint folder.
Errors propagate: a failed stage fails the whole job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counting import histogram
from lexitally.plans import corpus, wordfreq
from lexitally.session import work_path
from lexitally.sources import fs
from lexitally.sources.corpus import load_corpus, unreadable_lines, visible_lines
from lexitally.sources.textfiles import read_key_values, write_key_values

FAIL_IF_EXISTS = "errorifexists"
REPLACE = "overwrite"


def _read_counts(spark: SparkSession, path: str, key: str, value: str, key_type: str = "string") -> DataFrame:
    kv = read_key_values(spark, path)
    return kv.select(
        F.col("key").cast(key_type).alias(key) if key_type != "string" else F.col("key").alias(key),
        F.col("value").cast("bigint").alias(value),
    )


def _corpus(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Lines to count: a DataFrame with a ``line`` column (and ``file_id`` or
    ``path`` plus ``line_no`` for weights), or the folder of corpus tables."""
    return source if isinstance(source, DataFrame) else corpus.read_corpus_lines(spark, source)


def word_count_job(spark: SparkSession, source: str | DataFrame, output_dir: str | None = None) -> DataFrame:
    """word<TAB>cnt lines; fails when the output folder already exists."""
    out = output_dir or work_path(spark, "word-count")
    counts = wordfreq.word_counts(_corpus(spark, source))
    write_key_values(counts, "word", "cnt", out, mode=FAIL_IF_EXISTS)
    return _read_counts(spark, out, "word", "cnt")


def word_weight_sum_job(spark: SparkSession, source: str | DataFrame, output_dir: str | None = None) -> DataFrame:
    """word<TAB>weight_sum lines; fails when the output folder already exists.
    Weights are drawn from (file_id or path, line_no, pos)."""
    out = output_dir or work_path(spark, "word-weight-sum")
    lines = _corpus(spark, source)
    id_col = "file_id" if "file_id" in lines.columns else "path"
    sums = wordfreq.weight_sums(wordfreq.weighted_words(lines, id_col))
    write_key_values(sums, "word", "weight_sum", out, mode=FAIL_IF_EXISTS)
    return _read_counts(spark, out, "word", "weight_sum")


def upper_word_count_job(spark: SparkSession, source: str | DataFrame, output_dir: str | None = None) -> DataFrame:
    """Tokenize and upper-case in one pass, count, write word<TAB>cnt lines,
    replacing earlier output."""
    out = output_dir or work_path(spark, "upper-word-count")
    counts = wordfreq.upper_word_counts(_corpus(spark, source))
    write_key_values(counts, "word", "cnt", out, mode=REPLACE)
    return _read_counts(spark, out, "word", "cnt")


def _upper_running(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return wordfreq.running_word_counts(wordfreq.upper_word_counts(_corpus(spark, source)))


def upper_word_running_count_job(
    spark: SparkSession, source: str | DataFrame, output_dir: str | None = None
) -> DataFrame:
    """word<TAB>running_cnt lines, replacing earlier output."""
    out = output_dir or work_path(spark, "upper-running-count")
    write_key_values(_upper_running(spark, source), "word", "running_cnt", out, mode=REPLACE)
    return _read_counts(spark, out, "word", "running_cnt")


def words_by_frequency_job(spark: SparkSession, source: str | DataFrame, output_dir: str | None = None) -> DataFrame:
    """freq<TAB>word lines sorted by freq, then word."""
    out = output_dir or work_path(spark, "words-by-frequency")
    counts = wordfreq.word_counts(_corpus(spark, source))
    swapped = counts.select(F.col("cnt").alias("freq"), "word")
    write_key_values(swapped, "freq", "word", out, mode=REPLACE, order_by=[F.col("freq"), F.col("word")])
    kv = read_key_values(spark, out)
    return kv.select(F.col("key").cast("bigint").alias("freq"), F.col("value").alias("word"))


def histogram_from_saved_counts(spark: SparkSession, stored: str) -> DataFrame:
    """freq, n_words from a folder of stored word<TAB>cnt lines (the empty
    word is a line starting with a tab): the second stage of the two-stage
    histogram jobs, usable on any stored word-count output."""
    counts = _read_counts(spark, stored, "word", "cnt")
    return histogram(counts, "cnt")


def word_count_histogram_job(
    spark: SparkSession, source: str | DataFrame, output_dir: str | None = None, intermediate_dir: str | None = None
) -> DataFrame:
    """Two chained jobs: store word counts as text, then read them back and
    write freq<TAB>n_words lines sorted by freq.

    The first stage writes into a fresh folder of this run inside the
    intermediate folder, and that run folder is removed after both stages
    succeed; it is kept for inspection when a stage fails."""
    out = output_dir or work_path(spark, "word-count-histogram")
    parent = intermediate_dir or work_path(spark, "word-count-histogram-stage1")
    existed = fs.exists(spark, parent)
    inter = f"{parent.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    counts = wordfreq.word_counts(_corpus(spark, source))
    write_key_values(counts, "word", "cnt", inter, mode=REPLACE)
    hist = histogram_from_saved_counts(spark, inter)
    write_key_values(hist, "freq", "n_words", out, mode=REPLACE)
    # Remove only what this run made: the whole intermediate folder, or its part of
    # one that was there before.
    fs.delete_own(spark, inter if existed else parent)
    return _read_counts(spark, out, "freq", "n_words", key_type="bigint")


def upper_word_count_histogram_job(
    spark: SparkSession, source: str | DataFrame, output_dir: str | None = None, intermediate_dir: str | None = None
) -> DataFrame:
    """The histogram through the upper-case chain: store upper-cased word
    counts as text, read them back, write freq<TAB>n_words sorted by freq.
    Both folders replace earlier output."""
    out = output_dir or work_path(spark, "upper-histogram")
    inter = intermediate_dir or work_path(spark, "upper-histogram-stage1")
    counts = wordfreq.upper_word_counts(_corpus(spark, source))
    write_key_values(counts, "word", "cnt", inter, mode=REPLACE)
    hist = histogram_from_saved_counts(spark, inter)
    write_key_values(hist, "freq", "n_words", out, mode=REPLACE)
    return _read_counts(spark, out, "freq", "n_words", key_type="bigint")


def integer_running_histogram_job(
    spark: SparkSession, source: str | DataFrame, output_dir: str | None = None, intermediate_dir: str | None = None
) -> DataFrame:
    """The chained job as written: store word<TAB>running_cnt text, read it
    back, collect every running total and every numeric word, and write
    num<TAB>running_n lines sorted by num. Both folders replace earlier output."""
    out = output_dir or work_path(spark, "integer-running-histogram")
    inter = intermediate_dir or work_path(spark, "integer-running-histogram-stage1")
    write_key_values(_upper_running(spark, source), "word", "running_cnt", inter, mode=REPLACE)
    stored = _read_counts(spark, inter, "word", "running_cnt")
    result = wordfreq.integer_running_histogram(stored)
    write_key_values(result, "num", "running_n", out, mode=REPLACE)
    return _read_counts(spark, out, "num", "running_n", key_type="bigint")


def read_lines_job(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Read the corpus as lines, sending undecodable lines to a quarantine
    table (parquet) first; returns line_id, file_id, path, line_no, line."""
    files, lines = load_corpus(spark, base_dir)
    quarantine = quarantine_dir or work_path(spark, "unreadable-lines")
    unreadable_lines(files, lines).write.mode(REPLACE).parquet(quarantine)
    return visible_lines(files, lines).select("line_id", "file_id", "path", "line_no", "line")


def quarantine_unreadable_lines_job(
    spark: SparkSession, base_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Write the undecodable lines of visible files to their own table and
    return that table."""
    quarantine = quarantine_dir or work_path(spark, "unreadable-lines")
    unreadable_lines(*load_corpus(spark, base_dir)).write.mode(REPLACE).parquet(quarantine)
    return spark.read.parquet(quarantine)
