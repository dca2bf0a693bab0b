"""Queries over text stored in table columns: documents, conversations, pages.

Each query takes the session and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame. Queries with running
totals checkpoint their bucketed rows while the DataFrame is built; everything
else runs when the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions import fold_lower, fold_upper
from lexitally.operators.tokens import tokenize
from lexitally.plans import wordfreq
from lexitally.session import read_table
from lexitally.sources.documents import document_lines, table_lines


def split_document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, line_no, line: each document's text split like a text file."""
    return document_lines(spark, base_dir)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, line_no, pos, token (case kept)."""
    return tokenize(document_lines(spark, base_dir), keep=["doc_id", "line_no"])


def document_lowercase_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, line_no, pos, word: tokens folded to lower case after splitting."""
    t = document_tokens(spark, base_dir)
    return t.select("doc_id", "line_no", "pos", fold_lower("token").alias("word"))


def document_uppercase_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, line_no, pos, word: tokens folded to upper case after splitting."""
    t = document_tokens(spark, base_dir)
    return t.select("doc_id", "line_no", "pos", fold_upper("token").alias("word"))


def document_weighted_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, line_no, pos, word, weight (reproducible, in -9..9)."""
    return wordfreq.weighted_words(document_lines(spark, base_dir), "doc_id")


def document_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, cnt over the documents' text."""
    return wordfreq.word_counts(document_lines(spark, base_dir))


def document_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """freq, n_words: how many distinct lower-cased words share each count."""
    return wordfreq.word_histogram(document_word_counts(spark, base_dir))


def document_weight_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, weight_sum over the documents' weighted tokens."""
    return wordfreq.weight_sums(document_weighted_tokens(spark, base_dir))


def document_upper_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, running_cnt for upper-cased words in UTF-8 byte order."""
    counts = wordfreq.upper_word_counts(document_lines(spark, base_dir))
    return wordfreq.running_word_counts(counts)


def document_integer_running_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """num, running_n over the integers of the upper-case running counts."""
    return wordfreq.integer_running_histogram(document_upper_running_counts(spark, base_dir))


def document_token_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: n_lines, n_tokens, n_empty_tokens, n_words, n_freqs."""
    lines = document_lines(spark, base_dir)
    return wordfreq.token_stats(lines, wordfreq.word_counts(lines))


def document_word_counts_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """lang, word, cnt (null lang is one group)."""
    lines = document_lines(spark, base_dir, keep=["doc_id", "lang"])
    return wordfreq.word_counts(lines, groups=["lang"])


def document_histogram_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """lang, freq, n_words."""
    return wordfreq.word_histogram(document_word_counts_by_lang(spark, base_dir), groups=["lang"])


def conversation_word_counts_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """role, word, cnt over every conversation turn (repeated turns count)."""
    turns = read_table(spark, base_dir, "conversations")
    lines = table_lines(turns, "text", keep=["role"])
    return wordfreq.word_counts(lines, groups=["role"])


def page_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, cnt over raw page HTML; markup is text like any other."""
    pages = read_table(spark, base_dir, "pages")
    return wordfreq.word_counts(table_lines(pages, "html", keep=["page_id"], id_col="page_id"))

