"""Every table query agrees row for row with its DuckDB statement at sf0.01."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck_for, sf_dir
from lexitally.plans import corpus, documents, expected_sql as R, stored

CASES = [
    (documents.split_document_lines, R.SPLIT_DOCUMENT_LINES),
    (documents.document_tokens, R.DOCUMENT_TOKENS),
    (documents.document_lowercase_tokens, R.DOCUMENT_LOWERCASE_TOKENS),
    (documents.document_uppercase_tokens, R.DOCUMENT_UPPERCASE_TOKENS),
    (documents.document_weighted_tokens, R.DOCUMENT_WEIGHTED_TOKENS),
    (documents.document_word_counts, R.DOCUMENT_WORD_COUNTS),
    (documents.document_histogram, R.DOCUMENT_HISTOGRAM),
    (documents.document_weight_sums, R.DOCUMENT_WEIGHT_SUMS),
    (documents.document_upper_running_counts, R.DOCUMENT_UPPER_RUNNING_COUNTS),
    (documents.document_integer_running_histogram, R.DOCUMENT_INTEGER_RUNNING_HISTOGRAM),
    (documents.document_token_stats, R.DOCUMENT_TOKEN_STATS),
    (documents.document_word_counts_by_lang, R.DOCUMENT_WORD_COUNTS_BY_LANG),
    (documents.document_histogram_by_lang, R.DOCUMENT_HISTOGRAM_BY_LANG),
    (documents.conversation_word_counts_by_role, R.CONVERSATION_WORD_COUNTS_BY_ROLE),
    (documents.page_word_counts, R.PAGE_WORD_COUNTS),
    (corpus.read_text_lines, R.CORPUS_LINES),
    (corpus.corpus_tokens, R.CORPUS_TOKENS),
    (corpus.word_counts, R.CORPUS_WORD_COUNTS),
    (corpus.upper_word_counts, R.CORPUS_UPPER_WORD_COUNTS),
    (corpus.word_histogram, R.CORPUS_HISTOGRAM),
    (corpus.upper_word_histogram, R.CORPUS_UPPER_HISTOGRAM),
    (corpus.upper_running_counts, R.CORPUS_UPPER_RUNNING_COUNTS),
    (corpus.weight_sums, R.CORPUS_WEIGHT_SUMS),
    (corpus.weight_running_sums, R.CORPUS_WEIGHT_RUNNING_SUMS),
    (corpus.words_by_frequency, R.CORPUS_WORDS_BY_FREQUENCY),
    (corpus.word_counts_per_file, R.CORPUS_WORD_COUNTS_PER_FILE),
    (corpus.word_counts_per_collection, R.CORPUS_WORD_COUNTS_PER_COLLECTION),
    (corpus.histogram_per_collection, R.CORPUS_HISTOGRAM_PER_COLLECTION),
    (corpus.cumulative_histogram, R.CORPUS_CUMULATIVE_HISTOGRAM),
    (corpus.case_variants_per_word, R.CORPUS_CASE_VARIANTS),
    (corpus.tokens_per_line_histogram, R.CORPUS_TOKENS_PER_LINE),
    (corpus.file_token_stats, R.CORPUS_FILE_TOKEN_STATS),
    (corpus.integer_tokens, R.CORPUS_INTEGER_TOKENS),
    (corpus.integer_counts, R.CORPUS_INTEGER_COUNTS),
    (corpus.integer_running_count, R.CORPUS_INTEGER_RUNNING_COUNT),
    (corpus.top_words, R.CORPUS_TOP_WORDS),
    (corpus.collection_top_words, R.CORPUS_COLLECTION_TOP_WORDS),
    (corpus.word_coverage_curve, R.CORPUS_COVERAGE_CURVE),
    (corpus.collection_exclusive_words, R.CORPUS_COLLECTION_EXCLUSIVE_WORDS),
    (corpus.list_input_files, R.CORPUS_INPUT_FILES),
    (corpus.undecodable_lines, R.CORPUS_UNREADABLE_LINES),
    (stored.parse_pair_records, R.PAIR_RECORDS),
    (stored.bad_pair_records, R.BAD_PAIR_RECORDS),
    (stored.saved_count_histograms, R.SAVED_COUNT_HISTOGRAMS),
    (stored.merge_pair_outputs, R.MERGED_PAIR_OUTPUTS),
    (stored.pair_file_integer_running_histogram, R.PAIR_FILE_INTEGER_RUNNING_HISTOGRAM),
    (stored.latest_successful_runs, R.LATEST_SUCCESSFUL_RUNS),
    (stored.runs_to_restart, R.RUNS_TO_RESTART),
]


@pytest.mark.parametrize("sf", ["sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__module__.split(".")[-1] + "." + q.__name__ for q, _ in CASES])
def test_query_matches_expected_sql(spark, sf, query, sql):
    base = sf_dir(sf)
    assert_same_rows(query(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__module__.split(".")[-1] + "." + q.__name__ for q, _ in CASES])
def test_query_matches_expected_sql_on_dirty_tables(spark, query, sql):
    base = sf_dir("odd")
    assert_same_rows(query(spark, base), duck_for(base), sql)
