"""Queries over the corpus as a line reader sees it (visible files, each line
once, byte-order marks removed): counts, histograms, rankings, statistics.

Each query takes the session and the folder holding ``corpus_files`` and
``text_lines`` and returns a DataFrame; running totals, ranks and the
histogram fixpoint materialize their intermediate rows in the checkpoint
folder while it is built, the rest runs when the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import token_array
from lexitally.operators.counting import count_by_key
from lexitally.operators.fits import iterate_histogram, zipf_fit
from lexitally.operators.ranking import top_k, top_k_per_group
from lexitally.operators.running import global_rank, running_total
from lexitally.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from lexitally.operators.tokens import extract_integers, tokenize
from lexitally.plans import wordfreq
from lexitally.sources.corpus import input_files, load_corpus, read_corpus_lines, unreadable_lines


# ---------------------------------------------------------------- reading
def read_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id, file_id, path, line_no, line: each line of each visible file once."""
    return read_corpus_lines(spark, base_dir, ["path"]).select("line_id", "file_id", "path", "line_no", "line")


def list_input_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """file_id, path, collection, n_lines, n_null_lines of every visible file."""
    return input_files(*load_corpus(spark, base_dir))


def undecodable_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id, file_id, path, line_no, byte_offset of null lines of visible files."""
    return unreadable_lines(*load_corpus(spark, base_dir))


def corpus_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id, file_id, line_no, pos, token (case kept)."""
    lines = read_corpus_lines(spark, base_dir)
    return tokenize(lines, keep=["line_id", "file_id", "line_no"])


# ---------------------------------------------------------------- counts
def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, cnt over the visible corpus lines."""
    return wordfreq.word_counts(read_corpus_lines(spark, base_dir))


def upper_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, cnt of upper-cased words."""
    return wordfreq.upper_word_counts(read_corpus_lines(spark, base_dir))


def word_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """freq, n_words over the corpus word counts."""
    return wordfreq.word_histogram(word_counts(spark, base_dir))


def upper_word_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """freq, n_words over the upper-cased word counts."""
    return wordfreq.word_histogram(upper_word_counts(spark, base_dir))


def upper_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, running_cnt of upper-cased words in UTF-8 byte order."""
    return wordfreq.running_word_counts(upper_word_counts(spark, base_dir))


def weighted_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """file_id, line_no, pos, word, weight; weights are drawn from
    (file_id, line_no, pos), so a line read twice weighs the same."""
    lines = read_corpus_lines(spark, base_dir)
    return wordfreq.weighted_words(lines, "file_id")


def weight_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, weight_sum."""
    return wordfreq.weight_sums(weighted_tokens(spark, base_dir))


def weight_running_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, running_weight: weight sums accumulated in word order."""
    sums = weight_sums(spark, base_dir)
    return running_total(sums, ["word"], {"running_weight": "weight_sum"}).select("word", "running_weight")


def words_by_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """freq, word: the word counts keyed by count."""
    return word_counts(spark, base_dir).select(F.col("cnt").alias("freq"), "word")


def word_counts_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """file_id, word, cnt."""
    return wordfreq.word_counts(read_corpus_lines(spark, base_dir), groups=["file_id"])


def word_counts_per_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """collection, word, cnt (null collection is one group)."""
    return wordfreq.word_counts(read_corpus_lines(spark, base_dir, ["collection"]), groups=["collection"])


def histogram_per_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """collection, freq, n_words."""
    return wordfreq.word_histogram(word_counts_per_collection(spark, base_dir), groups=["collection"])


def cumulative_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """freq, n_words, cum_words: words occurring at most freq times."""
    hist = word_histogram(spark, base_dir)
    return running_total(hist, ["freq"], {"cum_words": "n_words"}).select("freq", "n_words", "cum_words")


def case_variants_per_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, n_tokens, n_variants."""
    return wordfreq.case_variants(read_corpus_lines(spark, base_dir))


def tokens_per_line_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """k, n_lines: lines with exactly k tokens."""
    return wordfreq.tokens_per_line(read_corpus_lines(spark, base_dir))


def file_token_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """file_id, n_lines, n_tokens, n_empty_tokens, n_words per visible file
    with at least one readable line."""
    lines = read_corpus_lines(spark, base_dir)
    per_file_words = wordfreq.word_counts(lines, groups=["file_id"])
    word_stats = per_file_words.groupBy("file_id").agg(
        F.sum("cnt").alias("n_tokens"),
        F.sum(F.when(F.col("word") == "", F.col("cnt")).otherwise(0)).alias("n_empty_tokens"),
        F.count(F.lit(1)).alias("n_words"),
    )
    line_stats = count_by_key(lines, "file_id", out="n_lines")
    return line_stats.join(word_stats, on="file_id", how="left").select(
        "file_id",
        F.col("n_lines").cast("bigint"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_tokens", "n_empty_tokens", "n_words")],
    )


# ---------------------------------------------------------------- integers
def integer_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id, pos, num for every token that is a 32-bit non-negative integer."""
    tokens = corpus_tokens(spark, base_dir).select("line_id", "pos", "token")
    return extract_integers(tokens)


def integer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """num, n."""
    return count_by_key(integer_tokens(spark, base_dir), "num", out="n")


def integer_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """num, running_n: integer tokens at most num."""
    return wordfreq.running_count_of_values(integer_tokens(spark, base_dir).select("num"))


# ---------------------------------------------------------------- rankings
def _by_count() -> list:
    """Falling count, ties by word in UTF-8 byte order."""
    return [F.col("cnt").desc(), F.col("word").asc()]


def top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """rank, word, cnt of the k most frequent words (ties by word)."""
    return top_k(word_counts(spark, base_dir), _by_count(), k).select("rank", "word", "cnt")


def collection_top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """collection, rank, word, cnt: the k most frequent words per collection."""
    counts = word_counts_per_collection(spark, base_dir)
    return top_k_per_group(counts, ["collection"], _by_count(), k).select("collection", "rank", "word", "cnt")


def word_coverage_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """rank, word, cnt, cum_cnt, cum_share for all words by falling count."""
    counts = word_counts(spark, base_dir)
    ranked = global_rank(counts, _by_count(), cumulative={"cum_cnt": "cnt"})
    # The last running total is that of all tokens; the ranked rows are stored already.
    total = ranked.agg(F.max("cum_cnt")).scalar()
    return ranked.select("rank", "word", "cnt", "cum_cnt", (F.col("cum_cnt") / total).alias("cum_share"))


# ---------------------------------------------------------------- summaries
def approx_vocabulary_size(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """vocabulary_estimate: HLL++ estimate of the distinct lower-cased words,
    computed from the token stream without an exact distinct count."""
    lines = read_corpus_lines(spark, base_dir)
    words = lines.select(F.explode(token_array("line")).alias("t")).select(F.lower("t").alias("word"))
    return approx_distinct(words, "word", rsd=rsd, out="vocabulary_estimate")


def approx_heavy_hitters(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """word, cnt_estimate of the words making up at least ``share`` of all tokens."""
    lines = read_corpus_lines(spark, base_dir)
    words = lines.select(F.explode(token_array("line")).alias("t")).select(F.lower("t").alias("word"))
    return heavy_hitters(words, "word", share)


def approx_frequency_quantiles(
    spark: SparkSession, base_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """q, cnt_at_q: approximate quantiles of the per-word counts (rank error 0.01%)."""
    return approx_quantiles(word_counts(spark, base_dir), "cnt", quantiles, accuracy=10000, out="cnt_at_q")


def zipf_exponent_fit(spark: SparkSession, base_dir: str, min_count: int = 5) -> DataFrame:
    """s, a, r2, n_points of the power-law fit of count against frequency rank."""
    return zipf_fit(word_counts(spark, base_dir), min_count=min_count)


def iterated_histogram_fixpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """step, value, n: frequency-of-frequency applied until nothing changes."""
    return iterate_histogram(word_counts(spark, base_dir))


def collection_exclusive_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """collection, n_exclusive_words, n_exclusive_tokens, n_words: per
    collection, the distinct words that occur in no other collection and
    their tokens, next to its whole vocabulary size (null collection is one
    group). Shows how much of each collection's vocabulary is its own."""
    per_collection = word_counts_per_collection(spark, base_dir)
    spread_of_word = count_by_key(per_collection, "word", out="n_collections")
    exclusive = spread_of_word.where(F.col("n_collections") == 1).select("word")
    tagged = per_collection.join(exclusive.withColumn("_own", F.lit(1)), on="word", how="left")
    return tagged.groupBy("collection").agg(
        F.count(F.col("_own")).cast("bigint").alias("n_exclusive_words"),
        F.coalesce(F.sum(F.when(F.col("_own") == 1, F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_exclusive_tokens"),
        F.count(F.lit(1)).cast("bigint").alias("n_words"),
    )
