"""Words and phrases that stand out: file keywords and common two-word phrases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import fold_lower, token_array
from lexitally.operators.ranking import top_k, top_k_per_group
from lexitally.plans import wordfreq
from lexitally.session import checkpoint_dir
from lexitally.sources.corpus import read_corpus_lines


def word_pairs(lines: DataFrame) -> DataFrame:
    """first, second: lower-cased neighbouring tokens of a line, neither of them empty."""
    tokens = lines.select(token_array("line").alias("t")).where(F.size("t") > 1)
    pairs = F.arrays_zip(
        F.slice("t", F.lit(1), F.size("t") - 1).alias("a"), F.slice("t", F.lit(2), F.size("t") - 1).alias("b")
    )
    found = tokens.select(F.explode(pairs).alias("p")).select("p.a", "p.b").where("a != '' and b != ''")
    return found.select(fold_lower("a").alias("first"), fold_lower("b").alias("second"))


def phrase_scores(pairs: DataFrame) -> DataFrame:
    """first, second, cnt, score of the pairs that occur more often than chance would have it.

    The score is the log-likelihood ratio of the pair's words being independent: high
    for pairs whose frequency their words' own frequencies do not explain.
    """
    checkpoint_dir(pairs.sparkSession)
    # Counted once; the totals of the words come from the counts, not from the text.
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    total = counts.agg(F.sum("cnt").cast("double")).scalar()
    firsts = counts.groupBy("first").agg(F.sum("cnt").cast("double").alias("a"))
    seconds = counts.groupBy("second").agg(F.sum("cnt").cast("double").alias("b"))
    n, a, b = F.col("cnt"), F.col("a"), F.col("b")

    def term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    rows = counts.join(firsts, "first").join(seconds, "second").withColumn("N", total)
    N = F.col("N")
    score = 2 * (
        term(n, a * b / N)
        + term(a - n, a * (N - b) / N)
        + term(b - n, (N - a) * b / N)
        + term(N - a - b + n, (N - a) * (N - b) / N)
    )
    return rows.where(n > a * b / N).select("first", "second", "cnt", score.alias("score"))


def common_phrases(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """rank, first, second, cnt, score of the k best-scoring phrases of the corpus."""
    scores = phrase_scores(word_pairs(read_corpus_lines(spark, base_dir)))
    # Rounded, so that the order does not hang on the last bits of a sum.
    order = [F.round("score", 3).desc(), F.col("first").asc(), F.col("second").asc()]
    return top_k(scores, order, k).select("rank", "first", "second", "cnt", "score")


def keyword_scores(counts: DataFrame) -> DataFrame:
    """file_id, word, tf, df, score from the columns file_id, word and cnt.

    ``score`` is tf * ln(files / df): high for words frequent in the file and rare in
    others. Words of every file are left out.
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.where("word != ''").checkpoint()
    files = counts.agg(F.count_distinct("file_id")).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rows = counts.join(spread, "word").withColumn("files", files).where("df < files")
    score = F.col("cnt") * F.ln(F.col("files") / F.col("df"))
    return rows.select("file_id", "word", F.col("cnt").alias("tf"), "df", score.alias("score"))


def file_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """file_id, rank, word, tf, df, score: the k most characteristic words of each file."""
    scores = keyword_scores(wordfreq.word_counts(read_corpus_lines(spark, base_dir), groups=["file_id"]))
    order = [F.round("score", 6).desc(), F.col("word").asc()]
    return top_k_per_group(scores, ["file_id"], order, k).select("file_id", "rank", "word", "tf", "df", "score")
