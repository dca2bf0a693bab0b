"""Likely typing errors: rare words that are one slip away from a far more common word.

A slip leaves out, adds or replaces one letter, or swaps two neighbours. Two words are one
slip apart exactly if they become equal once at most one letter is taken out of each, at
places that fit. So every word is listed under itself and under itself without each of its
letters, and an equality join finds all pairs. What is listed under one entry of n letters
are at most 26 * (n + 1) words besides the entry, so no entry is ever hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.plans import wordfreq
from lexitally.plans.expected_sql import CORPUS_TOKENS_CTE
from lexitally.session import checkpoint_dir
from lexitally.sources.corpus import read_corpus_lines


def shortened(words: DataFrame) -> DataFrame:
    """word, cnt, entry, gone, letter: ``entry`` is the word without its letter number
    ``gone``, or the word itself where ``gone`` is 0."""
    places = F.sequence(F.lit(0), F.length("word"))
    rows = words.select("word", "cnt", F.explode(places).alias("gone"))
    entry = F.when(F.col("gone") == 0, F.col("word")).otherwise(
        F.concat(F.substring("word", F.lit(1), F.col("gone") - 1), F.substring("word", F.col("gone") + 1, F.length("word")))
    )
    letter = F.when(F.col("gone") > 0, F.substring("word", F.col("gone"), F.lit(1)))
    return rows.select("word", "cnt", entry.alias("entry"), "gone", letter.alias("letter"))


def likely_typos(counts: DataFrame, times: int = 100) -> DataFrame:
    """word, cnt, suggestion, suggestion_cnt from the columns word and cnt.

    The suggestion is the most frequent word one slip away with at least ``times`` the
    word's count; ties go to the first in UTF-8 byte order. Only words of the letters a-z
    take part. A suggestion can itself be taken for an error.
    """
    checkpoint_dir(counts.sparkSession)
    words = counts.where(F.col("word").rlike("^[a-z]+$")).select("word", "cnt").checkpoint()
    rare = shortened(words)
    common = shortened(words.where(F.col("cnt") >= times)).toDF("suggestion", "suggestion_cnt", "entry", "at", "put")
    gone, at = F.col("gone"), F.col("at")
    slip = (
        (gone == at)  # one letter replaced
        | (gone == 0)  # one letter left out
        | (at == 0)  # one letter added
        | ((F.abs(gone - at) == 1) & (F.col("letter") == F.col("put")))  # two neighbours swapped
    )
    # Equal words never pass: none is ``times`` as frequent as itself.
    found = rare.join(common, "entry").where((F.col("suggestion_cnt") >= times * F.col("cnt")) & slip)
    best = F.min(F.struct((-F.col("suggestion_cnt")).alias("n"), "suggestion")).alias("b")
    return found.groupBy("word", "cnt").agg(best).select(
        "word", "cnt", F.col("b.suggestion").alias("suggestion"), (-F.col("b.n")).alias("suggestion_cnt")
    )


def suggest_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely typing errors among the words of the corpus."""
    return likely_typos(wordfreq.word_counts(read_corpus_lines(spark, base_dir)))


# The same in DuckDB's SQL, by comparing all pairs.
SUGGEST_SPELLINGS_SQL = CORPUS_TOKENS_CTE + r""",
w AS (SELECT word, cnt FROM wc WHERE regexp_full_match(word, '[a-z]+'))
SELECT a.word, a.cnt, b.word AS suggestion, b.cnt AS suggestion_cnt
FROM w a JOIN w b ON b.cnt >= 100 * a.cnt AND abs(length(a.word) - length(b.word)) <= 1
                 AND damerau_levenshtein(a.word, b.word) = 1
QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.cnt DESC, b.word) = 1"""
