"""Word-frequency computations over any DataFrame of lines.

These are the building blocks every table-specific query binds to its input:
a DataFrame with a ``line`` column (plus whatever grouping or identity
columns the caller keeps) goes in, a typed DataFrame comes out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions import fold_lower, fold_upper, is_plain_int, plain_int, token_array
from lexitally.operators.counting import count_by_key, histogram, sum_by_key
from lexitally.operators.running import running_total
from lexitally.operators.tokens import random_weights, tokenize


def word_counts(lines: DataFrame, groups: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """Occurrences of each lower-cased word (per group): groups..., word, cnt."""
    tokens = lines.select(*groups, F.explode(token_array(line_col)).alias("token"))
    words = tokens.select(*groups, fold_lower("token").alias("word"))
    return count_by_key(words, [*groups, "word"])


def upper_word_counts(lines: DataFrame, groups: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """Tokenize and upper-case in one pass (no stored intermediate), then count."""
    tokens = lines.select(*groups, F.explode(token_array(line_col)).alias("token"))
    words = tokens.select(*groups, fold_upper("token").alias("word"))
    return count_by_key(words, [*groups, "word"])


def word_histogram(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Number of distinct words per count value: groups..., freq, n_words."""
    return histogram(counts, "cnt", groups=groups)


def running_word_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., word, running_cnt): counts summed over all words of the group up to
    this one in UTF-8 byte order (Spark's string order), distributed by word ranges."""
    rows = counts.select(*groups, "word", "cnt")
    return running_total(rows, ["word"], {"running_cnt": "cnt"}, partition_by=groups).select(*groups, "word", "running_cnt")


def collected_integers(running: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Numbers found in (word, running_cnt) rows: every running total, plus
    every word that is a 32-bit non-negative integer. One row per number."""
    numeric_words = running.where(is_plain_int("word")).select(*groups, plain_int("word").alias("num"))
    totals = running.select(*groups, F.col("running_cnt").cast("bigint").alias("num"))
    return numeric_words.unionByName(totals)


def running_count_of_values(nums: DataFrame, value_col: str = "num", groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., num, running_n): how many values are at most each distinct value."""
    per_value = count_by_key(nums, [*groups, value_col], out="n")
    return running_total(per_value, [value_col], {"running_n": "n"}, partition_by=groups).select(
        *groups, value_col, "running_n"
    )


def integer_running_histogram(running: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The second stage of the chained job as written: running counts of the
    integers in a (word, running_cnt) table, optionally within groups."""
    return running_count_of_values(collected_integers(running, groups), groups=groups)


def weighted_words(lines: DataFrame, id_col: str, seed: int | None = None) -> DataFrame:
    """id, line_no, pos, word, weight for every token of lines with identity."""
    tokens = tokenize(lines, keep=[id_col, "line_no"])
    kwargs = {} if seed is None else {"seed": seed}
    weighted = random_weights(tokens, id_col, "line_no", "pos", **kwargs)
    return weighted.select(id_col, "line_no", "pos", fold_lower("token").alias("word"), "weight")


def weight_sums(weighted: DataFrame) -> DataFrame:
    """(word, weight_sum) over weighted tokens."""
    return sum_by_key(weighted, "word", "weight", "weight_sum")


def token_stats(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: n_lines, n_tokens, n_empty_tokens, n_words, n_freqs."""
    names = ["n_lines", "n_tokens", "n_empty_tokens", "n_words", "n_freqs"]
    n_lines = lines.agg(F.count(F.lit(1)).alias("n_lines"))
    totals = counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("word") == "", F.col("cnt"))), F.lit(0)).alias("n_empty_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.count_distinct("cnt").alias("n_freqs"),
    )
    # Two one-row results side by side: stack them and take each column's
    # only non-null value.
    stacked = n_lines.unionByName(totals, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).cast("bigint").alias(c) for c in names])


def tokens_per_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(k, n_lines): how many lines have exactly k tokens."""
    k = lines.select(F.size(token_array(line_col)).cast("bigint").alias("k"))
    return count_by_key(k, "k", out="n_lines")


def case_variants(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(word, n_tokens, n_variants): per lower-cased word, its tokens and the
    number of distinct case-kept spellings."""
    tokens = lines.select(F.explode(token_array(line_col)).alias("token"))
    per_spelling = count_by_key(tokens, "token", out="n")
    return per_spelling.groupBy(fold_lower("token").alias("word")).agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).cast("bigint").alias("n_variants")
    )
