"""Row-generating operators: lines to tokens, case folding, weights, integers.

Each takes a DataFrame and column names and returns a DataFrame, so they
compose with ``df.transform``. They are narrow transformations: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions import (
    DEFAULT_SEED,
    fold_lower,
    fold_upper,
    is_plain_int,
    plain_int,
    position_weight,
    text_lines_array,
    token_array,
)


def split_lines(
    df: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    line_col: str = "line",
    line_no_col: str = "line_no",
) -> DataFrame:
    """One row per line of each text value, treating each value as one file.

    Null and empty texts give no rows; ``line_no`` is 0-based.
    """
    return df.select(
        *keep,
        F.posexplode(text_lines_array(text_col)).alias(line_no_col, line_col),
    ).withColumn(line_no_col, F.col(line_no_col).cast("bigint"))


def tokenize(
    df: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = (),
    token_col: str = "token",
    pos_col: str | None = "pos",
) -> DataFrame:
    """One row per token of each line (see :func:`lexitally.functions.token_array`).

    With ``pos_col`` the 0-based position of the token in its line is kept.
    """
    tokens = token_array(line_col)
    if pos_col is None:
        return df.select(*keep, F.explode(tokens).alias(token_col))
    return df.select(*keep, F.posexplode(tokens).alias(pos_col, token_col)).withColumn(
        pos_col, F.col(pos_col).cast("bigint")
    )


def words(df: DataFrame, line_col: str = "line", keep: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """Lower-cased word of every token, without positions: the input of counts."""
    return df.select(*keep, F.explode(token_array(line_col)).alias("_t")).select(
        *keep, fold_lower("_t").alias(word_col)
    )


def lowercase_tokens(df: DataFrame, token_col: str = "token", word_col: str = "word") -> DataFrame:
    out = df.withColumn(word_col, fold_lower(token_col))
    return out if word_col == token_col else out.drop(token_col)


def uppercase_tokens(df: DataFrame, token_col: str = "token", word_col: str = "word") -> DataFrame:
    out = df.withColumn(word_col, fold_upper(token_col))
    return out if word_col == token_col else out.drop(token_col)


def unit_weights(df: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Pair each occurrence with 1."""
    return df.withColumn(weight_col, F.lit(1).cast("bigint"))


def random_weights(
    df: DataFrame,
    id_col: str,
    line_no_col: str = "line_no",
    pos_col: str = "pos",
    weight_col: str = "weight",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pair each token with its reproducible weight in -9..9."""
    return df.withColumn(weight_col, position_weight(id_col, line_no_col, pos_col, seed))


def extract_integers(df: DataFrame, token_col: str = "token", num_col: str = "num") -> DataFrame:
    """Keep tokens of ASCII digits whose value fits 32 bits; others are dropped."""
    return df.where(is_plain_int(token_col)).withColumn(num_col, plain_int(token_col)).drop(token_col)


def swap_key_value(df: DataFrame, key_col: str = "word", value_col: str = "cnt", new_key: str = "freq") -> DataFrame:
    """(word, cnt) to (freq, word)."""
    return df.select(F.col(value_col).alias(new_key), F.col(key_col))
