"""Column expressions: tokenizer, line splitting, case folding, weights."""

from lexitally.functions.text import (
    DELIMITER,
    INT32_MAX,
    LINE_BREAK,
    fold_lower,
    fold_upper,
    is_hidden_path,
    is_plain_int,
    plain_int,
    strip_bom,
    text_lines_array,
    token_array,
)
from lexitally.functions.weights import DEFAULT_SEED, position_weight

__all__ = [
    "DELIMITER",
    "DEFAULT_SEED",
    "INT32_MAX",
    "LINE_BREAK",
    "fold_lower",
    "fold_upper",
    "is_hidden_path",
    "is_plain_int",
    "plain_int",
    "position_weight",
    "strip_bom",
    "text_lines_array",
    "token_array",
]
