"""Text held in a table column, treated as one text file per row.

Used for the ``documents`` table (doc_id, text, lang, ...), chat turns
(``conversations``: conv_id, turn, role, text) and raw web pages (``pages``:
page_id, url, html). Each value is split into lines the way a line reader
splits a file (see :func:`lexitally.functions.text_lines_array`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.tokens import split_lines
from lexitally.session import read_table, spread


def table_lines(df: DataFrame, text_col: str, keep: Sequence[str], id_col: str | None = None) -> DataFrame:
    """Lines of every row's text, with ``keep`` columns and a 0-based line_no.

    ``id_col`` names a unique row id used to spread a coarse input evenly."""
    return split_lines(spread(df.select(*keep, text_col), key=id_col), text_col=text_col, keep=keep)


def document_lines(spark: SparkSession, base_dir: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Lines of the ``documents`` table: doc_id, line_no, line (plus ``keep``)."""
    keep = list(dict.fromkeys(["doc_id", *keep]))
    return table_lines(read_table(spark, base_dir, "documents"), "text", keep, id_col="doc_id")
