"""Column expressions for splitting text into lines and word tokens.

Every function returns a ``Column`` built from Spark's own expressions, so the
work stays inside whole-stage code generation and needs no Python worker.

Tokenizing rule (Java's ``line.split("[^a-zA-Z0-9]")`` applied to each line of a file):

* every character that is not an ASCII letter or digit is one delimiter; a
  supplementary code point such as an emoji is one delimiter, as in Java regex;
* empty pieces before the first letter or digit and between two adjacent
  delimiters are kept, so the empty word ``''`` is a word;
* empty pieces after the last letter or digit are dropped;
* an empty line yields one empty token, and a non-empty line without any
  letter or digit yields no token at all.

Spark's ``split`` keeps trailing empty pieces, so the pieces after the last
letter or digit are removed before splitting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter class of the tokenizer: anything outside ASCII letters and digits.
DELIMITER = "[^a-zA-Z0-9]"
# The ASCII members of that class (built by rule: code points 0-127 that are
# not letters or digits), and a pattern for every code point beyond ASCII.
_ASCII_DELIMITERS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_NON_ASCII = "[^\\x00-\\x7F]"
# Line terminators of a text file: CRLF counts as one terminator.
LINE_BREAK = "\r\n|\r|\n"
# A UTF-8 byte-order mark as decoded at the start of a file's first line.
BOM = "\ufeff"
# Largest value a 32-bit signed integer parse accepts.
INT32_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(line: str | Column) -> Column:
    """Tokens of one line as ``array<string>``, following the rule above.

    Null lines give null (and so no rows when exploded).
    """
    line = _col(line)
    # A non-empty line without letters or digits has no tokens.
    no_word = (line != F.lit("")) & ~line.rlike("[a-zA-Z0-9]")
    # Every delimiter becomes one space: ASCII delimiters through a
    # character-table translate (no regex), then each remaining non-ASCII
    # code point through one regex pass that only matches those. Trimming
    # trailing spaces drops the pieces after the last letter or digit, and
    # splitting on a single literal space keeps the leading and inner empty
    # pieces. An empty line splits into the one empty token.
    ascii_spaced = F.translate(line, _ASCII_DELIMITERS, " " * len(_ASCII_DELIMITERS))
    spaced = F.rtrim(F.regexp_replace(ascii_spaced, _NON_ASCII, " "))
    return F.when(no_word, F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def text_lines_array(text: str | Column) -> Column:
    """Lines of a whole text as ``array<string>``.

    One final terminator is removed first, so ``'a\\n'`` is one line and
    ``'\\n'`` is one empty line. Null or empty text gives null.
    """
    text = _col(text)
    n = F.length(text)
    trimmed = (
        F.when(text.endswith("\r\n"), text.substr(F.lit(1), n - 2))
        .when(text.endswith("\n") | text.endswith("\r"), text.substr(F.lit(1), n - 1))
        .otherwise(text)
    )
    # CRLF, then a lone CR, become LF by literal replaces, so one literal
    # character splits the lines.
    unified = F.replace(F.replace(trimmed, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    return F.when(text.isNull() | (text == F.lit("")), F.lit(None)).otherwise(F.split(unified, "\n"))


def strip_bom(line: str | Column) -> Column:
    """Remove one leading U+FEFF, leaving everything else unchanged."""
    line = _col(line)
    return F.when(line.startswith(BOM), line.substr(F.lit(2), F.length(line))).otherwise(line)


def fold_lower(token: str | Column) -> Column:
    """ASCII lower case. Tokens hold only ASCII letters and digits, so Spark's
    ``lower`` folds exactly A-Z to a-z here."""
    return F.lower(_col(token))


def fold_upper(token: str | Column) -> Column:
    """ASCII upper case (see :func:`fold_lower`)."""
    return F.upper(_col(token))


def is_plain_int(token: str | Column) -> Column:
    """True for a token of ASCII digits only whose value fits a signed 32-bit
    integer (leading zeros allowed). Mirrors ``Integer.parseInt`` on tokens
    that can contain no sign."""
    token = _col(token)
    return token.rlike("^[0-9]+\\z") & token.try_cast("int").isNotNull()


def plain_int(token: str | Column) -> Column:
    """The value of a token accepted by :func:`is_plain_int` as ``bigint``,
    else null."""
    token = _col(token)
    return F.when(token.rlike("^[0-9]+\\z"), token.try_cast("int").cast("bigint"))


def is_hidden_path(path: str | Column) -> Column:
    """True when a path component (text between slashes) starts with '_' or
    '.', the files a Hadoop or Spark file reader skips."""
    return _col(path).rlike("(^|/)[_.]")
