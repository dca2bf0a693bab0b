"""Language of whole texts, by prediction by partial matching (PPM) over bytes.

For each language, labelled texts fill a context tree: how often each byte follows
the two, the one, and no bytes before it. A context that has not seen a byte
escapes to the next shorter one, at a price that grows with the number of
different bytes the context has seen. The counts are then frozen. A text's code
length under a language is the sum of its bytes' prices, and the language with the
shortest code wins.

Letters count in lower case, and all other ASCII characters as one blank, so that
digits, markup and upper case don't speak for a language.

The trees come from all labelled texts: tasks count, Spark adds the counts up, and
the driver gets one row per language and byte triple. That number follows the
languages' spelling, not the corpus. The finished price table is a few megabytes.

A null text, and one without any letter, is ``und`` with score 0. So is every text
if nothing was labelled. If two languages give equally short codes, the first in order of
name wins. Repeated rows teach each time and are all predicted; an empty table gives an
empty result. Only the columns named in a call are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.batches import runs_of_texts
from lexitally.session import read_table

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

# Symbols: 0 for a blank, 1 to 26 for letters, one for each byte beyond ASCII.
SYMBOL = np.array(
    [b - 96 if 97 <= b <= 122 else b - 101 if b >= 128 else 0 for b in range(256)], dtype=np.int32
)
N = int(SYMBOL.max()) + 1
# Symbols scored at a time: bounds a task's memory for texts of any length.
BLOCK = 250_000


def symbols_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of the texts in a row, two blanks before each text, and the row's
    text numbers. The blanks are the first bytes' context."""
    raw = [b"  " + text.lower().encode(errors="replace") for text in texts]
    return SYMBOL[np.frombuffer(b"".join(raw), dtype=np.uint8)], np.repeat(np.arange(len(raw)), [len(r) for r in raw])


def triple_counts(texts: Iterable[str | None]) -> Iterator[tuple[int, int]]:
    """(byte triple, occurrences) over the texts, in several parts."""
    for run in runs_of_texts(texts, BLOCK):
        s, _ = symbols_of(run)
        for at in range(0, len(s), BLOCK):
            part = s[at : at + BLOCK + 2]
            codes, n = np.unique((part[:-2] * N + part[1:-1]) * N + part[2:], return_counts=True)
            yield from zip(codes.tolist(), n.tolist())


@dataclass
class ContextTrees:
    """Frozen prices in bits of every byte in every context, by language."""

    languages: list[str]
    #: For two bytes, the row of ``bits`` that prices what follows them.
    rows: np.ndarray
    #: (row, next byte, language)
    bits: np.ndarray

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> ContextTrees:
        """From the columns lang, triple and n."""
        languages = sorted(counts["lang"].unique())
        triples = counts["triple"].to_numpy(dtype=np.int64)
        contexts, row = np.unique(triples // N, return_inverse=True)
        seen = np.zeros((len(contexts), N, len(languages)))
        np.add.at(seen, (row, triples % N, np.searchsorted(languages, counts["lang"])), counts["n"].to_numpy())
        one = np.zeros((N, N, len(languages)))
        np.add.at(one, contexts % N, seen)

        flat = np.full((N, len(languages)), 1 / N)
        none = cls.escaping(one.sum(axis=0), flat)
        one = cls.escaping(one, none)
        two = cls.escaping(seen, one[contexts % N])
        # Two bytes never seen together are priced by the second alone.
        rows = len(contexts) + np.arange(N * N) % N
        rows[contexts] = np.arange(len(contexts))
        return cls(languages, rows, -np.log2(np.concatenate([two, one])).astype(np.float32))

    @staticmethod
    def escaping(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities from the counts of a context (next byte on the second-last axis),
        with an escape to those of the shorter context for bytes it has not seen."""
        different = (counts > 0).sum(axis=-2, keepdims=True)
        total = counts.sum(axis=-2, keepdims=True) + different
        escape = np.where(total > 0, different / np.maximum(total, 1), 1)
        return np.where(counts > 0, counts / np.maximum(total, 1), escape * shorter)

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text (rows) under each language (columns)."""
        s, text = symbols_of(texts)
        total = np.zeros((len(texts), len(self.languages)))
        table = self.bits.reshape(-1, len(self.languages))
        for at in range(0, len(s) - 2, BLOCK):
            part = s[at : at + BLOCK + 2]
            priced = table[self.rows[part[:-2] * N + part[1:-1]] * N + part[2:]]
            of = text[at + 2 : at + BLOCK + 2]
            # The two blanks between texts cost the same few bits everywhere.
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(of, priced[:, k], len(texts))
        return total

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """(language, its probability if all languages are equally likely) of each text."""
        for run in runs_of_texts(texts, BLOCK):
            if not self.languages:
                yield from [(UNKNOWN, 0.0)] * len(run)
                continue
            bits = self.code_lengths(run)
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            for text, k, p in zip(run, best.tolist(), score.tolist()):
                yield (self.languages[k], p) if LETTER.search(text) else (UNKNOWN, 0.0)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Context trees from all rows of ``labelled`` that have a text and a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                counted = pd.DataFrame(triple_counts(rows["text"]), columns=["triple", "n"])
                yield counted.groupby("triple", as_index=False).sum().assign(lang=lang)

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = rows.mapInPandas(count, "triple long, n long, lang string").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    return ContextTrees.fit(found) if len(found) else ContextTrees([], np.zeros(0), np.zeros(0))


def predictor(trees: ContextTrees):
    """Column function: the predicted language and its score as a struct."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(trees.predict(texts), columns=["lang_pred", "score"])

    return predict


def recognized(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language; if none was learned, a letter."""

    @F.pandas_udf("boolean")
    def has_letter(texts: pd.Series) -> pd.Series:
        return pd.Series([LETTER.search(text or "") is not None for text in texts], dtype=bool)

    if not trees.languages:
        return docs.where(has_letter(text_col))
    return docs.where(predictor(trees)(text_col)["lang_pred"] != UNKNOWN)


def predict_languages(
    docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text", keep: Iterable[str] = ()
) -> DataFrame:
    """(id_col, keep..., lang_pred, score) of every row."""
    columns = [id_col, *keep]
    return docs.select(*columns, predictor(trees)(text_col).alias("found")).select(*columns, "found.*")


def held_out(id_col: str) -> Column:
    """True for the fifth of ids, by checksum, that no tree learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; four fifths of the labels teach the trees."""
    docs = read_table(spark, base_dir, "documents")
    trees = fit_languages(docs.where(~held_out("doc_id")))
    found = predict_languages(docs, trees)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
