"""Token counts of whole texts under a sentencepiece BPE vocabulary.

The count is the number of pieces the sentencepiece library would return,
without begin, end or added special tokens. The library itself is only used to
read the model file on the driver; the merging runs on arrays inside Spark
tasks:

1. a text is cut where no piece of the vocabulary can reach across (before a run
   of blanks, around line breaks, and in long stretches without blanks between letters
   that no piece holds side by side), so that equal chunks are merged once;
2. the chunks a task has not met yet are laid out as one ragged array of symbols;
3. in every round each chunk applies its own lowest-ranked pair, all chunks at
   once, until no chunk has a pair left;
4. the surviving symbols are counted. A character the vocabulary lacks counts
   as its UTF-8 bytes.

Null and empty texts have 0 tokens. Only the id and text columns are read, so
further columns of the input, whatever their names, do not matter.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.batches import runs_of_texts
from lexitally.session import read_table

BLANK = "▁"  # how the vocabulary spells a blank
NO_PAIR = np.iinfo(np.int32).max
# Chunks a task remembers; the memory for them stays near 100 MB.
REMEMBERED = 500_000
# Chunks of more characters are searched for further places to cut. A chunk may need a
# round for each pair it holds, so its time would grow with the square of its length.
LONG = 64


class PieceMerges:
    """Merge table of a sentencepiece BPE model: which two symbols join, and when."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids if i not in special}
        chars = sorted({c for piece in scores for c in piece})
        symbols = [*chars, *(p for p in scores if len(p) > 1)]
        number = {p: k for k, p in enumerate(symbols)}
        # Equal scores share a rank: the leftmost such pair then goes first.
        order = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        joins = sorted(
            (number[piece[:cut]] * len(symbols) + number[piece[cut:]], order[score], number[piece])
            for piece, score in scores.items()
            for cut in range(1, len(piece))
            if piece[:cut] in number and piece[cut:] in number
        )
        self.pairs, self.ranks, self.joined = (np.array(x) for x in zip(*joins))
        self.ranks = self.ranks.astype(np.int32)
        self.n_symbols = len(symbols)
        self.chars = np.array([ord(c) for c in chars], dtype=np.uint32)
        self.is_piece = np.array([c in scores for c in chars])
        place = {c: k for k, c in enumerate(chars)}
        self.doubles = np.array([place[p[0]] * len(chars) + place[p[1]] for p in scores if len(p) == 2])
        triples = {p[k : k + 3] for p in scores for k in range(len(p) - 2)}
        self.triples = np.array([(place[a] * len(chars) + place[b]) * len(chars) + place[c] for a, b, c in triples])
        # Line ends and tabs that no longer piece contains stand alone; so does
        # any blank that follows another character.
        longer = "".join(p for p in scores if len(p) > 1)
        alone = "".join(c for c in "\n\r\t" if c not in longer)
        if any(BLANK in p.lstrip(BLANK) for p in scores):
            raise ValueError("pieces with a blank behind another character are not supported")
        self.chunk = re.compile(f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +")

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that are merged independently of each other."""
        found = self.chunk.findall(" " + text.replace(BLANK, " ")) if text else []
        if all(len(c) <= LONG for c in found):
            return found
        return [part for c in found for part in (self.cut(c) if len(c) > LONG else [c])]

    def cut(self, chunk: str) -> list[str]:
        """``chunk`` cut between neighbours that no merge can join.

        A piece over both neighbours is either the two alone, or it holds one more
        character on some side of them.
        """
        codes = np.frombuffer(chunk.replace(" ", BLANK).encode("utf-32-le"), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1).astype(np.int64)
        known, n = self.chars[at] == codes, len(self.chars)
        pair = at[:-1] * n + at[1:]
        three = np.isin(pair[:-1] * n + at[2:], self.triples)
        joined = np.isin(pair, self.doubles)
        joined[:-1] |= three
        joined[1:] |= three
        joined &= known[:-1] & known[1:]
        ends = [0, *(np.flatnonzero(~joined) + 1).tolist(), len(chunk)]
        return [chunk[a:b] for a, b in zip(ends, ends[1:])]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of each pair; ``NO_PAIR`` where two symbols don't join."""
        key = left * self.n_symbols + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], NO_PAIR), self.joined[at]

    def count(self, chunks: list[str]) -> np.ndarray:
        """Number of tokens of each chunk (none may be empty)."""
        codes = np.frombuffer("".join(chunks).replace(" ", BLANK).encode("utf-32-le"), dtype=np.uint32)
        row = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        known = self.chars[at] == codes
        utf8 = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        weight = np.where(known & self.is_piece[at], 1, utf8)
        symbol = np.where(known, at, -1).astype(np.int64)
        total = np.zeros(len(chunks), dtype=np.int64)
        while len(symbol):
            rank, joined = self.lookup(symbol[:-1], symbol[1:])
            rank[row[:-1] != row[1:]] = NO_PAIR
            rank = np.append(rank, NO_PAIR)
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            size = np.diff(np.append(first, len(row)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            over = lowest == NO_PAIR
            total += np.bincount(row[over], weight[over], len(total)).astype(np.int64)
            pick = np.flatnonzero((rank == lowest) & ~over)
            # Of overlapping picks (as in "aaa"), every other one counts from the left.
            run = np.maximum.accumulate(np.where(np.diff(pick, prepend=-2) > 1, pick, 0))
            pick = pick[(pick - run) % 2 == 0]
            symbol[pick] = joined[pick]
            weight[pick] = 1
            keep = ~over
            keep[pick + 1] = False
            symbol, weight, row = symbol[keep], weight[keep], row[keep]
        return total


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_tokens): UTF-8 bytes and tokens of every whole text."""
    merges = PieceMerges(model_path)

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            counts = []
            for run in runs_of_texts(texts):
                parts = [merges.chunks(text) for text in run]
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*parts).difference(known))
                if new:
                    known.update(zip(new, merges.count(new).tolist()))
                counts += [sum(map(known.__getitem__, chunks)) for chunks in parts]
            yield pd.Series(counts, dtype="int64")

    return docs.select(
        id_col,
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(text_col).alias("n_tokens"),
    )


def document_token_counts(
    spark: SparkSession, base_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    The model defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(read_table(spark, base_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
