"""Byte-pair encoding and decoding of whole texts.

Reads the merge list and vocabulary of a ``tokenizers`` BPE file whose words end
in a suffix, whose normalizer folds white space and case, and whose split pattern
never reaches across white space. Ids and decoded text equal the library's,
without begin and end tokens; the names of special tokens inside a text become
those tokens, as is the library's default.

Merging uses an index from pairs to their occurrences. The words that a task has
not met yet are laid out one after the other, and every adjacent pair of symbols
is entered under its rank. Ranks are then taken in ascending order; all places of
a pair are joined at once, and only the pairs beside the joined places are
entered anew.

Null and empty texts give no tokens and decode to the empty text. Only the id and
text columns are read, so further columns of the input do not matter.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.batches import runs_of_texts, texts_in
from lexitally.session import read_table

# Characters of text that are encoded at a time.
RUN = 3_000_000
# Characters that str.split() takes for white space and the tokenizer doesn't.
NOT_BLANK = regex.compile("[\x1c-\x1f]")
BLANKS = regex.compile(r"[\t-\r\x85\p{Z}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordMerges:
    """Vocabulary and merge ranks of a BPE file, and the encoder of single words."""

    def __init__(self, model_path: str):
        with open(model_path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.token_of = {i: t for t, i in model["vocab"].items()}
        self.token_of |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_names = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        vocab = model["vocab"]
        self.size = len(self.token_of) + 1
        self.names = np.array([str(i) for i in range(self.size)], dtype=object)
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        pairs = np.array([a * self.size + b for a, b, _ in self.merges])
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int32)
        self.last = np.array([vocab[c + self.end] for c in letters], dtype=np.int32)

    def chunks(self, text: str) -> list[str]:
        """The text cut at white space and around the names of special tokens."""
        if "<|" in text and self.special_names.search(text):
            parts = self.special_names.split(text)
            return [c for k, part in enumerate(parts) for c in ([part] if k % 2 else self.chunks(part))]
        return [c for c in BLANKS.split(text) if c] if NOT_BLANK.search(text) else text.split()

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk after normalization. Capital sigma has one lower case here."""
        return self.word.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())

    def encode_words(self, words: list[str]) -> list[str]:
        """Token ids of each word (none may be empty), joined by blanks."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(w) for w in raw])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbol = self.inner[data]
        symbol[ends - 1] = self.last[data[ends - 1]]
        n = len(symbol)
        # Neighbours within the word; n and -1 mean none.
        after = np.arange(1, n + 1, dtype=np.int32)
        after[ends - 1] = n
        before = np.arange(-1, n - 1, dtype=np.int32)
        before[np.append(0, ends[:-1])] = -1

        places: dict[int, list[np.ndarray]] = {}  # rank -> left places of its pair
        queue: list[int] = []

        def enter(left: np.ndarray, right: np.ndarray) -> None:
            key = symbol[left].astype(np.int64) * self.size + symbol[right]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1).astype(np.int32)
            known = self.pairs[at] == key
            ranks, left = self.ranks[at[known]], left[known]
            del key, at, known
            order = np.argsort(ranks, kind="stable")
            ranks, left = ranks[order], left[order]
            first = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, a, b in zip(ranks[first].tolist(), first, [*first[1:], len(ranks)]):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(queue, rank)
                places[rank].append(left[a:b])

        inside = np.flatnonzero(after < n).astype(np.int32)
        enter(inside, after[inside])
        while queue:
            rank = heapq.heappop(queue)
            a, b, joined = self.merges[rank]
            p = np.unique(np.concatenate(places.pop(rank)))
            p = p[(symbol[p] == a) & (after[p] < n)]
            p = p[symbol[after[p]] == b]  # else one of the two has joined another symbol since
            if a == b and len(p) > 1:
                # Of overlapping places (as in "aaa"), every other one counts from the left.
                k = np.arange(len(p))
                run = np.maximum.accumulate(np.where(np.append(True, after[p[:-1]] != p[1:]), k, 0))
                p = p[(k - run) % 2 == 0]
            gone = after[p]
            symbol[p], symbol[gone] = joined, -1
            after[p] = right = after[gone]
            before[right[right < n]] = p[right < n]
            left = before[p]
            enter(left[left >= 0], p[left >= 0])
            enter(p[right < n], right[right < n])
        kept = symbol >= 0
        sizes = np.add.reduceat(kept, ends - sizes, dtype=np.int64)
        ids, ends = self.names[symbol[kept]].tolist(), np.cumsum(sizes).tolist()
        return [" ".join(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def encode_chunks(self, chunks: list[str]) -> Iterator[str]:
        """Token ids of each chunk, joined by blanks."""
        parts = [[] if c in self.special else self.words(c) for c in chunks]
        words = list(set().union(*parts))
        ids = dict(zip(words, self.encode_words(words))) if words else {}
        for chunk, part in zip(chunks, parts):
            yield str(self.special[chunk]) if chunk in self.special else " ".join([ids[w] for w in part])


class TextEncoder:
    """Encodes runs of texts, and remembers the chunks of the last run.

    Common chunks are in every run, and most others never come again: remembering
    those too would take twice the memory and save little work.
    """

    def __init__(self, merges: WordMerges):
        self.merges = merges
        self.ids: dict[str, str] = {}

    def __call__(self, texts: Iterable[str | None]) -> Iterator[str]:
        """The ids of each text, joined by blanks."""
        for run in runs_of_texts(texts, RUN):
            # Equal chunks share one string, which halves a run's memory.
            same: dict[str, str] = {}
            parts = [list(map(same.setdefault, chunks, chunks)) for chunks in map(self.merges.chunks, run)]
            new = [chunk for chunk in same if chunk not in self.ids]
            self.ids = {chunk: self.ids[chunk] for chunk in same if chunk in self.ids}
            del same
            self.ids.update(zip(new, self.merges.encode_chunks(new)))
            # Every character but white space belongs to a word, so no chunk is without tokens.
            for chunks in parts:
                yield " ".join(map(self.ids.__getitem__, chunks))


class TokenDecoder:
    """Texts from ids. The library's decoder for this kind of file joins the tokens by one blank."""

    def __init__(self, merges: WordMerges):
        self.token_of = {str(i): token for i, token in merges.token_of.items()}

    def __call__(self, ids: str) -> str:
        return " ".join(map(self.token_of.__getitem__, ids.split()))


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids array<int>) of every whole text."""
    merges = WordMerges(model_path)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(merges)
        for texts in batches:
            encoded = encoder(texts_in(texts))
            # Returned a few texts at a time, so that a task needn't hold the ids of a whole batch.
            while some := [np.array(ids.split(), dtype=np.int32) for ids in islice(encoded, 256)]:
                starts = np.cumsum([0, *map(len, some)], dtype=np.int32)
                yield pa.ListArray.from_arrays(starts, np.concatenate(some))

    return docs.select(id_col, ids_of(text_col).alias("ids"))


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id_col, text) of every row of ids, such as :func:`encode` returns. Null ids give the empty text."""
    merges = WordMerges(model_path)

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = TokenDecoder(merges)
        for ids in batches:
            yield ids.map(decoder)

    joined = F.coalesce(F.array_join(ids_col, " "), F.lit(""))
    return encoded.select(id_col, text_of(joined).alias("text"))


def encoding_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens, ids_sha256, decoded_sha256): what :func:`encode` and
    :func:`decode` return, as digests made inside the tasks, so that no ids travel."""
    merges = WordMerges(model_path)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = TextEncoder(merges), TokenDecoder(merges)
        for texts in batches:
            rows = [
                (ids.count(" ") + bool(ids), sha256(ids.encode()).hexdigest(), sha256(decoder(ids).encode()).hexdigest())
                for ids in encoder(texts_in(texts))
            ]
            columns = list(zip(*rows)) or [[], [], []]
            types = [pa.int64(), pa.string(), pa.string()]
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return docs.select(id_col, digests(text_col).alias("digests")).select(id_col, "digests.*")


def default_model() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encodings(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encoding_digests(read_table(spark, base_dir, "documents"), model_path or default_model())
