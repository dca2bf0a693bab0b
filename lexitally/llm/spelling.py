"""Spelling variants: rare words that are one slip away from a far more common word.

**Words.** Runs of letters (A-Z, a-z and U+00C0 to U+00FF) of whole texts, with A-Z in
lower case. Words of at least six letters and five occurrences form the vocabulary.
Short ones have too many neighbours to say anything about slips.

**Neighbours.** Two words are near if one inserted, deleted or replaced letter tells them
apart. The slip lies in one half of the word, so the other half is the same in both. An
FM-index over the words, with a delimiter behind each, finds them: the equal half is
matched letter by letter, then the search goes on over the other half and may leave the
word's letters once. Whatever has been matched is an interval of suffix ranks, and one
more letter costs two lookups. Slips in the front half are found the same way over
mirrored words, so the index reads in both directions.

**Shards.** Near words share their first or their last three letters, and the vocabulary
is dealt out by these. A shard holds about ``SHARD`` words. Letters that more words than
that share, such as a common ending, are dealt into parts, and each part is searched for
the words of every other part.

**Forms.** A word's form is its most frequent near word, if that is at least five times
as frequent as the word; ties go to the first in code-point order. The root is where
following the forms ends.

Null and empty texts have no words. Repeated rows count each time. An empty table, or one
without frequent words, gives an empty result. Only the columns named in a call are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.sized import broadcast_if_small
from lexitally.session import checkpoint_dir, read_table

MIN_LETTERS, MIN_COUNT, TIMES = 6, 5, 5
#: Letters at a word's end that decide its shard; no more than half of the shortest word.
KEY = 3
#: Words of a shard.
SHARD = 50_000


class WordIndex:
    """FM-index over delimited words, read from their first letter on.

    The indexed text holds every word mirrored and followed by a delimiter, so that adding
    a letter on the left of a match goes one letter further into the word. Delimiters rank
    below all letters and among themselves by word.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join(w[::-1] + "\0" for w in words).encode("utf-32-le"), dtype=np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)
        self.size, self.words = len(text), len(words)
        ends = np.flatnonzero(codes == 0)
        rank = codes + len(words)
        rank[ends] = np.arange(len(words))
        # Ranks of the first 1, 2, 4, ... letters of each suffix, until all differ.
        step = 1
        while True:
            pairs = rank * (self.size + len(self.letters) + 1) + np.roll(rank, -step)
            order = np.argsort(pairs, kind="stable")
            new = np.append(False, np.diff(pairs[order]) != 0).cumsum()
            rank = np.empty_like(new)
            rank[order] = new
            if new[-1] == self.size - 1:
                break
            step *= 2
        before = codes[order - 1]
        # Places of each letter, letter after letter: a place in this list is a suffix rank.
        self.places = np.sort(before * self.size + np.arange(self.size))
        self.before = before
        self.word_at = np.searchsorted(ends, order)

    def codes_of(self, letters: np.ndarray) -> np.ndarray:
        """The index's codes of some letters, -1 for those that no word has."""
        found = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        return np.where(self.letters[found] == letters, found, -1)

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranks of the matches that go on with a letter; empty if there are none."""
        at = code * self.size
        return np.searchsorted(self.places, at + low), np.where(code < 0, 0, np.searchsorted(self.places, at + high))

    def complete(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that ends where a match ends, or -1."""
        at = np.minimum(np.searchsorted(self.places, low), self.size - 1)
        place = self.places[at]
        return np.where(place < high, self.word_at[np.minimum(place, self.size - 1)], -1)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(match, code) for every letter with which some match may go on."""
        few = high - low <= len(self.letters)
        size = np.where(few, high - low, 0)
        match = np.repeat(np.arange(len(low)), size)
        rows = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[match]
        seen = np.unique(match * len(self.letters) + self.before[rows])
        many = np.flatnonzero(~few)
        tried = (many[:, None] * len(self.letters) + np.arange(1, len(self.letters))).ravel()
        return np.divmod(np.concatenate([seen, tried]), len(self.letters))


def near_words(index: WordIndex, words: list[str], equal: np.ndarray, mirrored: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place in ``words``, word of ``index``) of pairs that differ behind ``equal`` letters.

    Looks for words with one letter less, and for those with one letter replaced by a later
    one. All other near pairs are these the other way round, so each is found once. If one
    of several equal letters in a row is missing, it is the last one, or the first one of
    ``mirrored`` words.
    """
    length = np.array([len(w) for w in words])
    start = np.cumsum(length) - length
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    codes = index.codes_of(letters)
    new_run = np.append(True, letters[1:] != letters[:-1])
    new_run[start] = True
    lone = new_run if mirrored else np.append(new_run[1:], True)

    exact = (np.arange(len(words)), np.zeros(len(words), dtype=np.int64), np.full(len(words), index.words))
    slipped = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))

    def forward(state: tuple, at: int) -> tuple:
        query, low, high = state
        low, high = index.extend(low, high, codes[start[query] + at])
        some = low < high
        return query[some], low[some], high[some]

    for at in range(int(length.max(initial=0))):
        slipped = forward(slipped, at)
        query, low, high = (x[equal[exact[0]] <= at] for x in exact)
        left_out = lone[start[query] + at]
        match, code = index.next_letters(low, high)
        later = index.letters[code] > letters[start[query[match]] + at]
        match, code = match[later], code[later]
        new_low, new_high = index.extend(low[match], high[match], code)
        found = new_low < new_high
        slipped = tuple(
            np.concatenate(parts)
            for parts in zip(
                slipped,
                (query[left_out], low[left_out], high[left_out]),
                (query[match][found], new_low[found], new_high[found]),
            )
        )
        exact = forward(exact, at)
        done = length[slipped[0]] == at + 1
        if done.any():
            word = index.complete(slipped[1][done], slipped[2][done])
            yield slipped[0][done][word >= 0], word[word >= 0]
        slipped = tuple(x[~done] for x in slipped)
        going = length[exact[0]] > at + 1
        exact = tuple(x[going] for x in exact)


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slip_every: int | None = None) -> DataFrame:
    """(word, n) of the vocabulary.

    With ``slip_every``, about one in so many words loses a letter first, which a checksum
    of the document's id and the word decides. That puts known slips into clean texts.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit("[A-Za-zÀ-ÿ]{%d,}" % MIN_LETTERS), F.lit(0))
    words = docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run"))
    words = words.select("id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))
    if slip_every:
        draw = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
        gone = (F.col("draw") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), gone), F.substring("word", gone + 2, F.length("word")))
        slipped = F.when(F.col("draw") % slip_every == 0, shorter).otherwise(F.col("word"))
        words = words.withColumn("draw", draw).select(slipped.alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LETTERS))


def near_pairs(words: DataFrame, shard: int = SHARD) -> DataFrame:
    """(word, near, near_n): every near word of each of ``words`` (word, n)."""
    ends = F.array(
        F.struct(F.lit(False).alias("mirrored"), F.substring("word", 1, KEY).alias("key")),
        F.struct(F.lit(True).alias("mirrored"), F.expr(f"right(word, {KEY})").alias("key")),
    )
    keyed = words.select("word", "n", F.explode(ends).alias("e")).select("word", "n", "e.*")
    sizes = keyed.groupBy("mirrored", "key").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    shards = F.lit((sizes.agg(F.sum("size")).first()[0] or 0) // shard + 1)
    parts = sizes.withColumn("parts", F.ceil(F.col("size") / shard)).drop("size")
    together = F.pmod(F.xxhash64("key"), shards).cast("string")
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    shard_name = F.when(F.col("parts") == 1, together).otherwise(F.concat(F.lit("="), "key"))
    roles = F.array(
        F.struct(F.col("own").alias("searched"), F.col("other").alias("sought"), F.lit(True).alias("indexed")),
        F.struct(F.col("other").alias("searched"), F.col("own").alias("sought"), F.lit(False).alias("indexed")),
    )
    dealt = (
        keyed.join(broadcast_if_small(parts), ["mirrored", "key"])
        .select("word", "n", "mirrored", shard_name.alias("shard"), own.alias("own"), others.alias("other"))
        .select("word", "n", "mirrored", "shard", F.explode(roles).alias("r"))
        .select("word", "n", "mirrored", "shard", "r.*")
    )

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        mirrored = bool(rows["mirrored"].iloc[0])
        targets, queries = rows[rows["indexed"]], rows[~rows["indexed"]]
        found = [np.zeros((2, 0), dtype=np.int64)]
        if len(targets) and len(queries):
            turn = slice(None, None, -1 if mirrored else 1)
            length = queries["word"].str.len().to_numpy()
            equal = length - length // 2 if mirrored else length // 2
            index = WordIndex([w[turn] for w in targets["word"]])
            found += [np.stack(pair) for pair in near_words(index, [w[turn] for w in queries["word"]], equal, mirrored)]
        query, target = np.concatenate(found, axis=1)
        one, two = queries.iloc[query], targets.iloc[target]
        return pd.DataFrame(
            {
                "word": np.concatenate([one["word"], two["word"]]),
                "near": np.concatenate([two["word"], one["word"]]),
                "near_n": np.concatenate([two["n"], one["n"]]),
            }
        )

    return dealt.groupBy("mirrored", "shard", "searched", "sought").applyInPandas(find, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of every word in ``forms`` (word, form), by following the forms.

    Each round doubles the steps behind it. A form is more frequent than its word, so there
    are no circles.
    """
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        found = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return found


def spelling_variants(words: DataFrame, shard: int = SHARD) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every one of ``words`` (word, n)."""
    checkpoint_dir(words.sparkSession)
    words = words.checkpoint()
    # The smallest pair is the most frequent near word, and the first one among equals.
    nearest = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_pairs(words, shard).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), nearest.alias("best"))
    common = -F.col("best.less") >= TIMES * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    judged = judged.checkpoint()
    return judged.join(roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants in all documents, of which one word in 199 loses a letter first."""
    return spelling_variants(word_counts(read_table(spark, base_dir, "documents"), slip_every=199))
