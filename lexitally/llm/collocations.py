"""Phrases of two to four words that stand together more often than their parts do alone.

**Words.** Texts, with A-Z in lower case, are cut into pieces at punctuation and line ends,
and pieces into words at blanks and tabs. Phrases lie within a piece. Everything is counted
for each language apart; a null language is ``und``.

**Counting.** A word's id is a 64-bit hash of its language and letters (among n words, two
share one with a chance of about n**2 / 2**65). Tasks number the frequent words and count
phrases of them in counting quotient filters, Spark brings the filters of a shard together,
and merging them gives exact totals. Filters hold a phrase once, however frequent it is,
and spread phrases evenly, so no shard is hot. Longer phrases are counted after shorter
ones, and only where both of their shorter parts are frequent. A bitmap of at most 128 MB
tells tasks that; what it wrongly lets pass is counted and dropped later.

**Score.** A phrase falls into two parts after each of its words but the last. With counts
a of the phrase, l and r of the parts, the score is floor(2,000,000 * a / (l + r)), at its
weakest cut: a million if the parts never occur without each other. Phrases that mostly
occur inside one longer phrase are left out.

Null and empty texts have no words. Repeated rows count each time. Ties in a language's
list go to the more frequent phrase, then to the first in byte order. An empty table gives
an empty result. Only the columns named in a call are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.batches import runs_of_texts, texts_in
from lexitally.llm.quotient_filter import PhraseKeys, added_up
from lexitally.llm.shingles import BYTE, STEP, mixed
from lexitally.llm.sized import broadcast_if_small
from lexitally.session import checkpoint_dir, read_table

#: Occurrences that make a phrase frequent, words of the longest phrase, and phrases listed.
MIN_COUNT, LONGEST, LISTED = 30, 4, 2000
#: A phrase is left out if a longer one around it has this share of its occurrences, in percent.
INSIDE = 80
# Characters of text that a task works on at a time.
RUN = 2_000_000
# Counters that a task gathers before it hands its filters on, and counters of a shard.
FILTER, SHARD = 2_000_000, 2_000_000
# Frequent words that tasks get a list of (8 bytes each); beyond that, phrases take more room.
NUMBERED = 8_000_000
# Bits of the largest bitmap of frequent phrases, as a power of two.
BITMAP = 30

# What ends a word (1) or a piece (2), by byte. Bytes of other letters end none.
ENDS = np.zeros(256, dtype=np.uint8)
ENDS[list(b" \t")] = 1
ENDS[list(b".,;:!?\n\v\f\r")] = 2


@dataclass
class Words:
    """All words of some texts, in order."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    ids: np.ndarray
    text: np.ndarray
    piece: np.ndarray


def words_of(texts: list[str], langs: list[str]) -> Words:
    raw = [text.encode(errors="replace").lower() for text in texts]
    data = b"\n".join([*raw, b""])
    letters = np.frombuffer(data, dtype=np.uint8)
    ends = ENDS[letters]
    inside = ends == 0
    start = np.flatnonzero(inside & np.append(True, ~inside[:-1])[: len(inside)])
    end = np.flatnonzero(~inside & np.append(False, inside[:-1])[: len(inside)])
    text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), start, side="right")
    piece = np.cumsum(ends == 2, dtype=np.int32)[start]
    if not len(start):
        return Words(data, start, end, np.zeros(0, dtype=np.uint64), text, piece)
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    powers = np.cumprod(np.full(length.max(), STEP, dtype=np.uint64))
    hashes = np.add.reduceat(BYTE[letters[inside]] * powers[place], first)
    of_lang = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(langs)}
    return Words(data, start, end, mixed(hashes ^ np.array([of_lang[x] for x in langs], dtype=np.uint64)[text]), text, piece)


def runs_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of (lang, text) batches, with the language of each text."""
    for batch in batches:
        langs, at = batch.column("lang").to_pylist(), 0
        for texts in runs_of_texts(texts_in(batch.column("text")), RUN):
            yield words_of(texts, langs[at : at + len(texts)]), langs[at : at + len(texts)]
            at += len(texts)


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, id, n) of every word of ``docs`` (lang, text), and of a null word that
    stands for all words of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs in runs_of_words(batches):
            ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
            spans = zip(words.start[first].tolist(), words.end[first].tolist())
            totals = pd.Series(np.bincount(words.text, minlength=len(langs))).groupby(langs).sum()
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [langs[k] for k in words.text[first].tolist()] + totals.index.tolist(),
                    "word": [words.data[a:b].decode() for a, b in spans] + [None] * len(totals),
                    "id": np.append(ids.view(np.int64), np.zeros(len(totals), dtype=np.int64)),
                    "n": np.append(n, totals.to_numpy()),
                }
            )

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, id long, n long")
    return counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def frequent_marks(marks: DataFrame) -> np.ndarray:
    """A bitmap of (mark), one bit for each possible value of a mark's first bits.

    It has 16 to 32 bits for each mark as long as it stays below its largest size.
    """
    width = min(max((16 * marks.count()).bit_length(), 16), BITMAP)
    # Spark's bitmaps count from 1.
    place = F.shiftrightunsigned("mark", 64 - width) + 1
    maps = marks.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bitmap = np.zeros((1 << width) // 8, dtype=np.uint8)
    for row in maps.toLocalIterator():
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        at = (row["part"] - 1) * len(part)
        bitmap[at : at + len(part)] = part[: len(bitmap) - at]
    return bitmap


def is_marked(marks: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = (marks >> np.uint64(64 - (8 * len(bitmap)).bit_length() + 1)).astype(np.int64)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


@dataclass(frozen=True)
class Lexicon:
    """Frequent words by number, so that phrases pack into few bits.

    Without the list of words, their ids are their numbers.
    """

    ids: np.ndarray | None

    @property
    def bits(self) -> int:
        return 64 if self.ids is None else max(len(self.ids) - 1, 1).bit_length()

    def numbers(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of words, and whether they are known."""
        if self.ids is None:
            return ids, np.ones(len(ids), dtype=bool)
        if not len(self.ids):
            return ids, np.zeros(len(ids), dtype=bool)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return at.astype(np.uint64), self.ids[at] == ids

    def ids_of(self, numbers: np.ndarray) -> np.ndarray:
        return numbers if self.ids is None else self.ids[numbers.astype(np.int64)]


def lexicon(words: DataFrame, most: int) -> Lexicon:
    """Numbers for ``words`` (id), if there are at most ``most``."""
    if words.count() > most:
        return Lexicon(None)
    ids = np.fromiter((row["id"] for row in words.select("id").toLocalIterator()), dtype=np.int64)
    return Lexicon(np.sort(ids.view(np.uint64)))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return added_up(np.hstack([keys for keys, _ in parts]), np.concatenate([counts for _, counts in parts]))


def phrase_filters(size: int, known: Lexicon, bitmap: np.ndarray, shard_bits: int) -> Callable:
    """A function for tasks that counts phrases of ``size`` words in (shard, filter) rows."""
    whole, shorter = PhraseKeys(size, known.bits), PhraseKeys(size - 1, known.bits)

    def phrases(words: Words) -> np.ndarray:
        """Keys of phrases whose parts without the last and without the first word are frequent."""
        count = max(len(words.ids) - size + 1, 0)
        numbers, found = known.numbers(words.ids)
        marks = words.ids if size == 2 else shorter.of(np.stack([numbers[k : count + 1 + k] for k in range(size - 1)]))[0]
        frequent = is_marked(marks, bitmap)
        here = words.piece[:count] == words.piece[len(words.piece) - count :]
        for k in range(size):
            here &= found[k : count + k]
        at = np.flatnonzero(here & frequent[:count] & frequent[1 : count + 1])
        return whole.of(np.stack([numbers[at + k] for k in range(size)]))

    def shards(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        shard = (keys[0] >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(counts), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1))
        spans = zip(cuts.tolist(), [*cuts[1:].tolist(), len(shard)])
        filters = [whole.pack(keys[:, a:b], counts[a:b], shard_bits) for a, b in spans if b > a]
        return pa.RecordBatch.from_pydict({"shard": shard[cuts], "filter": pa.array(filters, pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, np.ndarray]] = []
        for words, _ in runs_of_words(batches):
            keys = phrases(words)
            gathered.append((keys, np.ones(keys.shape[1], dtype=np.int64)))
            if sum(len(counts) for _, counts in gathered) > FILTER:
                keys, counts = merged(gathered)
                gathered = [(keys, counts)]
                if len(counts) > FILTER // 2:
                    yield shards(keys, counts)
                    gathered = []
        if gathered:
            yield shards(*merged(gathered))

    return count


def phrase_counts(docs: DataFrame, size: int, known: Lexicon, bitmap: np.ndarray, total: int) -> DataFrame:
    """(phrase, mark, n) of the frequent phrases of ``size`` words; ``phrase`` holds word ids."""
    keys_of = PhraseKeys(size, known.bits)
    shard_bits = min((total // SHARD).bit_length(), known.bits)
    tally = phrase_filters(size, known, bitmap, shard_bits)
    filters = docs.select("lang", "text").mapInArrow(tally, "shard long, filter binary")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        keys, counts = merged([keys_of.unpack(data, shard, shard_bits) for data in rows["filter"]])
        frequent = counts >= MIN_COUNT
        keys, counts = keys[:, frequent], counts[frequent]
        phrases = pd.Series(list(known.ids_of(keys_of.ids(keys)).view(np.int64).T), dtype=object)
        return pd.DataFrame({"phrase": phrases, "mark": keys[0].view(np.int64), "n": counts})

    return filters.groupBy("shard").applyInPandas(merge, "phrase array<long>, mark long, n long")


def exact(count: str) -> Column:
    """A count as a decimal, so that products with it may pass 64 bits."""
    return F.col(count).cast("decimal(20,0)")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """(phrase, a, l, r, score) of every phrase of two words or more in ``counts`` (phrase, n)
    that doesn't mostly occur inside a longer one. ``counts`` must hold all their parts."""
    size = F.size("phrase")
    phrases = counts.where(size > 1).select("phrase", F.col("n").alias("a"))
    known = broadcast_if_small(counts)
    left, right = (known.select(F.col("phrase").alias(f"part_{x}"), F.col("n").alias(x)) for x in "lr")
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "*",
        F.slice("phrase", F.lit(1), F.col("k")).alias("part_l"),
        F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("part_r"),
    )
    score = F.expr("2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = (
        cuts.join(left, "part_l")
        .join(right, "part_r")
        .groupBy("phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("phrase", at, n)),
        )
    )
    around = phrases.where(size > 2).select(F.explode(inner).alias("phrase"), "a")
    around = around.groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = F.col("longer").isNull() | (100 * exact("longer") < INSIDE * exact("a"))
    return weakest.join(around, "phrase", "left").where(kept).drop("longer")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", listed: int = LISTED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``listed`` best phrases of each language."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = word_counts(docs).where((F.col("n") >= MIN_COUNT) | F.col("word").isNull()).checkpoint()
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    words = words.where("word is not null")
    total = totals.agg(F.sum("total")).first()[0] or 0
    counts = words.select(F.array("id").alias("phrase"), F.col("id").alias("mark"), "n")
    known, level = lexicon(words, NUMBERED), counts
    for size in range(2, LONGEST + 1):
        level = phrase_counts(docs, size, known, frequent_marks(level.select("mark")), total).checkpoint()
        counts = counts.unionByName(level)

    scored = scored_phrases(counts.select("phrase", "n")).checkpoint()
    spelled = (
        scored.select("*", F.posexplode("phrase").alias("at", "id"))
        .join(broadcast_if_small(words.select("lang", "word", "id")), "id")
        .groupBy("phrase", "a", "l", "r", "score", "lang")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .withColumn("phrase", F.array_join(F.col("words")["word"], " "))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        spelled.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= listed)
        .join(broadcast_if_small(totals), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best 2000 phrases of each language's documents."""
    return collocations(read_table(spark, base_dir, "documents"))
