"""Passages of benchmark items inside training documents, by a positional index.

A window is a run of consecutive words of an item. The words of documents are
kept as postings (word, document, position), but only for the words that decide a
match: each window's rarest words in the documents. Shifted back by their place
in the window, the postings of those words meet at one position exactly where the
window may begin. The few positions left are compared word by word.

Everything is Spark expressions, joins and aggregations. The documents are read
in a pass each for word frequencies, postings, comparison and lengths. Postings,
candidate positions and the texts of documents with a candidate are shuffled.

Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z
count as a-z. Null texts have no words. An item of fewer words than a window is
one window; an item without words matches nothing. Repeated items do no harm. Each row
of documents gives one row, judged by its own text, also where ids are repeated or null.
Only id and text columns are read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.sized import broadcast_if_small
from lexitally.session import checkpoint_dir, read_table

UPPER, LOWER = string.ascii_uppercase, string.ascii_lowercase
GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def word_array(text: str | Column) -> Column:
    """The words of a text; an empty array for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + GAPS, LOWER + " " * len(GAPS))
    return F.array_remove(F.split(spaced, " "), "")


def item_windows(items: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """(window, words, items): each distinct run of words, numbered by a hash, and
    the items it occurs in."""
    words = items.select(F.col(id_col).cast("string").alias("item"), word_array(text_col).alias("words"))
    last = F.greatest(F.size("words") - length, F.lit(0))
    starts = words.where(F.size("words") > 0).select(
        "item", "words", F.explode(F.sequence(F.lit(0), last)).alias("start")
    )
    return (
        starts.select("item", F.slice("words", F.col("start") + 1, length).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .select(F.xxhash64("words").alias("window"), "words", "items")
    )


def document_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, position, word) of every word."""
    return docs.select(F.col(id_col).alias("doc"), F.posexplode(word_array(text_col)).alias("position", "word"))


def rare_terms(docs: DataFrame, windows: DataFrame, terms: int, id_col: str, text_col: str) -> DataFrame:
    """(word, window, offset): the ``terms`` places of each window whose words are
    rarest in ``docs``."""
    places = windows.select("window", F.posexplode("words").alias("offset", "word"))
    counts = (
        document_words(docs, id_col, text_col)
        .join(broadcast_if_small(places.select("word").distinct()), "word", "left_semi")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = (
        places.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset"))).alias("p"))
    )
    chosen = ranked.select("window", F.explode(F.slice("p", 1, terms)).alias("p"))
    return chosen.select("p.word", "window", "p.offset")


def postings(docs: DataFrame, rare: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, position, window, offset): where the rare words of windows occur."""
    # Words are dropped before a posting is repeated for each window that has it.
    words = broadcast_if_small(rare.select("word").distinct())
    found = document_words(docs, id_col, text_col).join(words, "word", "left_semi")
    return found.join(broadcast_if_small(rare), "word").select("doc", "position", "window", "offset")


def phrase_candidates(found: DataFrame, rare: DataFrame) -> DataFrame:
    """(doc, window, start) where all rare words of a window stand at their places."""
    bit = F.call_function("shiftleft", F.lit(1), F.col("offset"))
    wanted = rare.groupBy("window").agg(F.bit_or(bit).alias("wanted"))
    return (
        found.select("doc", "window", (F.col("position") - F.col("offset")).alias("start"), bit.alias("bit"))
        .where("start >= 0")
        .groupBy("doc", "window", "start")
        .agg(F.bit_or("bit").alias("bits"))
        .join(wanted, "window")
        .where("bits = wanted")
        .select("doc", "window", "start")
    )


def proximity_matches(
    docs: DataFrame,
    items: DataFrame,
    within: int = 30,
    length: int = 13,
    terms: int = 3,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """(id_col, item_col) where the rare words of some window stand near each other,
    in any order.

    Documents are viewed in stretches of ``2 * within`` words that begin every
    ``within`` words, and one stretch must hold all the words. So words at most
    ``within`` apart are always found, and words ``2 * within`` apart never.
    """
    windows = item_windows(items, length, item_col, text_col)
    rare = rare_terms(docs, windows, terms, id_col, text_col)
    bit = F.call_function("shiftleft", F.lit(1), F.col("offset"))
    wanted = rare.groupBy("window").agg(F.bit_or(bit).alias("wanted"))
    stretch = F.floor(F.col("position") / within)
    near = (
        postings(docs, rare, id_col, text_col)
        .select("doc", "window", bit.alias("bit"), F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
        .groupBy("doc", "window", "stretch")
        .agg(F.bit_or("bit").alias("bits"))
        .join(wanted, "window")
        .where("bits = wanted")
    )
    pairs = near.join(windows, "window").select("doc", F.explode("items").alias("item")).distinct()
    return pairs.select(F.col("doc").alias(id_col), F.col("item").alias(item_col))


def phrase_matches(
    docs: DataFrame,
    items: DataFrame,
    length: int = 13,
    terms: int = 3,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """(id_col, n_words, n_hit, items) of every document.

    ``n_hit`` counts the words inside any occurrence of a window of ``length``
    words; ``items`` are the ids, as sorted strings, of the items whose windows occur.
    """
    windows = item_windows(items, length, item_col, text_col)
    rare = rare_terms(docs, windows, terms, id_col, text_col)
    # The terms are joined several times and cost a pass over the documents.
    checkpoint_dir(docs.sparkSession)
    rare = rare.checkpoint()
    starts = phrase_candidates(postings(docs, rare, id_col, text_col), rare).checkpoint()
    candidates = (
        starts.join(windows, "window").groupBy("doc").agg(F.collect_list(F.struct("start", "words", "items")).alias("found"))
    )
    # Only documents with a candidate are compared, so other texts stay where they are.
    ids = broadcast_if_small(starts.select("doc").distinct())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(ids, texts["id"].eqNullSafe(ids["doc"]), "left_semi")

    def exact(words: Column) -> Column:
        return F.filter("found", lambda c: F.slice(words, c["start"] + 1, F.size(c["words"])) == c["words"])

    # The one-element array has the text split once, not once for each candidate.
    hits = texts.join(candidates, texts["id"].eqNullSafe(candidates["doc"])).select(
        "doc", F.xxhash64("text").alias("text_hash"), F.transform(F.array(word_array("text")), exact)[0].alias("hits")
    )
    places = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + F.size(h["words"]) - 1))
    hits = hits.select(
        "doc",
        "text_hash",
        F.size(F.array_distinct(F.flatten(places))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"),
    ).distinct()
    # Rows that share an id are told apart by their texts.
    n_words = F.size(word_array(text_col)).cast("long").alias("n_words")
    lengths = docs.select(id_col, n_words, F.xxhash64(text_col).alias("own_hash"))
    own = lengths[id_col].eqNullSafe(hits["doc"]) & (lengths["own_hash"] == hits["text_hash"])
    return lengths.join(hits, own, "left").select(
        id_col,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the ``benchmark`` table's items."""
    found = phrase_matches(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
