"""Full-text search over the corpus: a stored word index, and the best files for a question.

The index has a row for each word of each file, with what the word adds to the file's
score (Okapi BM25): much if it is frequent in the file, rare in others, and the file short.
A question's score for a file is the sum over its different words, so further questions
read the index alone.

The rows of a file lie together. So a file's scores add up inside the task that reads
them, and each task passes on one number for a question and file, not one for each word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import fold_lower, token_array
from lexitally.operators.ranking import top_k_per_group
from lexitally.plans import wordfreq
from lexitally.plans.expected_sql import CORPUS_TOKENS_CTE
from lexitally.session import checkpoint_dir, read_table, work_path
from lexitally.sources.corpus import read_corpus_lines

# How soon more occurrences of a word in a file stop counting, and how much a file's length does.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def word_weights(counts: DataFrame) -> DataFrame:
    """file_id, word, weight from the columns file_id, word and cnt. The empty word is left out."""
    checkpoint_dir(counts.sparkSession)
    counts = counts.where("word != ''").checkpoint()
    lengths = counts.groupBy("file_id").agg(F.sum("cnt").alias("length"))
    files, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.ln(1 + (files - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean)
    share = (SATURATION + 1) * F.col("cnt") / (F.col("cnt") + SATURATION * length)
    rows = counts.join(spread, "word").join(lengths, "file_id")
    return rows.select("file_id", "word", (rarity * share).alias("weight"))


def write_index(counts: DataFrame, path: str) -> None:
    """Store the index of the words in ``counts`` (file_id, word, cnt); fails if ``path`` exists."""
    word_weights(counts).orderBy("file_id", "word").write.parquet(path)


def best_files(index: DataFrame, questions: DataFrame, id_col: str, text_col: str = "text", k: int = 10) -> DataFrame:
    """``id_col``, rank, file_id, score of the k files that fit each question best.

    Files without any of its words are never found, so a question can have fewer rows.
    """
    words = questions.select(id_col, F.explode(token_array(text_col)).alias("token"))
    asked = words.select(id_col, fold_lower("token").alias("word")).where("word != ''").distinct()
    scores = index.join(asked, "word").groupBy(id_col, "file_id").agg(F.sum("weight").alias("score"))
    # Rounded, so that the order does not hang on the last bits of a sum.
    order = [F.round("score", 6).desc(), F.col("file_id").asc()]
    return top_k_per_group(scores, [id_col], order, k).select(id_col, "rank", "file_id", "score")


def search_files(spark: SparkSession, base_dir: str, index_dir: str | None = None, k: int = 10) -> DataFrame:
    """The k best files of the corpus for the text of each ``benchmark`` item."""
    path = index_dir or work_path(spark, "word-index")
    write_index(wordfreq.word_counts(read_corpus_lines(spark, base_dir), groups=["file_id"]), path)
    return best_files(spark.read.parquet(path), read_table(spark, base_dir, "benchmark"), "item_id", k=k)


# The same ranking in DuckDB's SQL.
SEARCH_FILES_SQL = CORPUS_TOKENS_CTE + r""",
c AS (SELECT file_id, lower(token) AS word, count(*) AS tf FROM tokens WHERE token != '' GROUP BY 1, 2),
l AS (SELECT file_id, sum(tf) AS len FROM c GROUP BY 1),
d AS (SELECT word, count(*) AS df FROM c GROUP BY 1),
q AS (SELECT DISTINCT item_id, lower(unnest(regexp_extract_all(text, '[a-zA-Z0-9]+'))) AS word FROM benchmark),
s AS (
  SELECT item_id, file_id,
         sum(ln(1 + ((SELECT count(*) FROM l) - df + 0.5) / (df + 0.5)) * 2.2 * tf
             / (tf + 1.2 * (0.25 + 0.75 * len / (SELECT avg(len) FROM l)))) AS score
  FROM q JOIN c USING (word) JOIN d USING (word) JOIN l USING (file_id) GROUP BY 1, 2)
SELECT item_id, rank, file_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, file_id)::BIGINT AS rank FROM s)
WHERE rank <= 10"""
