"""Words that are new in a log feed: those whose share rose most against all days before.

Every event counts once, by its earliest delivery, on the UTC day of its emission. Events
without a time belong to no day. A word has at most one row for each day once it is
counted, so no task gathers a frequent word's occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions import fold_lower, token_array
from lexitally.operators.ranking import top_k_per_group
from lexitally.session import checkpoint_dir, read_table


def first_deliveries(feed: DataFrame) -> DataFrame:
    """emitted_at and line of each event's earliest delivery."""
    first = F.min(F.struct("received_at", "agent", "emitted_at", "line")).alias("d")
    return feed.groupBy("event_id").agg(first).select("d.emitted_at", "d.line")


def daily_word_counts(events: DataFrame) -> DataFrame:
    """day, word, cnt; the empty word is left out."""
    # The UTC day, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("emitted_at") / 86400).cast("int"))
    tokens = events.where("emitted_at is not null").select(day.alias("day"), F.explode(token_array("line")).alias("token"))
    words = tokens.where("token != ''").select("day", fold_lower("token").alias("word"))
    return words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))


def rising_words(counts: DataFrame) -> DataFrame:
    """day, word, cnt, cnt_before, score of words with a larger share than on all days before.

    The score is the log-likelihood ratio of the share having stayed the same: high for a
    rise that chance does not explain. The first day has no rows.
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    in_word, in_all = Window.partitionBy("word").orderBy("day"), Window.orderBy("day")
    before = F.coalesce(F.sum("cnt").over(in_word.rowsBetween(*earlier)), F.lit(0))
    # One row for each day.
    days = counts.groupBy("day").agg(F.sum("cnt").alias("all"))
    days = days.select("day", "all", F.coalesce(F.sum("all").over(in_all.rowsBetween(*earlier)), F.lit(0)).alias("all_before"))
    rows = counts.withColumn("cnt_before", before).join(F.broadcast(days), "day")
    n, m, N, M = (F.col(c) for c in ("cnt", "cnt_before", "all", "all_before"))
    p = (n + m) / (N + M)

    def term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    score = 2 * (term(n, N * p) + term(m, M * p) + term(N - n, N * (1 - p)) + term(M - m, M * (1 - p)))
    # Products of counts can pass 64 bits.
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("cnt", "cnt_before", "all", "all_before")}
    rose = exact["cnt"] * exact["all_before"] > exact["cnt_before"] * exact["all"]
    return rows.where(rose).select("day", "word", "cnt", "cnt_before", score.alias("score"))


def daily_trending_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """day, rank, word, cnt, cnt_before, score: the k words of each day that rose most."""
    scores = rising_words(daily_word_counts(first_deliveries(read_table(spark, base_dir, "line_feed"))))
    order = [F.round("score", 3).desc(), F.col("word").asc()]
    return top_k_per_group(scores, ["day"], order, k).select("day", "rank", "word", "cnt", "cnt_before", "score")


# The same in DuckDB's SQL.
DAILY_TRENDING_WORDS_SQL = r"""
WITH kept AS (
  SELECT * FROM line_feed
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, agent NULLS FIRST, emitted_at, line) = 1),
words AS (
  SELECT emitted_at::DATE AS day, lower(unnest(regexp_extract_all(line, '[a-zA-Z0-9]+'))) AS word
  FROM kept WHERE emitted_at IS NOT NULL),
c AS (SELECT day, word, count(*) AS n FROM words WHERE word != '' GROUP BY 1, 2),
t AS (SELECT day, sum(n) AS N_, coalesce(sum(sum(n)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS M_
      FROM c GROUP BY 1),
r AS (
  SELECT day, word, n, N_, M_,
         coalesce(sum(n) OVER (PARTITION BY word ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS m
  FROM c JOIN t USING (day)),
p AS (SELECT *, (n + m)::DOUBLE / (N_ + M_) AS p FROM r WHERE n * M_ > m * N_),
s AS (
  SELECT day, word, n, m,
         2 * (n * ln(n / (N_ * p)) + CASE WHEN m > 0 THEN m * ln(m / (M_ * p)) ELSE 0 END
              + CASE WHEN N_ > n THEN (N_ - n) * ln((N_ - n) / (N_ * (1 - p))) ELSE 0 END
              + CASE WHEN M_ > m THEN (M_ - m) * ln((M_ - m) / (M_ * (1 - p))) ELSE 0 END) AS score
  FROM p)
SELECT day, rank, word, n::BIGINT AS cnt, m::BIGINT AS cnt_before, score FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(score, 3) DESC, word)::BIGINT AS rank FROM s)
WHERE rank <= 10"""
