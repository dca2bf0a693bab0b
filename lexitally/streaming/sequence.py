"""Gaps in the numbering of a log-line feed: lines that never arrived.

Every agent numbers its lines. What has arrived is kept as unbroken runs of numbers, which
only ever grow together, in any order of arrival. So the state has a row for each gap, not
for each line, and a gap shrinks, splits or goes as soon as its lines arrive late.

Runs end at multiples of ``BLOCK``. A busy agent's lines so fall into many groups, and what
is left to compare across groups is one row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.sources.snapshots import SnapshotTable
from lexitally.streaming.sinks import RETAIN_HOURS, derive_into, run_batches

#: Numbers that one group covers.
BLOCK = 1_000_000


def single_runs(feed: DataFrame) -> DataFrame:
    """Each number that arrived as a run of its own: agent, block, first, last, and the times
    of emission ``began`` of its first number (earliest) and ``ended`` of its last (latest).

    Rows without an agent or a number belong to no run.
    """
    rows = feed.where("agent is not null and seq is not null").groupBy("agent", "seq")
    times = rows.agg(F.min("emitted_at").alias("began"), F.max("emitted_at").alias("ended"))
    block = F.floor(F.col("seq") / BLOCK)
    return times.select("agent", block.alias("block"), F.col("seq").alias("first"), F.col("seq").alias("last"), "began", "ended")


def joined_runs(runs: DataFrame) -> DataFrame:
    """``runs`` with those that touch or overlap made one."""
    inside = Window.partitionBy("agent", "block").orderBy("first", "last")
    reached = F.max("last").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    numbered = runs.withColumn("starts", starts).withColumn("run", F.sum("starts").over(inside))
    # Only times of the numbers at a run's ends matter.
    whole = Window.partitionBy("agent", "block", "run")
    low, high = F.min("first").over(whole).alias("low"), F.max("last").over(whole).alias("high")
    return (
        numbered.select("*", low, high)
        .groupBy("agent", "block", F.col("low").alias("first"), F.col("high").alias("last"))
        .agg(
            F.min(F.when(F.col("first") == F.col("low"), F.col("began"))).alias("began"),
            F.max(F.when(F.col("last") == F.col("high"), F.col("ended"))).alias("ended"),
        )
    )


def sequence_gaps(runs: DataFrame) -> DataFrame:
    """agent, first_seq, last_seq, sent_after, sent_before: the numbers between an agent's
    runs, and when the lines on either side were sent."""
    inside = Window.partitionBy("agent", "block").orderBy("first")
    following = runs.select("agent", "last", "ended", *[F.lead(c).over(inside).alias(f"next_{c}") for c in ("first", "began")])
    blocks = runs.groupBy("agent", "block").agg(
        F.min(F.struct("first", "began")).alias("head"), F.max(F.struct("last", "ended")).alias("tail")
    )
    across = Window.partitionBy("agent").orderBy("block")
    between = blocks.select("agent", "tail.*", F.lead("head").over(across).alias("next")).select(
        "agent", "last", "ended", F.col("next.first").alias("next_first"), F.col("next.began").alias("next_began")
    )
    return following.unionByName(between).where(F.col("next_first") > F.col("last") + 1).select(
        "agent",
        (F.col("last") + 1).alias("first_seq"),
        (F.col("next_first") - 1).alias("last_seq"),
        F.col("ended").alias("sent_after"),
        F.col("next_began").alias("sent_before"),
    )


def sequence_gap_stream(
    feed: DataFrame, runs_root: str, gaps_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the gaps of all agents current: after every batch, the table in ``gaps_root``
    holds the numbers that are missing by then."""
    spark = feed.sparkSession
    runs, gaps = (SnapshotTable(spark, root, retain_hours=RETAIN_HOURS) for root in (runs_root, gaps_root))

    def handle(batch: DataFrame, name: str) -> None:
        # The batch's own runs first, so that few rows meet the stored ones.
        found, known = joined_runs(single_runs(batch)), runs.read()
        runs.commit(found if known is None else joined_runs(known.unionByName(found)), name)
        derive_into(gaps, sequence_gaps(runs.read()), name)

    return run_batches(feed, "append", handle, checkpoint, available_now)
