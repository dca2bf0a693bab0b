"""Word counting over a feed of log lines read as a stream.

The feed has one row per delivery: event_id, agent, seq, emitted_at,
received_at, line. An event can be delivered more than once (same event_id,
later received_at); only its earliest delivery counts, and it is assigned to
the UTC hour of its emitted_at however late it arrives.

Deduplication is a Structured Streaming aggregation by event_id that keeps an
event's deliveries in the state store, so it holds across micro-batches and
restarts. When an earlier delivery turns up after a later one, the later one is
taken back (:func:`delivery_changes`). Every query adds what a batch changes to
exactly-once tables (:class:`lexitally.sources.snapshots.SnapshotTable`); progress and
state live in the query's checkpoint folder, so a stopped query resumes where it left off.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from lexitally.functions import fold_lower, token_array
from lexitally.operators.ranking import top_k_per_group
from lexitally.sources.snapshots import BatchLogTable, SnapshotTable, folded
from lexitally.streaming.sinks import RETAIN_HOURS, append_into, derive_into, run_batches

FEED_SCHEMA = (
    "event_id bigint, agent string, seq bigint, emitted_at timestamp, received_at timestamp, line string"
)
# Allowed lateness of a delivery after its emission.
LATE_AFTER = "10 minutes"
# HLL sketch size for hourly vocabularies: 2^16 buckets, about 0.4% error.
HLL_LG_K = 16
# How the values of tables of counts are put together.
COUNTED = {"cnt": "sum"}


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of parquet files, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@F.pandas_udf(LongType())
def _batch_number(ids: pd.Series) -> pd.Series:
    """Number of the running micro-batch, for every row. It grows from batch to batch, also
    after a restart, and a batch that runs again has the same one."""
    number = TaskContext.get().getLocalProperty("streaming.sql.batchId")
    return pd.Series(int(number), index=ids.index)


def event_deliveries(feed: DataFrame) -> DataFrame:
    """event_id, ``now``, ``before`` and ``new``: all deliveries of each event that a
    micro-batch delivers, those before it and its own. Run in update mode.

    A delivery holds received_at, batch, agent, emitted_at and line; so the smallest is
    the earliest. An event has few of them.
    """
    delivery = F.struct("received_at", "batch", "agent", "emitted_at", "line")
    numbered = feed.withColumn("batch", _batch_number("event_id"))
    events = numbered.groupBy("event_id").agg(F.collect_list(delivery).alias("now"), F.max("batch").alias("batch"))
    return events.select(
        "event_id",
        "now",
        F.filter("now", lambda d: d["batch"] < F.col("batch")).alias("before"),
        F.filter("now", lambda d: d["batch"] == F.col("batch")).alias("new"),
    )


def delivery_changes(feed: DataFrame) -> DataFrame:
    """What each micro-batch changes about the earliest deliveries of events.

    Rows hold a delivery and ``sign``: 1 for one that counts from now on, -1 for one
    that counted until now and has been found not to be the earliest. So sums of
    ``sign`` are right in whatever order the copies of an event arrive.
    """
    states = event_deliveries(feed).select("event_id", F.array_min("now").alias("new"), F.array_min("before").alias("old"))
    added, removed = (F.struct(F.lit(n).alias("sign"), F.col(c).alias("d")) for n, c in ((1, "new"), (-1, "old")))
    changes = F.filter(F.array(removed, added), lambda c: c["d"].isNotNull() & ~F.col("new").eqNullSafe(F.col("old")))
    rows = states.select("event_id", F.explode(changes).alias("c"))
    return rows.select("event_id", "c.sign", *[f"c.d.{c}" for c in ("agent", "emitted_at", "received_at", "line")])


def _hour(ts: str | Column = "emitted_at"):
    """Start of the UTC hour, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600).alias("window_start")


def _without_text(feed: DataFrame) -> DataFrame:
    """The feed for queries that don't read lines, so that these don't fill the state."""
    return feed.withColumn("line", F.lit(None).cast("string"))


def feed_words(rows: DataFrame, keep: list) -> DataFrame:
    """One row per token of each non-null line, lower-cased as ``word``."""
    tokens = rows.where(F.col("line").isNotNull()).select(*keep, F.explode(token_array("line")).alias("_t"))
    return tokens.select(*[c for c in tokens.columns if c != "_t"], fold_lower("_t").alias("word"))


# --------------------------------------------------------------------------- counts
def word_count_stream(
    feed: DataFrame, counts_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Word counts over every delivered row (redeliveries included), merged
    into the counts table after every batch."""
    spark = feed.sparkSession
    table = SnapshotTable(spark, counts_root, retain_hours=RETAIN_HOURS)

    def handle(batch: DataFrame, name: str) -> None:
        delta = feed_words(batch, []).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
        table.add(delta, name, COUNTED)

    return run_batches(feed, "append", handle, checkpoint, available_now)


def dedup_word_count_stream(
    feed: DataFrame,
    counts_root: str,
    checkpoint: str,
    histogram_root: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Word counts with each event counted once; optionally keeps the
    word-frequency histogram of the counts current as well."""
    spark = feed.sparkSession
    counts = SnapshotTable(spark, counts_root, retain_hours=RETAIN_HOURS)
    hist = SnapshotTable(spark, histogram_root, retain_hours=RETAIN_HOURS) if histogram_root else None

    def handle(batch: DataFrame, name: str) -> None:
        delta = feed_words(batch, ["sign"]).groupBy("word").agg(F.sum("sign").alias("cnt"))
        counts.add(delta, name, COUNTED)
        if hist is not None:
            hist.add(histogram_changes(counts.read(), delta), name, {"n_words": "sum"})

    return run_batches(delivery_changes(feed), "update", handle, checkpoint, available_now)


def histogram_changes(counts: DataFrame, delta: DataFrame) -> DataFrame:
    """freq, n_words: how the histogram of ``counts`` (word, cnt) has changed with ``delta``,
    which ``counts`` holds already. Only the words of ``delta`` are looked at."""
    moved = delta.where("cnt != 0").withColumnRenamed("cnt", "more").join(counts, "word", "left")
    after = F.coalesce("cnt", F.lit(0))
    steps = F.array(
        F.struct((after - F.col("more")).alias("freq"), F.lit(-1).alias("n_words")),
        F.struct(after.alias("freq"), F.lit(1).alias("n_words")),
    )
    changes = moved.select(F.explode(steps).alias("s")).select("s.*").where("freq > 0")
    return changes.groupBy("freq").agg(F.sum("n_words").alias("n_words"))


def hourly_word_count_stream(
    feed: DataFrame,
    counts_root: str,
    checkpoint: str,
    top_root: str | None = None,
    top_k: int = 10,
    vocabulary_root: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per emission hour and word, tokens among first deliveries. Late lines
    update their (earlier) hour. Optionally keeps the top-k words per hour and
    an HLL sketch of each hour's vocabulary current too."""
    spark = feed.sparkSession
    counts = SnapshotTable(spark, counts_root, retain_hours=RETAIN_HOURS)
    top = SnapshotTable(spark, top_root, retain_hours=RETAIN_HOURS) if top_root else None
    vocab = SnapshotTable(spark, vocabulary_root, retain_hours=RETAIN_HOURS) if vocabulary_root else None

    def handle(batch: DataFrame, name: str) -> None:
        words = feed_words(batch, [_hour(), "sign"])
        delta = words.groupBy("window_start", "word").agg(F.sum("sign").alias("cnt"))
        counts.add(delta, name, COUNTED)
        if top is not None and not top.is_applied(name):
            # Only hours that received lines can change their ranking.
            touched = delta.select("window_start").distinct()
            current = counts.read().join(touched, on="window_start", how="left_semi")
            ranked = top_k_per_group(
                current, ["window_start"], [F.col("cnt").desc(), F.col("word").asc()], top_k
            ).select("window_start", "rank", "word", "cnt")
            earlier = top.read()
            if earlier is not None:
                ranked = earlier.join(touched, on="window_start", how="left_anti").unionByName(ranked)
            derive_into(top, ranked, name)
        if vocab is not None:
            # DataSketches skips empty strings, so every word gets a one-letter
            # prefix and the empty word is counted like the others.
            tagged = F.concat(F.lit("w"), F.col("word"))
            sketch = F.hll_sketch_agg(tagged, HLL_LG_K).alias("sketch")
            # A sketch can't forget. Hours that lost a delivery are built anew from their counts.
            corrected = words.where("sign < 0").select("window_start").distinct()
            added = words.where("sign > 0").join(corrected, "window_start", "left_anti")
            anew = counts.read().join(corrected, "window_start", "left_semi")
            more, anew = (rows.groupBy("window_start").agg(sketch) for rows in (added, anew))
            _merge_sketches(vocab, more, anew, corrected, name)

    return run_batches(delivery_changes(feed), "update", handle, checkpoint, available_now)


def _merge_sketches(table: SnapshotTable, more: DataFrame, anew: DataFrame, corrected: DataFrame, batch: str) -> None:
    """Add the sketches ``more`` to the table's, and replace those of ``corrected`` hours by ``anew``."""
    if table.is_applied(batch):
        return
    current = table.read()
    if current is not None:
        more = more.unionByName(current.join(corrected, "window_start", "left_anti"))
    merged = more.groupBy("window_start").agg(F.hll_union_agg("sketch").alias("sketch"))
    table.commit(merged.unionByName(anew), batch)


def hourly_vocabulary_estimates(sketches: DataFrame) -> DataFrame:
    """window_start, vocabulary_estimate from stored hourly sketches."""
    return sketches.select("window_start", F.hll_sketch_estimate("sketch").cast("double").alias("vocabulary_estimate"))


# --------------------------------------------------------------------------- lateness
def late_event_stream(
    feed: DataFrame, late_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every event whose earliest delivery came more than
    ``LATE_AFTER`` after emission to the log of late events, batch by batch. An
    earlier delivery found later takes its event back; :func:`late_events` reads the log."""
    spark = feed.sparkSession
    log = BatchLogTable(spark, late_root)
    limit = F.expr(f"INTERVAL {LATE_AFTER}")

    def handle(batch: DataFrame, name: str) -> None:
        late = batch.where(F.col("received_at") > F.col("emitted_at") + limit)
        rows = late.select(
            "event_id",
            "agent",
            "emitted_at",
            "received_at",
            (F.unix_micros("received_at") - F.unix_micros("emitted_at")).alias("delay_us"),
            "sign",
        )
        append_into(log, rows, name)

    return run_batches(delivery_changes(_without_text(feed)), "update", handle, checkpoint, available_now)


def late_events(log: DataFrame) -> DataFrame:
    """event_id, agent, emitted_at, received_at, delay_us of the events that are late."""
    columns = [c for c in log.columns if c != "sign"]
    return log.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign > 0").select(*columns)


def agent_changes(feed: DataFrame) -> DataFrame:
    """What each micro-batch changes about the agents' hours: agent, window_start, n_events,
    n_deliveries, n_late.

    Every delivery belongs to its own agent (null is one of them) and hour, so an event can
    count in several groups. Whether it is late its earliest delivery says, for all of them.
    """

    def groups(deliveries: str, sign: int) -> Column:
        first = F.array_min(deliveries)
        late = F.when(first["received_at"] > first["emitted_at"] + F.expr(f"INTERVAL {LATE_AFTER}"), sign).otherwise(0)
        pairs = F.transform(deliveries, lambda d: F.struct(d["agent"].alias("agent"), _hour(d["emitted_at"])))
        return F.transform(
            F.array_distinct(pairs), lambda g: _agent_row(g["agent"], g["window_start"], F.lit(sign), F.lit(0), late)
        )

    delivered = F.transform("new", lambda d: _agent_row(d["agent"], _hour(d["emitted_at"]), F.lit(0), F.lit(1), F.lit(0)))
    changes = F.concat(groups("now", 1), groups("before", -1), delivered)
    return event_deliveries(_without_text(feed)).select(F.explode(changes).alias("g")).select("g.*")


def _agent_row(agent: Column, hour: Column, events: Column, deliveries: Column, late: Column) -> Column:
    numbers = {"n_events": events, "n_deliveries": deliveries, "n_late": late}
    return F.struct(agent.alias("agent"), hour.alias("window_start"), *[v.cast("long").alias(k) for k, v in numbers.items()])


def agent_hourly_stream(feed: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per agent and emission hour: different events, deliveries and late events."""
    table = SnapshotTable(feed.sparkSession, root, retain_hours=RETAIN_HOURS)
    numbers = {"n_events": "sum", "n_deliveries": "sum", "n_late": "sum"}

    def handle(batch: DataFrame, name: str) -> None:
        table.add(batch, name, numbers)

    return run_batches(agent_changes(feed), "update", handle, checkpoint, available_now)


# --------------------------------------------------------------------------- totals
def begin_word_totals(spark: SparkSession, totals_root: str, stored: DataFrame) -> None:
    """Start a table of word totals with the stored ones (word, cnt, updated_at)."""
    rows = stored.select("word", "updated_at", F.lit(False).alias("from_feed"), "cnt")
    SnapshotTable(spark, totals_root).add(rows, "initial", COUNTED)


def word_totals_stream(
    feed: DataFrame, totals_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each batch's word counts (events counted once) into the word totals as one
    atomic commit. Counts are kept by arrival time, so that the time of a word's last
    update stays right when a delivery is taken back; :func:`word_totals` sums them up."""
    table = SnapshotTable(feed.sparkSession, totals_root, retain_hours=RETAIN_HOURS)

    def handle(batch: DataFrame, name: str) -> None:
        words = feed_words(batch, [F.col("received_at").alias("updated_at"), F.lit(True).alias("from_feed"), "sign"])
        table.add(words.groupBy("word", "updated_at", "from_feed").agg(F.sum("sign").alias("cnt")), name, COUNTED)

    return run_batches(delivery_changes(feed), "update", handle, checkpoint, available_now)


def word_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    """word, cnt, updated_at: when the last line with the word arrived, or the stored time
    of words that the feed lacks."""
    rows = SnapshotTable(spark, totals_root).read()
    fed, stored = (F.max(F.when(F.col("from_feed") == x, F.col("updated_at"))) for x in (True, False))
    return rows.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.coalesce(fed, stored).alias("updated_at"))


# --------------------------------------------------------------------------- new words
def new_word_stream(
    feed: DataFrame, known: DataFrame, words_root: str, reports_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Words of the feed that ``known`` (word) lacks: first_emitted_at and n_events.

    All deliveries count, and those of one event once. Each new word is also appended to
    the log ``reports_root`` once, by the batch that first brings it. ``known`` may be too
    large to broadcast; words in it go before anything is kept in the state.
    """
    spark = feed.sparkSession
    table, reports = SnapshotTable(spark, words_root, retain_hours=RETAIN_HOURS), BatchLogTable(spark, reports_root)
    words = feed_words(feed.withColumn("batch", _batch_number("event_id")), ["event_id", "emitted_at", "batch"])
    unknown = words.join(known.select("word"), "word", "left_anti")
    per_event = unknown.groupBy("word", "event_id").agg(
        F.min("emitted_at").alias("first_emitted_at"), F.min("batch").alias("since"), F.max("batch").alias("batch")
    )
    event = F.when(F.col("since") == F.col("batch"), 1).otherwise(0).cast("long")
    changes = per_event.select("word", "first_emitted_at", event.alias("n_events"))

    def handle(batch: DataFrame, name: str) -> None:
        how = {"first_emitted_at": "min", "n_events": "sum"}
        found = folded(batch, how)
        table.add(found, name, how)
        # Words that have no events but this batch's.
        first = table.read().join(found.select("word", F.col("n_events").alias("more")), "word").where("n_events = more")
        append_into(reports, first.drop("more"), name)

    return run_batches(changes, "update", handle, checkpoint, available_now)


# --------------------------------------------------------------------------- watermark
def watermarked_hourly_count_stream(
    feed: DataFrame, output_dir: str, checkpoint: str, lateness: str = LATE_AFTER, available_now: bool = True
) -> StreamingQuery:
    """Hourly word counts that close each hour once the event-time watermark
    (latest emitted_at minus ``lateness``) passes its end.

    A line is dropped when it arrives in a micro-batch after the one that
    closed its hour (with two stateful operators Spark filters late rows
    against the previous batch's watermark, so a line arriving in the very
    batch that closes its hour still counts). Closed hours are appended to a
    parquet folder by Spark's exactly-once file sink, and dedup state expires
    with the hour, so state stays bounded."""
    deduped = feed.withWatermark("emitted_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    words = feed_words(deduped, ["emitted_at"])
    counts = words.groupBy(F.window("emitted_at", "1 hour").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    out = counts.select(F.col("w.start").alias("window_start"), "word", "cnt")
    writer = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)
