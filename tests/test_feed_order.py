"""Feed counts when copies arrive out of order, feeds share a table, or a run breaks off."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta

from lexitally.sources.snapshots import BatchLogTable, SnapshotTable
from lexitally.streaming import feed

NOON = datetime(2026, 3, 2, 12)


def land(spark, folder: str, part: int, rows: list[tuple[int, int, str]]) -> None:
    """One file of invented deliveries: event, minutes from emission to arrival, line."""
    data = [(event, "agent", event, NOON, NOON + timedelta(minutes=m), line) for event, m, line in rows]
    spark.createDataFrame(data, feed.FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{part}")


def counts(spark, root: str) -> dict[str, int]:
    return {r.word: r.cnt for r in SnapshotTable(spark, root).read().collect()}


def test_earliest_delivery_counts_though_it_arrives_last(spark, workdir):
    land(spark, f"{workdir}/in", 0, [(1, 30, "later copy"), (2, 0, "other")])
    land(spark, f"{workdir}/in", 1, [(1, 5, "first copy"), (2, 60, "OTHER again")])
    stream = feed.read_feed(spark, f"{workdir}/in", max_files_per_trigger=1)
    feed.dedup_word_count_stream(stream, f"{workdir}/counts", f"{workdir}/c1").awaitTermination()
    assert counts(spark, f"{workdir}/counts") == {"first": 1, "copy": 1, "other": 1}
    feed.late_event_stream(stream, f"{workdir}/late", f"{workdir}/c2").awaitTermination()
    assert feed.late_events(BatchLogTable(spark, f"{workdir}/late").read()).count() == 0


def test_two_feeds_into_one_table(spark, workdir):
    for name in ("a", "b"):
        land(spark, f"{workdir}/{name}", 0, [(1, 0, f"from {name}")])
        stream = feed.read_feed(spark, f"{workdir}/{name}")
        feed.dedup_word_count_stream(stream, f"{workdir}/counts", f"{workdir}/c-{name}").awaitTermination()
    assert counts(spark, f"{workdir}/counts") == {"from": 2, "a": 1, "b": 1}


def test_restart_after_the_table_but_not_the_checkpoint_was_written(spark, workdir):
    land(spark, f"{workdir}/in", 0, [(1, 0, "one")])
    land(spark, f"{workdir}/in", 1, [(2, 0, "two")])

    def run():
        stream = feed.read_feed(spark, f"{workdir}/in", max_files_per_trigger=1)
        feed.dedup_word_count_stream(stream, f"{workdir}/counts", f"{workdir}/c").awaitTermination()

    run()
    # As if the run had stopped right before it noted the end of its last batch.
    last = max(int(os.path.basename(p)) for p in glob.glob(f"{workdir}/c/commits/[0-9]*"))
    for path in (f"{workdir}/c/commits/{last}", f"{workdir}/c/commits/.{last}.crc"):
        if os.path.exists(path):
            os.remove(path)
    land(spark, f"{workdir}/in", 2, [(1, 9, "one"), (3, 0, "three")])
    run()
    assert counts(spark, f"{workdir}/counts") == {"one": 1, "two": 1, "three": 1}


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hour = spark.sql("SELECT timestamp_seconds(1772454645) AS emitted_at").select(feed._hour())
        assert hour.selectExpr("unix_seconds(window_start)").first()[0] == 1772454645 // 3600 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def minute(m: int) -> datetime:
    return NOON + timedelta(minutes=m)


def arrive(spark, folder: str, *parts: list[tuple[int, str | None, int, int, str]]):
    """Made-up deliveries, one file a part: event, agent, minute of emission and of arrival, line."""
    for part, rows in enumerate(parts):
        data = [(event, agent, 0, minute(sent), minute(came), line) for event, agent, sent, came, line in rows]
        spark.createDataFrame(data, feed.FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{part}")
    return feed.read_feed(spark, folder, max_files_per_trigger=1)


def test_event_on_time_whose_later_copy_lost_its_agent(spark, workdir):
    stream = arrive(spark, f"{workdir}/in", [(1, "a", 0, 5, "x"), (2, "a", 0, 30, "x")], [(1, None, 0, 40, "x"), (2, "b", 61, 62, "x")], [(2, "a", 0, 3, "x")])
    feed.agent_hourly_stream(stream, f"{workdir}/hours", f"{workdir}/c").awaitTermination()
    got = {(r.agent, r.window_start): (r.n_events, r.n_deliveries, r.n_late) for r in SnapshotTable(spark, f"{workdir}/hours").read().collect()}
    # Event 2 counted as late until its earliest copy came.
    assert got == {("a", NOON): (2, 3, 0), (None, NOON): (1, 1, 0), ("b", minute(60)): (1, 1, 0)}


def test_last_update_of_a_word_when_deliveries_are_corrected(spark, workdir):
    stored = spark.createDataFrame([("old", 3, minute(500)), ("x", 5, minute(600))], "word string, cnt long, updated_at timestamp")
    feed.begin_word_totals(spark, f"{workdir}/totals", stored)
    stream = arrive(
        spark, f"{workdir}/in", [(1, "a", 0, 30, "x"), (2, "a", 0, 50, "y"), (3, "a", 0, 10, "y")], [(4, "a", 0, 5, "x")], [(2, "a", 0, 20, "y")]
    )
    feed.word_totals_stream(stream, f"{workdir}/totals", f"{workdir}/c").awaitTermination()
    got = {r.word: (r.cnt, r.updated_at) for r in feed.word_totals(spark, f"{workdir}/totals").collect()}
    assert got == {"old": (3, minute(500)), "x": (7, minute(30)), "y": (2, minute(20))}


def test_vocabulary_forgets_replaced_copies(spark, workdir):
    stream = arrive(spark, f"{workdir}/in", [(1, "a", 0, 30, "four words too many"), (2, "a", 61, 62, "kept")], [(1, "a", 0, 5, "one")])
    feed.hourly_word_count_stream(stream, f"{workdir}/n", f"{workdir}/c", vocabulary_root=f"{workdir}/v").awaitTermination()
    got = feed.hourly_vocabulary_estimates(SnapshotTable(spark, f"{workdir}/v").read()).collect()
    assert sorted(tuple(r) for r in got) == [(NOON, 1.0), (minute(60), 1.0)]


def test_new_words_are_reported_once(spark, workdir):
    known = spark.createDataFrame([("info",), ("",)], "word string")
    parts = [(1, "a", 9, 9, "INFO E42")], [(2, "a", 5, 30, "e42 e42 INFO, e43"), (1, "a", 9, 31, "INFO E42")], [(1, None, 2, 40, "INFO E42 e44")]
    for name, order in (("x", parts), ("y", parts[::-1])):
        roots = [f"{workdir}/{name}/{part}" for part in ("words", "reports", "c")]
        feed.new_word_stream(arrive(spark, f"{workdir}/{name}/in", *order), known, *roots).awaitTermination()
        got = {r.word: (r.first_emitted_at, r.n_events) for r in SnapshotTable(spark, roots[0]).read().collect()}
        assert got == {"e42": (minute(2), 2), "e43": (minute(5), 1), "e44": (minute(2), 1)}
        assert sorted(r.word for r in BatchLogTable(spark, roots[1]).read().collect()) == ["e42", "e43", "e44"]
