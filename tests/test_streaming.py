"""Feed and folder streams on small made-up inputs: earliest delivery wins,
each event counts once across batches and restarts, sinks apply each
micro-batch exactly once."""

from __future__ import annotations

import datetime as dt

from lexitally.sources.snapshots import BatchLogTable, SnapshotTable
from lexitally.streaming import feed as S
from lexitally.streaming.folder import LINES_SCHEMA, folder_word_count_stream, folder_word_counts, read_line_files

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# A made-up feed: (event_id, agent, seq, emitted min, received min, line).
BATCHES = [
    [
        (1, "edge-1", 1, 0, 1, "INFO a b"),
        (1, "edge-1", 1, 0, 0.5, "INFO a b"),  # earlier copy of event 1, same batch
        (2, "edge-2", 1, 1, 2, "WARN b"),
        (3, None, 1, 2, 40, ""),  # late, empty line, no agent
    ],
    [
        (2, "edge-2", 1, 1, 61, "WARN b"),  # redelivery of event 2 in a later batch
        (4, "edge-1", 2, 5, 62, "INFO late one"),  # late
        (5, "edge-1", 3, 70, 70.5, None),  # undecodable line
    ],
    [
        (6, "edge-2", 2, 75, 76, "ERROR a"),
        (4, "edge-1", 2, 5, 90, "INFO late one"),
    ],
]


def _land(spark, landing, index):
    rows = [(e, a, s, _ts(em), _ts(rc), line) for e, a, s, em, rc, line in BATCHES[index]]
    spark.createDataFrame(rows, S.FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/b{index:04d}")


def _table(spark, path):
    return sorted((tuple(r) for r in SnapshotTable(spark, path).read().collect()), key=str)


def test_dedup_counts_survive_restarts(spark, workdir):
    landing, counts, ck = f"{workdir}/landing", f"{workdir}/counts", f"{workdir}/ck"
    for i in range(len(BATCHES)):
        _land(spark, landing, i)
        feed = S.read_feed(spark, landing, max_files_per_trigger=1)
        S.dedup_word_count_stream(feed, counts, ck, histogram_root=f"{workdir}/hist").awaitTermination()
    # events 1, 2, 3, 4, 6: "info a b", "warn b", "", "info late one", "error a"
    assert _table(spark, counts) == [
        ("", 1), ("a", 2), ("b", 2), ("error", 1), ("info", 2), ("late", 1), ("one", 1), ("warn", 1)]
    assert _table(spark, f"{workdir}/hist") == [(1, 5), (2, 3)]


def test_all_deliveries_count_without_dedup(spark, workdir):
    landing = f"{workdir}/landing"
    for i in range(len(BATCHES)):
        _land(spark, landing, i)
    feed = S.read_feed(spark, landing, max_files_per_trigger=1)
    S.word_count_stream(feed, f"{workdir}/counts", f"{workdir}/ck").awaitTermination()
    got = dict(_table(spark, f"{workdir}/counts"))
    assert got["b"] == 4 and got["info"] == 4 and got["a"] == 3


def test_late_events_use_the_earliest_delivery(spark, workdir):
    landing = f"{workdir}/landing"
    for i in range(len(BATCHES)):
        _land(spark, landing, i)
    feed = S.read_feed(spark, landing, max_files_per_trigger=1)
    S.late_event_stream(feed, f"{workdir}/late", f"{workdir}/ck").awaitTermination()
    late = sorted((r["event_id"], r["delay_us"]) for r in BatchLogTable(spark, f"{workdir}/late").read().collect())
    assert late == [(3, 38 * 60_000_000), (4, 57 * 60_000_000)]


def test_hourly_counts_update_earlier_hours(spark, workdir):
    landing = f"{workdir}/landing"
    for i in range(len(BATCHES)):
        _land(spark, landing, i)
    feed = S.read_feed(spark, landing, max_files_per_trigger=1)
    S.hourly_word_count_stream(
        feed, f"{workdir}/counts", f"{workdir}/ck", top_root=f"{workdir}/top", top_k=2,
        vocabulary_root=f"{workdir}/vocab",
    ).awaitTermination()
    rows = _table(spark, f"{workdir}/counts")
    first_hour = {w: c for h, w, c in rows if h == T0}
    assert first_hour == {"": 1, "a": 1, "b": 2, "info": 2, "late": 1, "one": 1, "warn": 1}
    second_hour = {w: c for h, w, c in rows if h == _ts(60)}
    assert second_hour == {"a": 1, "error": 1}
    top = _table(spark, f"{workdir}/top")
    assert [(r[1], r[2]) for r in top if r[0] == T0] == [(1, "b"), (2, "info")]
    vocab = sorted(tuple(r) for r in S.hourly_vocabulary_estimates(SnapshotTable(spark, f"{workdir}/vocab").read()).collect())
    assert vocab == [(T0, 7.0), (_ts(60), 2.0)]


def test_agent_monitoring(spark, workdir):
    landing = f"{workdir}/landing"
    for i in range(len(BATCHES)):
        _land(spark, landing, i)
    feed = S.read_feed(spark, landing, max_files_per_trigger=1)
    S.agent_hourly_stream(feed, f"{workdir}/hours", f"{workdir}/ck").awaitTermination()
    got = sorted(((r[0] or ""), *r[1:]) for r in _table(spark, f"{workdir}/hours"))
    assert got == [
        ("", T0, 1, 1, 1),
        ("edge-1", T0, 2, 4, 1),
        ("edge-1", _ts(60), 1, 1, 0),
        ("edge-2", T0, 1, 2, 0),
        ("edge-2", _ts(60), 1, 1, 0),
    ]


def test_folder_stream_reads_each_file_once_and_skips_hidden(spark, workdir):
    landing = f"{workdir}/landing"
    files = spark.createDataFrame(
        [(1, "/corpus/a/x.txt", "a", 1, None, "LF", False), (2, "/corpus/a/_logs/y", "a", 1, None, "LF", False)],
        "file_id bigint, path string, collection string, size_bytes bigint, modified_at timestamp, "
        "line_ending string, has_bom boolean",
    )
    def land(name, rows, hidden=False):
        sub = f"{landing}/_attempts/{name}" if hidden else f"{landing}/{name}"
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(sub)
    land("b0", [(1, 1, 0, 0, "﻿Hello world"), (2, 1, 1, 12, None)])
    land("h0", [(9, 1, 5, 50, "hidden copy")], hidden=True)
    counts, ck = f"{workdir}/counts", f"{workdir}/ck"
    folder_word_count_stream(read_line_files(spark, landing), counts, ck).awaitTermination()
    # The same line arrives again, plus a line of a hidden file and one of a file not listed yet.
    land("b1", [(1, 1, 0, 0, "﻿Hello world"), (3, 1, 2, 30, "hello"), (4, 2, 0, 0, "not visible"), (5, 3, 0, 0, "World")])
    folder_word_count_stream(read_line_files(spark, landing), counts, ck).awaitTermination()

    def found(listed):
        return sorted(tuple(r) for r in folder_word_counts(listed, counts).collect())

    assert found(files) == [("hello", 2), ("world", 1)]
    later = files.where("file_id = 1").selectExpr("3L AS file_id", "'/corpus/a/z.txt' AS path")
    assert found(files.select("file_id", "path").unionByName(later)) == [("hello", 2), ("world", 2)]


def test_results_do_not_depend_on_batch_sizes(spark, workdir):
    landing = f"{workdir}/landing"
    for i in range(len(BATCHES)):
        _land(spark, landing, i)
    results = []
    for per_trigger, name in [(1, "one"), (None, "all")]:
        feed = S.read_feed(spark, landing, max_files_per_trigger=per_trigger)
        S.hourly_word_count_stream(feed, f"{workdir}/{name}", f"{workdir}/ck-{name}").awaitTermination()
        results.append(_table(spark, f"{workdir}/{name}"))
    assert results[0] == results[1]


def test_watermark_closes_hours_and_drops_late_lines(spark, workdir):
    landing, out = f"{workdir}/landing", f"{workdir}/out"
    # Made-up feed: (event_id, emitted min, received min, line) per arrival batch.
    waves = [
        [(1, 10, 11, "alpha")],
        [(2, 70, 71, "beta"), (3, 150, 151, "gamma")],
        [(5, 210, 211, "delta")],
        [(4, 20, 215, "late")],
    ]
    for i, wave in enumerate(waves):
        rows = [(e, "edge-1", e, _ts(em), _ts(rc), line) for e, em, rc, line in wave]
        spark.createDataFrame(rows, S.FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/b{i:04d}")
    feed = S.read_feed(spark, landing, max_files_per_trigger=1)
    S.watermarked_hourly_count_stream(feed, out, f"{workdir}/ck").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("window_start", "word", "cnt").collect())
    # Hours 0-2 closed once the watermark (latest emission minus 10 minutes)
    # passed their end; the line emitted at 00:20 arrived in a batch after the
    # one that closed hour 0 and is dropped; hour 3 is still open.
    assert got == [(T0, "alpha", 1), (_ts(60), "beta", 1), (_ts(120), "gamma", 1)]
