"""Snapshot tables commit atomically and apply each batch once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lexitally.plans.totals import merge_totals, upsert_into
from lexitally.sources import snapshots
from lexitally.sources.snapshots import BatchLogTable, SnapshotTable


def test_snapshot_commit_and_ledger(spark, workdir):
    table = SnapshotTable(spark, os.path.join(workdir, "t"))
    assert table.read() is None
    assert table.commit(spark.createDataFrame([("a", 1)], "word string, cnt bigint"), "1")
    assert not table.commit(spark.createDataFrame([("b", 2)], "word string, cnt bigint"), "1")
    assert table.commit(spark.createDataFrame([("c", 3)], "word string, cnt bigint"), "2")
    assert [tuple(r) for r in table.read().collect()] == [("c", 3)]
    assert table.applied_batches() == {"1", "2"}


def test_unfinished_snapshot_is_invisible(spark, workdir):
    root = os.path.join(workdir, "t")
    table = SnapshotTable(spark, root)
    table.commit(spark.createDataFrame([("a", 1)], "word string, cnt bigint"), "1")
    # A crashed attempt leaves a folder without _SUCCESS.
    os.makedirs(os.path.join(root, "v00000002-b2-0123abcd"))
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    assert not table.is_applied("2")


def test_changes_add_up_and_are_folded_now_and_then(spark, workdir, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLD_EVERY", 2)
    table = SnapshotTable(spark, os.path.join(workdir, "t"), retain_hours=0)
    how = {"cnt": "sum", "first": "min"}
    for batch in range(8):
        rows = [("a", 1, 9 - batch), ("b", 1 if batch % 2 == 0 else -1, 0)]
        changes = spark.createDataFrame(rows, "word string, cnt bigint, first bigint")
        assert table.add(changes, str(batch), how) and not table.add(changes, str(batch), how)
        want = [("a", batch + 1, 9 - batch)] + ([("b", 1, 0)] if batch % 2 == 0 else [])
        # Another reader needs to know nothing about the columns.
        assert sorted(tuple(r) for r in SnapshotTable(spark, table.root).read().collect()) == want
    # What the last whole table replaced stays until the next one comes.
    folders = sorted(name.split("-")[0] for name in os.listdir(table.root))
    assert folders == ["c00000005", "c00000006", "c00000008", "v00000004", "v00000007"]


def test_batch_log_appends_once(spark, workdir):
    log = BatchLogTable(spark, os.path.join(workdir, "log"))
    rows = spark.createDataFrame([(1,)], "event_id bigint")
    assert log.append(rows, "0") and not log.append(rows, "0")
    assert log.append(spark.createDataFrame([(2,)], "event_id bigint"), "1")
    assert sorted(r[0] for r in log.read().collect()) == [1, 2]


def test_upsert_merges_and_is_idempotent(spark, workdir):
    table = SnapshotTable(spark, os.path.join(workdir, "totals"))
    t0 = dt.datetime(2026, 1, 1)
    b = dt.datetime(2026, 3, 9)
    stored = spark.createDataFrame([("a", 5, t0), ("", 2, t0), ("keep", 1, t0)], "word string, cnt bigint, updated_at timestamp")
    table.commit(stored, "initial")
    new = spark.createDataFrame([("a", 1), ("", 3), ("new", 4)], "word string, cnt bigint")
    assert upsert_into(table, new, "batch1", F.lit(b))
    assert not upsert_into(table, new, "batch1", F.lit(b))
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("", 5, b), ("a", 6, b), ("keep", 1, t0), ("new", 4, b)]


def test_merge_totals_matches_words_exactly(spark):
    t0 = dt.datetime(2026, 1, 1)
    stored = spark.createDataFrame([("a", 1, t0)], "word string, cnt bigint, updated_at timestamp")
    new = spark.createDataFrame([("A", 1), ("a ", 1)], "word string, cnt bigint")
    got = sorted(r["word"] for r in merge_totals(stored, new, F.lit(t0)).collect())
    assert got == ["A", "a", "a "]
