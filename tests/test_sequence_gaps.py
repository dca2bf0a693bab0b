"""Gaps in the feed's numbering, in any order of arrival."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from lexitally.sources.snapshots import SnapshotTable
from lexitally.streaming import sequence
from lexitally.streaming.feed import FEED_SCHEMA, read_feed

START = datetime(2026, 3, 2)


def expected_gaps(rows: list[tuple]) -> list[tuple]:
    sent: dict = {}
    for _, agent, seq, emitted, *_ in rows:
        if agent is not None:
            sent.setdefault(agent, {}).setdefault(seq, []).append(emitted)
    return sorted(
        (agent, a + 1, b - 1, max(times[a]), min(times[b]))
        for agent, times in sent.items()
        for a, b in zip(sorted(times), sorted(times)[1:])
        if b > a + 1
    )


@pytest.mark.parametrize("block", [4, 1_000_000])
def test_gaps_after_every_batch(spark, workdir, monkeypatch, block):
    monkeypatch.setattr(sequence, "BLOCK", block)
    rnd = random.Random(block)
    # Made-up deliveries: numbers with holes, repeats, a row without an agent, a leap of billions.
    numbers = [("a", n) for n in (4, 5, 8, 8, 12)] + [("b", rnd.randrange(40)) for _ in range(40)]
    numbers += [("A", 1), ("A", 5_000_000_000), (None, 6), ("c", -3), ("c", 2)]
    rnd.shuffle(numbers)
    rows = [(k, a, n, START + timedelta(seconds=rnd.randrange(999)), START, "x") for k, (a, n) in enumerate(numbers)]
    for at in range(0, len(rows), 10):
        spark.createDataFrame(rows[at : at + 10], FEED_SCHEMA).coalesce(1).write.parquet(f"{workdir}/in/b{at:03d}")
        feed = read_feed(spark, f"{workdir}/in")
        sequence.sequence_gap_stream(feed, f"{workdir}/runs", f"{workdir}/gaps", f"{workdir}/state").awaitTermination()
        got = SnapshotTable(spark, f"{workdir}/gaps").read().collect()
        assert sorted(map(tuple, got)) == expected_gaps(rows[: at + 10])
