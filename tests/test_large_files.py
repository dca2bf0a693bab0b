"""Lines of large files are dealt into parts that follow the file's size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexitally.sources import corpus


@pytest.fixture()
def without_broadcasts(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def tables(spark, sizes: list[int]):
    listed = [(k, f"/logs/{k}.log", size) for k, size in enumerate(sizes)] + [(99, "/logs/_tmp/x.log", 10**15)]
    files = spark.createDataFrame(listed, "file_id long, path string, size_bytes long")
    columns = ["id AS line_id", f"id % {len(sizes)} AS file_id", "id AS line_no", "0L AS byte_offset", "'x' AS line"]
    return files, spark.range(3000).selectExpr(*columns)


def test_parts_follow_the_size(spark, without_broadcasts):
    mb = 1 << 20
    files, lines = tables(spark, [10 * mb, 64 * mb, 6400 * mb])
    rows = corpus._visible_rows(files, lines, ["path"])
    parts = {r.file_id: (r.parts, r.most) for r in rows.groupBy("file_id", "_part").count().groupBy("file_id").agg(
        F.count("*").alias("parts"), F.max("count").alias("most")).collect()}
    assert parts == {0: (1, 1000), 1: (1, 1000), 2: (100, 10)}
    assert corpus.visible_lines(files, lines, []).count() == 3000


def test_text_is_shuffled_once(spark, without_broadcasts):
    for sizes in ([10, 20], [10, 1 << 40]):
        rows = corpus.visible_lines(*tables(spark, sizes), [])
        plan = rows._jdf.queryExecution().executedPlan().toString()
        # Of the exchanges, one moves the lines and one the file list.
        assert plan.count("Exchange hashpartitioning(file_id") == 2
        assert plan.count("Exchange") - plan.count("BroadcastExchange") == 2


def test_list_of_large_files_stays_short(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MOST_LARGE_FILES", 5)
    files, _ = tables(spark, [1 << 30] * 40 + [1 << 40])
    large, _ = corpus._parts(files)
    assert [r.file_id for r in large.collect()] == [40]
