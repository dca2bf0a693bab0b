"""Exact nearest neighbours of binary codes, by incremental multi-index hashing.

A code is cut into segments, and every segment is an index key. Two codes that
differ in fewer than ``segments * (r + 1)`` bits differ in at most ``r`` bits of
some segment. So once all keys within ``r`` bits of a query's own have been looked
up, every code nearer than that bound has been seen. The radius grows by one bit
at a time, and a query is finished as soon as its k-th distance lies below the bound.

Only lookups of unfinished queries are made, each query is looked up once per key,
and equal codes stand in the index once, with their k smallest ids: more can't be
among the k nearest. So a code that a third of all rows share costs no more than
any other.

Ties go to the smaller id. A table of fewer than k rows gives all of them. Rows
whose vector or id is null are neither found nor searched for. Repeated ids count
once per code. Only the id and vector columns are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.sized import broadcast_if_small
from lexitally.operators.running import default_buckets
from lexitally.session import checkpoint_dir, read_table

BITS = 64


def sign_code(vector: str | Column) -> Column:
    """64 bits as a long: whether each of the first 64 values of a vector is above 0."""
    return F.aggregate(
        F.slice(vector, 1, BITS),
        F.lit(0).cast("long"),
        lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.coalesce((x > 0) & ~F.isnan(x), F.lit(False)).cast("long")),
    )


def fitting_segments(codes: int) -> int:
    """Segments for an index of that many different codes.

    Segments of about log2(codes) bits leave a few codes to each key, however many there
    are. Shorter ones would make each lookup grow with the table, longer ones need more lookups.
    """
    return max(1, round(BITS / max(1.0, math.log2(max(codes, 2)))))


def segment_widths(segments: int) -> list[int]:
    """Bits of each segment, as equal as can be."""
    return [BITS // segments + (n < BITS % segments) for n in range(segments)]


def segment_keys(code: str, segments: int) -> Column:
    """array<(segment, width, key)> of a code's segments."""
    widths = segment_widths(segments)
    parts = []
    for n, width in enumerate(widths):
        mask = F.lit((1 << width) - 1 if width < BITS else -1).cast("long")
        key = F.shiftrightunsigned(code, sum(widths[:n])).bitwiseAND(mask)
        parts.append(F.struct(F.lit(n).alias("segment"), F.lit(width).alias("width"), key.alias("key")))
    return F.array(*parts)


def lookup_keys(queries: DataFrame, segments: int, radius: int) -> DataFrame:
    """``queries`` (with ``query``, a code) once for each key exactly ``radius`` bits from a segment of theirs.

    The keys follow from the code, so only the queries need to be kept from one radius to the next.
    """
    # A few queries can have millions of keys, so they are dealt out first.
    queries = queries.repartition(default_buckets(queries), "query_id")
    keys = queries.select("*", F.explode(segment_keys("query", segments)).alias("s")).select(*queries.columns, "s.*")
    keys = keys.withColumn("flipped", F.lit(-1))
    for _ in range(radius):
        # Each further bit lies above the last flipped, so no key comes twice.
        keys = (
            keys.where(F.col("flipped") < F.col("width") - 1)
            .withColumn("flipped", F.explode(F.sequence(F.col("flipped") + 1, F.col("width") - 1)))
            .withColumn("key", F.col("key").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("flipped"))))
        )
    return keys


def nearest_codes(queries: DataFrame, rows: DataFrame, k: int = 10, segments: int | None = None) -> DataFrame:
    """(query_id, rank, neighbour_id, distance) of the k nearest rows of each query.

    Both inputs have the columns ``id`` and ``code``. The number of ``segments`` follows
    the number of different codes if it isn't given.
    """
    checkpoint_dir(rows.sparkSession)
    smallest = Window.partitionBy("code").orderBy("id")
    codes = (
        rows.dropna()
        .distinct()
        .withColumn("n", F.row_number().over(smallest))
        .where(F.col("n") <= k)
        .groupBy("code")
        .agg(F.collect_list("id").alias("ids"))
        .checkpoint()
    )
    segments = segments or fitting_segments(codes.count())
    index = codes.select("code", "ids", F.explode(segment_keys("code", segments)).alias("s"))
    index = index.select(F.col("s.segment").alias("at"), F.col("s.key").alias("part"), "code", "ids")
    index = broadcast_if_small(index, 250_000)
    waiting = (
        queries.dropna()
        .distinct()
        .select(F.col("id").alias("query_id"), F.col("code").alias("query"), F.lit(BITS).alias("bound"))
        .checkpoint()
    )
    nearest = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    found = finished = None
    for radius in range(max(segment_widths(segments)) + 1):
        # What is farther than a query's k-th neighbour so far does not leave the join.
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        same = (F.col("segment") == F.col("at")) & (F.col("key") == F.col("part"))
        # Spark can't tell how many keys a query has and might broadcast them: a small index or a shuffle it is.
        hits = (
            lookup_keys(waiting, segments, radius).hint("merge").join(index, same & (distance <= F.col("bound")))
            .select("query_id", distance.alias("distance"), "ids")
            .distinct()
            .select("query_id", "distance", F.explode("ids").alias("neighbour_id"))
        )
        # Codes met again through another segment are equal rows.
        best = hits if found is None else found.unionByName(hits)
        best = best.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).checkpoint()
        covered = segments * (radius + 1) - 1
        done = best.where((F.col("rank") == k) & (F.col("distance") <= covered)).select("query_id")
        ready = best.join(done, "query_id", "left_semi")
        finished = ready if finished is None else finished.unionByName(ready)
        found = best.join(done, "query_id", "left_anti").drop("rank")
        farthest = best.where(F.col("rank") == k).select("query_id", F.col("distance").alias("kth"))
        waiting = (
            waiting.join(done, "query_id", "left_anti")
            .join(farthest, "query_id", "left")
            .withColumn("bound", F.coalesce("kth", "bound"))
            .drop("kth")
            .checkpoint()
        )
        if waiting.isEmpty():
            break
    rest = found.withColumn("rank", F.row_number().over(nearest))
    return finished.unionByName(rest).select("query_id", "rank", "neighbour_id", "distance")


def nearest_embeddings(spark: SparkSession, base_dir: str, k: int = 10, every: int = 50) -> DataFrame:
    """The k nearest rows by sign code for each embedding whose id ``every`` divides.

    All rows are searched, so a query also finds itself, at distance 0.
    """
    rows = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(rows.where(F.col("id") % every == 0), rows, k)
