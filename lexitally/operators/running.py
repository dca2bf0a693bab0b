"""Cumulative totals over a global order, computed without a single-task window.

``sum(x) OVER (ORDER BY k)`` with no partitioning moves every row to one task.
Here the rows are range-partitioned on the order (Spark samples the keys to
balance the ranges, so a long shared prefix or a hot group does not skew the
buckets), each bucket computes its own running sum, and a small table of
per-bucket totals supplies the offset of every bucket:

    running(row) = running sum within its bucket + sum of all earlier buckets

The offsets table has one row per bucket (and group), a bound fixed by the
bucket count rather than by the data, so it is broadcast. The bucketed rows
are checkpointed once, so both branches agree on every row's bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.session import checkpoint_dir

_BUCKET = "_bucket"


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition or core, whichever is more."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column | str],
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add one cumulative column per ``values`` entry.

    Runs one Spark job while building the result: the bucketed rows are
    checkpointed (see the module docstring).

    ``order_by`` must make the order total (ties would make the running value
    of tied rows depend on their physical order). Each output column is the
    sum of its value over this row and every earlier row of the same
    ``partition_by`` group, as ``bigint``.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    vals = {name: (F.col(v) if isinstance(v, str) else v) for name, v in values.items()}
    parts = list(partition_by)
    n = buckets or default_buckets(df)

    tmp = {name: f"_v_{i}" for i, name in enumerate(vals)}
    base = df.select("*", *[v.cast("bigint").alias(tmp[name]) for name, v in vals.items()])
    # Range bounds come from sampling, and the sample depends on row order,
    # so two evaluations of the exchange could bucket differently. The
    # bucketed rows are therefore checkpointed to the shared checkpoint
    # folder once; both branches below read the same stored buckets, also
    # after an executor is lost.
    checkpoint_dir(df.sparkSession)
    ranged = (
        base.repartitionByRange(n, *[F.col(p) for p in parts], *order)
        .withColumn(_BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    frame = (Window.unboundedPreceding, Window.currentRow)
    in_bucket = Window.partitionBy(_BUCKET, *parts).orderBy(*order).rowsBetween(*frame)
    local = ranged.select(
        "*", *[F.sum(tmp[name]).over(in_bucket).alias(f"_l_{tmp[name]}") for name in vals]
    )

    totals = ranged.groupBy(_BUCKET, *parts).agg(*[F.sum(tmp[name]).alias(f"_t_{tmp[name]}") for name in vals])
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET,
        *parts,
        *[F.coalesce(F.sum(f"_t_{tmp[name]}").over(before), F.lit(0)).alias(f"_o_{tmp[name]}") for name in vals],
    )
    if not parts:
        # One row per bucket: bounded by the bucket count, safe to broadcast.
        offsets = F.broadcast(offsets)

    # Null groups are groups like any other.
    keys = [_BUCKET, *parts]
    offsets = offsets.withColumnsRenamed({k: f"_k_{i}" for i, k in enumerate(keys)})
    same = [F.col(k).eqNullSafe(F.col(f"_k_{i}")) for i, k in enumerate(keys)]
    joined = local.join(offsets, on=same, how="inner")
    out_cols = [c for c in df.columns if c not in vals]
    return joined.select(
        *out_cols,
        *[(F.col(f"_l_{tmp[name]}") + F.col(f"_o_{tmp[name]}")).cast("bigint").alias(name) for name in vals],
    )


def global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
    cumulative: Mapping[str, Column | str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """1-based position of each row in a total order (row_number without a
    single-task window), plus optional cumulative sums in the same order."""
    values: dict[str, Column | str] = {rank_col: F.lit(1)}
    values.update(cumulative or {})
    return running_total(df, order_by, values, buckets=buckets)


def running_sum_by_key(df: DataFrame, key: str, value: str, out: str = "running_sum") -> DataFrame:
    """(key, out): per key, the sum of ``value`` over this and all smaller keys."""
    per_key = df.groupBy(key).agg(F.sum(value).alias("_sum"))
    return running_total(per_key, [key], {out: "_sum"}).select(key, out)


def running_count_by_key(df: DataFrame, key: str, out: str = "running_n") -> DataFrame:
    """(key, out): per key, the number of rows with this or a smaller key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return running_total(per_key, [key], {out: "_n"}).select(key, out)
