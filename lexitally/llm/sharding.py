"""Even shards of a document table, by sampled splitters.

Every document gets a place in one total order, a shard, and a slot within the
shard. Shards hold consecutive documents of the order and nearly equal bytes: two
shards differ by about the size of one document.

1. Documents are ordered by a hash of their text, then by a hash of their id.
   Equal texts stand together, and yet any number of copies can be cut apart.
2. A sample of the keys, drawn with a chance that grows with a document's size,
   gives quantiles that cut the order into many ranges of about equal bytes.
3. Each range adds up its own documents. With the totals of the ranges before it,
   that gives every document its exact distance in bytes from the start of the
   order, and so its shard. A range that would overfill a shard is divided there.

No task sees more than one range, and only the splitters and the totals of ranges
and shards leave the tasks. The sample decides how even the ranges are, never
which shard a document belongs to.

A null text has no bytes; each document counts one byte besides its text. An
empty table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.session import checkpoint_dir, read_table

#: Sampled keys per range: enough to keep ranges within some 20% of each other.
KEYS_PER_RANGE = 200
#: Bytes of text in a range, and the fewest ranges per shard. A task holds a few dozen
#: bytes for each document of its range.
RANGE_BYTES, FEWEST_RANGES = 4 << 30, 16
LOW_HALF = (1 << 32) - 1


def order_key(id_col: str, text_col: str) -> Column:
    """A long whose upper half comes from the text and whose lower half from the id."""
    text, row = F.xxhash64(F.coalesce(text_col, F.lit(""))), F.xxhash64(id_col)
    return text.bitwiseAND(F.lit(~LOW_HALF)).bitwiseOR(row.bitwiseAND(F.lit(LOW_HALF)))


def number_of_ranges(total: int, shards: int) -> int:
    """Ranges for ``total`` bytes of text, so that a range stays as large as a task can hold."""
    return max(shards * FEWEST_RANGES, -(-total // RANGE_BYTES))


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below ``key``, by a binary search.

    The splitters are one constant and the steps follow its logarithm, so that the plan
    stays small with many thousands of them.
    """
    if not splitters:
        return F.lit(0)
    sorted_keys = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<long>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))])
    # Beyond the last splitter there is nothing to compare with, and the step is not taken.
    return F.aggregate(
        steps, F.lit(0), lambda at, step: at + F.when(F.get(sorted_keys, at + step - 1) <= key, step).otherwise(0)
    )


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut ``rows`` (key, size) into ranges of about equal size."""
    chance = F.col("size") * (ranges * KEYS_PER_RANGE / total)
    drawn = rows.where(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) < chance * (1 << 30))
    shares = [k / ranges for k in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("key", shares, 100 * ranges)).first()[0]
    return sorted(set(found or []))


def shard_documents(
    docs: DataFrame, shards: int = 16, ranges: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, size, text_crc32, shard, slot) of every document.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` counts from 0 within a
    shard. The number of ``ranges`` follows the size of the texts if it isn't given.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    # The texts are read once; what follows works on these few numbers per document.
    rows = docs.select(
        id_col,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        order_key(id_col, text_col).alias("key"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1
    splitters = sampled_splitters(rows, total, ranges or number_of_ranges(total, shards))
    rows = rows.withColumn("range", range_of(F.col("key"), splitters))

    # One row per range, whatever the number of documents.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
        .select(
            "range",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        )
    )
    inside = Window.partitionBy("range").orderBy("key", id_col)
    # A document belongs to the shard that its middle falls into.
    middle = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.floor(F.col("size") / 2) - 1
    placed = (
        rows.select("*", middle.alias("middle"), F.row_number().over(inside).alias("n"))
        .join(F.broadcast(totals), "range")
        .select(
            id_col,
            "size",
            "text_crc32",
            F.floor((F.col("bytes_before") + F.col("middle")) * F.lit(shards) / F.lit(total)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("n") - 1).alias("place"),
        )
        .checkpoint()
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet with one folder ``shard=N`` for each shard."""
    placed = shard_documents(docs, shards, id_col=id_col, text_col=text_col).select(id_col, "shard")
    docs.drop("shard").join(placed, id_col).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, base_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
