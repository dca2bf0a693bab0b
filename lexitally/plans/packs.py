"""Many small text files packed into few large ones, with an index.

Opening a file costs a job more than reading a few kilobytes of it. A pack holds whole
files one after the other, in order of their paths, and the index says where each one lies.
Line ends become LF and a byte-order mark goes, so counting the words of a folder of packs
gives the counts of the files. All other bytes stay as they are, valid UTF-8 or not.

Files are never split, so a pack can be larger than asked for by its last file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import is_hidden_path
from lexitally.operators.running import running_total
from lexitally.session import read_table, work_path

PACK_BYTES = 1 << 20


def clean_bytes(content: str | Column) -> Column:
    """A file's bytes without a leading byte-order mark, and with every line ended by LF."""
    # Spark keeps the bytes of a binary value cast to a string, also invalid ones.
    text = F.col(content).cast("string") if isinstance(content, str) else content.cast("string")
    marked = F.hex(F.substring(text.cast("binary"), 1, 3)) == "EFBBBF"
    text = F.when(marked, F.substring(text.cast("binary"), F.lit(4), F.octet_length(text)).cast("string")).otherwise(text)
    for end in ("\r\n", "\r"):
        text = F.replace(text, F.lit(end), F.lit("\n"))
    last = F.when((text == "") | F.endswith(text, F.lit("\n")), "").otherwise("\n")
    return F.concat(text, last).cast("binary")


def pack_index(files: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """raw_id, path, pack_no, byte_offset, n_bytes from the columns raw_id, path and n_bytes.

    A file belongs to the pack that its first byte falls into if all files are laid end to
    end. Numbers of packs that no file begins in are skipped.
    """
    order = ["path", "raw_id"]
    ends = running_total(files.select("raw_id", "path", "n_bytes"), order, {"end": "n_bytes"})
    placed = ends.withColumn("start", F.col("end") - F.col("n_bytes"))
    placed = placed.withColumn("pack_no", F.floor(F.col("start") / pack_bytes))
    firsts = placed.groupBy("pack_no").agg(F.min("start").alias("first"))
    return placed.join(firsts, "pack_no").select(
        "raw_id", "path", "pack_no", (F.col("start") - F.col("first")).alias("byte_offset"), "n_bytes"
    )


def write_packs(files: DataFrame, folder: str, pack_bytes: int = PACK_BYTES) -> None:
    """Pack ``files`` (raw_id, path, content) into ``folder``.

    ``<folder>/packs/pack_no=<N>/`` holds pack N as one text file, ``<folder>/index`` the
    index. Hidden files and those without content are left out.
    """
    spark = files.sparkSession
    clean = files.where(F.col("content").isNotNull() & ~is_hidden_path("path")).select(
        "raw_id", "path", clean_bytes("content").alias("clean")
    )
    sizes = clean.select("raw_id", "path", F.octet_length("clean").cast("long").alias("n_bytes"))
    pack_index(sizes, pack_bytes).write.parquet(f"{folder}/index")
    places = spark.read.parquet(f"{folder}/index").where("n_bytes > 0").select("raw_id", "pack_no", "byte_offset")
    # The writer ends each value with LF, which is the last byte of every file.
    text = F.substring(F.col("clean"), F.lit(1), F.octet_length("clean") - 1).cast("string")
    rows = clean.join(places, "raw_id").select("pack_no", "byte_offset", text.alias("value"))
    in_order = rows.repartition("pack_no").sortWithinPartitions("pack_no", "byte_offset")
    in_order.select("pack_no", "value").write.partitionBy("pack_no").text(f"{folder}/packs")


def compact_text_files(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Pack the files of ``raw_files``; returns the stored index."""
    folder = folder or work_path(spark, "text-packs")
    write_packs(read_table(spark, base_dir, "raw_files"), folder)
    return spark.read.parquet(f"{folder}/index")
