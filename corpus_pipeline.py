"""From raw documents to token ids for training, in five stages.

1. Documents without a recognizable language go.
2. Of each group of near-duplicates one document stays, that with the smallest id.
3. Documents that consist of benchmark passages to a twentieth or more go.
4. Secrets in the remaining texts are replaced by a mark.
5. Texts are encoded as token ids.

Each stage is a function of (spark, docs, sf_dir) and works on all that the stage
before it kept. :func:`run` stores every stage's result as Parquet, so a lost
executor costs a part of one stage only. All stages but the last return the columns
they were given, whatever these are besides doc_id, text and lang. Documents with a
null text have no language and go in the first stage; empty tables stay empty.

Languages are learned from the rows with a text and a lang. If there are none, the
first stage drops only texts without letters. Rows with a null or repeated doc_id are
documents of their own: copies among them are dropped like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import bpe, decontamination, language_id, secret_scan, shingle_join
from lexitally.llm.sized import broadcast_if_small
from lexitally.session import read_table, work_path


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``dropped``. Few documents are dropped
    as a rule, so that the texts needn't move."""
    return docs.join(broadcast_if_small(dropped.select(key).distinct()), key, "left_anti")


def told_apart(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and a column that differs in every row: doc_id, or if ids are null or
    repeated, a new one with a number in order of doc_id, nulls last."""
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id is null or n > 1").isEmpty():
        return docs, "doc_id"
    path = work_path(spark, "numbered-documents")
    in_order = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    key = "_row" + "_" * max(map(len, docs.columns))  # longer than any name in docs
    in_order.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def keep_recognized_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.recognized(docs, language_id.fit_languages(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, key = told_apart(spark, docs)
    copies = shingle_join.similar_documents(rows, key).where(F.col("component_id") != F.col(key))
    return without(rows, copies, key).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, key = told_apart(spark, docs)
    found = decontamination.phrase_matches(rows, read_table(spark, sf_dir, "benchmark"), id_col=key)
    contaminated = found.where(decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")))
    return without(rows, contaminated, key).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids)"""
    encoded = bpe.encode(docs, bpe.default_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", keep_recognized_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"pipeline-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
