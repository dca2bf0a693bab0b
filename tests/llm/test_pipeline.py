"""Stages of the training text pipeline on tables without labels or unique ids."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, row int"


def test_unlabelled_texts_stay(spark):
    rows = [(1, "some text", None, 0), (2, None, "en", 1), (3, "12 % !", None, 2), (4, "\u00e9", None, 3)]
    kept = corpus_pipeline.keep_recognized_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_one_copy_stays_without_unique_ids(spark, workdir):
    rnd = random.Random(5)
    a, b, c, d = (" ".join(f"w{rnd.randrange(5000)}" for _ in range(60)) for _ in range(4))
    rows = [(7, a), (7, a), (None, b), (None, b), (None, c), (3, c), (7, d), (9, d)]
    docs = spark.createDataFrame([(i, text, "en", k) for k, (i, text) in enumerate(rows)], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id or 0) for r in kept.collect()) == sorted([(a, 7), (b, 0), (c, 3), (d, 7)])

    spark.createDataFrame([(1, b)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, workdir)
    assert sorted(r.row for r in clean.collect()) == [0, 1, 4, 5, 6, 7]


def test_columns_named_like_the_row_number(spark):
    docs = spark.createDataFrame([(7, "a b c", "en", 5), (7, "d e f", "en", 6)], SCHEMA).withColumnRenamed("row", "_row")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(kept.collect()) == sorted(docs.collect())
