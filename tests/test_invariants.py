"""Laws that tie the queries together, on the shared documents and corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import sf_dir
from lexitally.operators.counting import sort_by_key
from lexitally.operators.running import running_count_by_key, running_sum_by_key
from lexitally.plans import corpus, documents, wordfreq
from lexitally.sources.documents import document_lines


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_histogram_laws(spark):
    base = sf_dir("sf0.01")
    counts = documents.document_word_counts(spark, base)
    hist = documents.document_histogram(spark, base)
    n_tokens = counts.agg(F.sum("cnt")).first()[0]
    assert hist.agg(F.sum(F.col("freq") * F.col("n_words"))).first()[0] == n_tokens
    assert hist.agg(F.sum("n_words")).first()[0] == counts.count()
    upper = wordfreq.word_histogram(wordfreq.upper_word_counts(document_lines(spark, base)))
    assert _rows(hist) == _rows(upper)
    running = documents.document_upper_running_counts(spark, base)
    assert running.agg(F.max("running_cnt")).first()[0] == n_tokens


def test_results_do_not_depend_on_partitioning(spark):
    base = sf_dir("sf0.01")
    lines = document_lines(spark, base)
    a = _rows(wordfreq.weight_sums(wordfreq.weighted_words(lines.repartition(1), "doc_id")))
    b = _rows(wordfreq.weight_sums(wordfreq.weighted_words(lines.repartition(13), "doc_id")))
    assert a == b


def test_corpus_laws(spark):
    base = sf_dir("sf0.01")
    counts = corpus.word_counts(spark, base)
    n_tokens = counts.agg(F.sum("cnt")).first()[0]
    per_file = corpus.word_counts_per_file(spark, base).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert _rows(per_file) == _rows(counts)
    k = corpus.tokens_per_line_histogram(spark, base)
    assert k.agg(F.sum(F.col("k") * F.col("n_lines"))).first()[0] == n_tokens
    assert k.agg(F.sum("n_lines")).first()[0] == corpus.read_text_lines(spark, base).count()
    cum = corpus.cumulative_histogram(spark, base)
    assert cum.agg(F.max("cum_words")).first()[0] == counts.count()
    curve = corpus.word_coverage_curve(spark, base)
    assert curve.orderBy(F.col("rank").desc()).first()["cum_share"] == 1.0


def test_named_running_operators(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("b", 3), ("", 4)], "word string, v bigint")
    assert _rows(running_sum_by_key(df, "word", "v")) == [("", 4), ("a", 5), ("b", 10)]
    assert _rows(running_count_by_key(df, "word")) == [("", 1), ("a", 2), ("b", 4)]
    assert [r[0] for r in sort_by_key(df, "word").collect()] == ["", "a", "b", "b"]


def test_spread_moves_rows_only_when_asked(spark):
    from lexitally.session import spread

    rows = spark.range(1000).coalesce(1)
    assert spread(rows, key="id") is rows
    dealt = spread(rows, key="id", partitions=6)
    assert dealt.rdd.getNumPartitions() == 6
    assert dealt.count() == 1000
