"""Stored key<TAB>value text: sort order, write modes, the empty key, jobs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from table_checks import sf_dir
from lexitally.plans import corpus, jobs
from lexitally.sources.textfiles import read_key_values, read_lines, read_numbered_lines, write_key_values


def _written_lines(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_sorted_unquoted_output_and_empty_key_round_trip(spark, workdir):
    rows = [("b", 2), ("", 5), ("a", 1), ("é", 3), ("Z", 4), ("a b", 6)]
    df = spark.createDataFrame(rows, "word string, cnt bigint").repartition(3)
    out = os.path.join(workdir, "out")
    write_key_values(df, "word", "cnt", out)
    lines = _written_lines(out)
    # Byte order: '' < 'Z' < 'a' < 'a b' < 'b' < 'é'.
    assert lines == ["\t5", "Z\t4", "a\t1", "a b\t6", "b\t2", "é\t3"]
    back = sorted(tuple(r) for r in read_key_values(spark, out).collect())
    assert back == sorted((k, str(v)) for k, v in rows)


def test_write_modes(spark, workdir):
    out = os.path.join(workdir, "out")
    df = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    write_key_values(df, "word", "cnt", out)
    with pytest.raises(AnalysisException):
        write_key_values(df, "word", "cnt", out)
    df2 = spark.createDataFrame([("b", 2)], "word string, cnt bigint")
    write_key_values(df2, "word", "cnt", out, mode="overwrite")
    assert _written_lines(out) == ["b\t2"]


def test_numeric_keys_sort_numerically(spark, workdir):
    out = os.path.join(workdir, "hist")
    df = spark.createDataFrame([(10, 1), (9, 2), (100, 3)], "freq bigint, n_words bigint")
    write_key_values(df, "freq", "n_words", out)
    assert _written_lines(out) == ["9\t2", "10\t1", "100\t3"]


def test_text_file_readers_skip_hidden_files(spark, workdir):
    # Made-up files for the test: one visible, two hidden.
    src = os.path.join(workdir, "corpus")
    os.makedirs(os.path.join(src, "_logs"))
    with open(os.path.join(src, "a.txt"), "w", newline="") as fh:
        fh.write("one two\r\nthree\rfour\n")
    with open(os.path.join(src, ".a.txt.crc"), "w") as fh:
        fh.write("hidden\n")
    with open(os.path.join(src, "_logs", "x.txt"), "w") as fh:
        fh.write("hidden\n")
    assert sorted(r["line"] for r in read_lines(spark, src).collect()) == ["four", "one two", "three"]
    numbered = sorted((r["line_no"], r["line"]) for r in read_numbered_lines(spark, src).collect())
    assert numbered == [(0, "one two"), (1, "three"), (2, "four")]


def test_word_count_job_writes_sorted_text_and_refuses_existing_output(spark, workdir):
    base = sf_dir("sf0.001")
    out = os.path.join(workdir, "wc")
    result = jobs.word_count_job(spark, base, out)
    lines = _written_lines(out)
    keys = [line.split("\t", 1)[0].encode("utf-8") for line in lines]
    assert keys == sorted(keys)
    assert result.count() == corpus.word_counts(spark, base).count() == len(lines)
    with pytest.raises(AnalysisException):
        jobs.word_count_job(spark, base, out)


def test_histogram_job_removes_its_intermediate_folder(spark, workdir):
    base = sf_dir("sf0.001")
    out, inter = os.path.join(workdir, "hist"), os.path.join(workdir, "stage1")
    result = {tuple(r) for r in jobs.word_count_histogram_job(spark, base, out, inter).collect()}
    assert not os.path.exists(inter)
    assert result == {tuple(r) for r in corpus.word_histogram(spark, base).collect()}
    # Rerunning replaces the earlier output, and a folder that was there before stays.
    os.makedirs(inter)
    again = {tuple(r) for r in jobs.word_count_histogram_job(spark, base, out, inter).collect()}
    assert again == result
    assert os.listdir(inter) == []


def test_histogram_equals_histogram_of_stored_counts(spark, workdir):
    base = sf_dir("sf0.001")
    hist = {tuple(r) for r in corpus.word_histogram(spark, base).collect()}
    upper = {tuple(r) for r in jobs.upper_word_count_histogram_job(spark, base, os.path.join(workdir, "u"),
                                                                   os.path.join(workdir, "ui")).collect()}
    assert hist == upper
    assert sum(f * n for f, n in hist) == sum(r["cnt"] for r in corpus.word_counts(spark, base).collect())


def test_command_line_counts_text_files(spark, workdir):
    from lexitally.__main__ import JOBS
    from lexitally.sources.textfiles import read_numbered_lines

    src = os.path.join(workdir, "texts")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("the cat sat\nThe cat ran\nthe end\n")
    out = os.path.join(workdir, "out")
    JOBS["word-count"](spark, read_numbered_lines(spark, src), out)
    assert _written_lines(out) == ["cat\t2", "end\t1", "ran\t1", "sat\t1", "the\t3"]
    out2 = os.path.join(workdir, "out2")
    JOBS["word-weight-sum"](spark, read_numbered_lines(spark, src), out2)
    assert len(_written_lines(out2)) == 5


def test_overwrite_key_values_replaces_output(spark, workdir):
    from lexitally.sources.textfiles import overwrite_key_values

    out = os.path.join(workdir, "o")
    overwrite_key_values(spark.createDataFrame([("a", 1)], "k string, v bigint"), "k", "v", out)
    overwrite_key_values(spark.createDataFrame([("b", 2), ("", 3)], "k string, v bigint"), "k", "v", out)
    assert _written_lines(out) == ["\t3", "b\t2"]
