"""Output folders of the run log, computed again and compared with what they hold."""

from __future__ import annotations

import glob
from datetime import datetime

import pytest

from lexitally.plans import expected_sql, rebuild
from lexitally.sources.textfiles import read_key_values
from table_checks import assert_same_rows, duck_for, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tables_match_expected_sql(spark, sf):
    base = sf_dir(sf)
    assert_same_rows(rebuild.rebuild_job_outputs(spark, base), duck_for(base), expected_sql.REBUILT_JOB_OUTPUTS)
    assert_same_rows(rebuild.audit_job_outputs(spark, base), duck_for(base), expected_sql.AUDITED_JOB_OUTPUTS)


@pytest.fixture()
def small_tables(spark, workdir):
    """A made-up corpus with nested input folders, and runs over it."""
    files = [
        (1, "/c/news/a.txt", "one two 7"),
        (2, "/c/news/old/b.txt", "two .x"),
        (3, "/c/newsroom/c.txt", "three"),
        (4, "/c/_tmp/d.txt", "hidden"),
        (5, "/c/e.txt", "one"),
        (6, "rootless.txt", "alone"),
    ]
    noon = datetime(2026, 3, 2, 12)
    runs = [
        (1, "wordfreq", "/c/news", "/out/a", 1, "SUCCEEDED"),
        (2, "wordfreq", "/c", "/out/a", 2, "FAILED"),
        (3, "wordfreq", "/c/news", "/out/b", 1, "SUCCEEDED"),
        (4, "upper-chain", "/c/news/old", "/out/c", 1, "RUNNING"),
        (5, "upper-chain-hist", "/c/news", "/out/d=1 %", 1, "KILLED"),
        (6, "wordfreq-hist", "/c/news", "/out/e", 1, "SUCCEEDED"),
        (7, "sort", "/c", "/out/f", 1, "SUCCEEDED"),
        (8, "wordfreq", "/c/new", "/out/g", 1, "SUCCEEDED"),
        (9, "wordfreq", "", "/out/h", 1, "SUCCEEDED"),
    ]
    pairs = [(3, "part-r-0", "one\t1"), (3, "part-r-0", "two\t5"), (3, "part-r-1", "two\t2"), (3, "_temporary/0", "x\t1")]
    pairs += [(3, "part-r-1", "ten\t1"), (3, "part-r-1", "no tab"), (6, "part-r-0", "1\t003"), (6, "part-r-0", "01\t3")]
    tables = {
        "corpus_files": ([(k, p, len(t)) for k, p, t in files], "file_id long, path string, size_bytes long"),
        "text_lines": (
            [(10 * k, k, 0, 0, t) for k, _, t in files],
            "line_id long, file_id long, line_no long, byte_offset long, line string",
        ),
        "job_runs": (
            [(k, job, i, o, noon.replace(minute=m), None, state, None) for k, job, i, o, m, state in runs],
            "run_id long, job_name string, input_path string, output_path string, submitted_at timestamp, "
            "finished_at timestamp, state string, exit_code int",
        ),
        "pair_files": (
            [(n, run, part, n, record) for n, (run, part, record) in enumerate(pairs)],
            "pair_id long, run_id long, part_file string, line_no long, record string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def test_nested_inputs_and_stored_folders(spark, small_tables):
    root = f"{small_tables}/rebuilt"
    for _ in range(2):  # The second run replaces what the first one left.
        got: dict = {}
        for r in rebuild.rebuild_job_outputs(spark, small_tables, root).collect():
            got.setdefault(r.output_path, {})[r.key] = r.value
    news = {"one": 1, "two": 2, "7": 1, "": 1, "x": 1}
    assert got == {
        "/out/a": news | {"one": 2, "three": 1},
        "/out/b": news,
        "/out/c": {"": 1, "TWO": 2, "X": 3},
        "/out/d=1 %": {"1": 1, "2": 2, "3": 3, "5": 4, "6": 5, "7": 6},
        "/out/e": {"1": 4, "2": 1},
        "/out/h": news | {"one": 2, "three": 1},
    }
    lines = read_key_values(spark, f"{root}/output_path=%2Fout%2Fc").collect()
    assert [r.key for r in lines] == ["", "TWO", "X"]


def test_audit_says_what_differs(spark, small_tables):
    target = f"{small_tables}/differences"
    got = {r.output_path: tuple(r)[1:] for r in rebuild.audit_job_outputs(spark, small_tables, target).collect()}
    assert got == {
        "/out/a": (1, "wordfreq", 0, 0, 5, 0, 0),
        "/out/b": (3, "wordfreq", 1, 1, 3, 1, 1),
        "/out/e": (6, "wordfreq-hist", 0, 1, 1, 1, 0),
        "/out/f": (7, "sort", 0, 0, 0, 0, 0),
        "/out/g": (8, "wordfreq", 0, 0, 0, 0, 0),
        "/out/h": (9, "wordfreq", 0, 0, 6, 0, 0),
    }
    rows = spark.read.parquet(target).where("run_id = 3").collect()
    assert {(r.key, r.status, r.fresh_value, r.least_stored_value, r.greatest_stored_value) for r in rows} == {
        ("two", "wrong", 2, 2, 5),
        ("ten", "extra", None, 1, 1),
        ("", "missing", 1, None, None),
        ("x", "missing", 1, None, None),
        ("7", "missing", 1, None, None),
    }


def test_shared_packs_keep_each_folder_in_order(spark, workdir, monkeypatch):
    """Folders of one job share its packs: the lines are dealt out once for each share of folders."""
    monkeypatch.setattr(rebuild, "PACK", 4)
    monkeypatch.setattr(rebuild, "FOLDERS", 2)
    results = spark.range(30).selectExpr("'a' as job_name", "'/c' as input_path", "id as number", "string(id) as key", "id as value")
    packs = rebuild.packed_lines(results.repartition(3)).checkpoint()
    assert packs.count() < 15
    folders = spark.range(7).selectExpr("concat('/out/', id) as output_path", "'a' as job_name", "'/c' as input_path")
    rebuild.folder_texts(packs, folders).write.partitionBy("output_path").text(f"{workdir}/out")
    for k in range(7):
        files = sorted(glob.glob(f"{workdir}/out/output_path=%2Fout%2F{k}/part-*"))
        assert "".join(open(f).read() for f in files) == "".join(f"{n}\t{n}\n" for n in range(30))


def test_missing_keys_are_told_for_each_run(spark):
    fresh = spark.createDataFrame([("a", "/c", "x", 1), ("a", "/c", "y", 2)], "job_name string, input_path string, key string, value long")
    runs = spark.createDataFrame(
        [("a", "/c", 1, "/out/1"), ("a", "/c", 2, "/out/2"), ("b", "/c", 3, "/out/3")],
        "job_name string, input_path string, run_id long, output_path string",
    )
    found = fresh.where("key = 'x'").selectExpr("*", "1L as run_id")
    got = rebuild.missing_keys(fresh, found, runs).select("output_path", "run_id", "key", "value").collect()
    assert sorted(map(tuple, got)) == [("/out/1", 1, "y", 2), ("/out/2", 2, "x", 1), ("/out/2", 2, "y", 2)]
