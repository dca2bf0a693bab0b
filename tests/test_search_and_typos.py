"""File search, trending words and spelling suggestions against SQL and plain computations."""

from __future__ import annotations

import random

import pytest

from lexitally.plans import search, trends, typos
from table_checks import assert_same_rows, duck_for, sf_dir

CASES = [
    (search.search_files, search.SEARCH_FILES_SQL),
    (trends.daily_trending_words, trends.DAILY_TRENDING_WORDS_SQL),
    (typos.suggest_spellings, typos.SUGGEST_SPELLINGS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf, query, sql):
    rounded = f"SELECT * REPLACE (round(score, 5) AS score) FROM ({sql})" if "score" in sql else sql
    got = query(spark, sf_dir(sf))
    if "score" in got.columns:
        got = got.selectExpr(*["round(score, 5) AS score" if c == "score" else c for c in got.columns])
    assert_same_rows(got, duck_for(sf_dir(sf)), rounded)


def test_index_answers_further_questions(spark, workdir):
    counts = [(1, "cat", 2), (1, "", 9), (2, "cat", 1), (2, "dog", 5), (3, "fish", 1), (4, "", 3)]
    search.write_index(spark.createDataFrame(counts, "file_id long, word string, cnt long"), f"{workdir}/index")
    questions = spark.createDataFrame([("a", "Cat, CAT!"), ("b", "fish dog"), ("c", "bird"), ("d", None)], "q string, text string")
    got = search.best_files(spark.read.parquet(f"{workdir}/index"), questions, "q").collect()
    assert sorted((r.q, r["rank"], r.file_id) for r in got) == [("a", 1, 1), ("a", 2, 2), ("b", 1, 2), ("b", 2, 3)]


def one_slip(v: str, w: str) -> bool:
    letters = "abc"
    cuts = [(v[:i], v[i:]) for i in range(len(v) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    near |= {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return v != w and w in near


def test_suggestions_equal_all_pairs(spark):
    rnd = random.Random(9)
    counts = {"".join(rnd.choices("abc", k=rnd.randint(1, 5))): rnd.choice([1, 2, 3, 150, 250, 400]) for _ in range(150)}
    want = {}
    for w, n in counts.items():
        found = [(-m, v) for v, m in counts.items() if m >= 100 * n and one_slip(v, w)]
        if found:
            want[w] = (n, min(found)[1], -min(found)[0])
    rows = spark.createDataFrame([*counts.items(), ("", 9999), ("a1", 9999)], "word string, cnt long")
    got = {r.word: (r.cnt, r.suggestion, r.suggestion_cnt) for r in typos.likely_typos(rows).collect()}
    assert want and got == want


def test_no_rows(spark):
    none = spark.createDataFrame([], "file_id long, word string, cnt long, day date")
    assert typos.likely_typos(none).collect() == []
    assert trends.rising_words(none).collect() == []
