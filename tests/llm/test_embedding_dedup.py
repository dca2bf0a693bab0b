"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from lexitally.llm import embedding_dedup


def all_pairs(rows, cosine=0.93):
    """(id, n_links, component, kept) by comparing every row with every other."""

    def usable(vector, label):
        return label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector)

    n = len(rows)
    near = [[] for _ in range(n)]
    for a in range(n):
        for b in range(a):
            (_, x, k), (_, y, m) = rows[a], rows[b]
            if k == m and usable(x, k) and usable(y, m) and len(x) == len(y):
                x, y = np.array(x, dtype=float), np.array(y, dtype=float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                    near[a].append(b)
                    near[b].append(a)
    component = {}
    for a in range(n):
        group, front = {a}, [a]
        while front:
            new = set(near[front.pop()]) - group
            group |= new
            front += new
        component[a] = min(rows[b][0] for b in group)
    return sorted((rows[a][0], len(near[a]), component[a], rows[a][0] == component[a]) for a in range(n))


@pytest.fixture(scope="module")
def vectors():
    """Groups of all widths around some centres, chains between them, copies and odd rows."""
    rnd = np.random.default_rng(2)
    rows = []
    for label in (0, 1, None):
        centres = rnd.normal(size=(6, 8))
        for k in range(160):
            rows.append((centres[k % 6] + rnd.normal(size=8) * (0.05, 0.2, 0.4, 1.0)[k % 4], label))
        between = np.linspace(0, 1, 8)[:, None]
        rows += [(v, label) for v in centres[0] * between + centres[1] * (1 - between)]
        rows += [(centres[2] * 3, label)] * 20
    rows = [([float(np.float32(x)) for x in v], label) for v, label in rows]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 1.0], [1.0, 1.01], [-0.0, 2.0], [0.0, 2.0]]
    rows += [(v, 0) for v in odd]
    return [(int(i), *row) for i, row in zip(rnd.permutation(len(rows)), rows)]


@pytest.mark.parametrize("sizes", [{}, {"cell_size": 15, "block": 7}, {"cell_size": 60, "block": 30}])
def test_groups_equal_all_pairs(spark, vectors, sizes):
    rows = spark.createDataFrame([(*r, 1) for r in vectors], "vec_id long, embedding array<float>, label int, key int")
    got = embedding_dedup.similar_vectors(rows, **sizes).collect()
    assert sorted(tuple(r) for r in got) == all_pairs(vectors)


def test_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.01], 1), (4, [0.0, 1.0], 1), (None, [0.0, -1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((tuple(r) for r in embedding_dedup.similar_vectors(table).collect()), key=str)
    assert got == [(4, 0, 4, True), (4, 1, 4, True), (None, 0, None, True), (None, 1, 4, False)]


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.similar_vectors(table).collect() == []


def test_large_and_small_components(spark):
    rows = [(1, [1e300, 1e300], 1), (2, [1e-300, 1e-300], 1), (3, [1e300, -1e300], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(r.n_links for r in embedding_dedup.similar_vectors(table).collect()) == [0, 1, 1]


def test_vectors_travel_once_for_each_block(spark):
    """However many cells a vector is a guest of, it meets each block of its label once."""
    vectors = spark.range(100).selectExpr("id as key", "id % 2 as label", "8 as length")
    met = embedding_dedup.block_pairs(vectors, 20).groupBy("key").count().collect()
    assert [r["count"] for r in met] == [3] * 100
    assert embedding_dedup.block_pairs(vectors, 50).count() == 100
