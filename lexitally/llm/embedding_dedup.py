"""Near-duplicate vectors: links by cosine within a label, one vector kept per group.

**Cells.** Spherical k-means on a sample of at most ``SAMPLE`` vectors gives the centres of
cells, and every vector belongs to the cell of the centre with the largest cosine. Two
similar vectors may lie on either side of a border. Then at least one of them is within
half the linking angle of the plane between the two centres, and such vectors are guests
of the other cell too. So every link is found, whatever the centres are.

**Hot groups.** Centres are at least the linking angle apart. All members of a cell within
half that angle of its centre, its core, are linked with each other without a comparison.
A vector farther than one and a half times that angle from the centre is linked with
nobody in the core. So a large group of near copies costs one pass, not a square.

**Comparison.** The vectors of a label are dealt into blocks of at most ``BLOCK``, and every
two blocks meet in one task. There the cells are compared one after the other by matrix
products. So a vector travels once for each block of its label, however many cells it is a
guest of. A task gives the number of links of each vector, and as many links as connect
what belongs together, not all pairs.

**Rows.** Equal vectors with equal labels are one from the start and count as often as they
occur. Vectors are told apart by a 64-bit hash: among n different ones, two share one with
a chance of about n**2 / 2**65. Vectors are compared only if their labels are equal and not
null and their lengths are equal. A vector that is null, empty or zero, or holds a null or
non-finite component, links with nothing. Rows with a null or repeated id take part like
any others. A group is named by its smallest id that is not null, and every row with that
id is kept; without any id, all of it is. Only the columns named in a call are read. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.components import connected_components
from lexitally.llm.sized import broadcast_if_small
from lexitally.session import checkpoint_dir, read_table

#: Vectors the centres are learned from, at most (about; they are drawn by a hash).
SAMPLE = 50_000
#: Vectors a cell should have, and the largest number of cells.
CELL, MAX_CELLS = 4_000, 1_000
#: Vectors of a block, if they have ``WIDTH`` components or fewer. Wider ones make smaller blocks.
BLOCK, WIDTH = 32_768, 64
#: Vectors of a matrix product, on either side.
TILE = 1_024
# Cosines this near a bound count as on the far side of it, so that rounding loses no link.
SLACK = 1e-9


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for k, vector in enumerate(vectors):
        rows[k, : len(vector)] = vector
    # Scaled first, as squares of very large or small components would leave the range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, apart: float, rounds: int = 10) -> np.ndarray:
    """Centres of at most ``cells`` cells, no two with a cosine above ``apart``."""
    centres = rows[np.random.default_rng(7).permutation(len(rows))[:cells]]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        for some in np.array_split(rows, len(rows) // 10_000 + 1):
            np.add.at(sums, (some @ centres.T).argmax(axis=1), some)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-6, sums / np.maximum(length, 1e-6), centres)
    kept: list[int] = []
    for k in range(len(centres)):
        if not kept or (centres[kept] @ centres[k]).max() < apart:
            kept.append(k)
    return centres[kept]


def home_cells(rows: np.ndarray, centres: np.ndarray, cosine: float) -> pd.DataFrame:
    """home (cell) and core of each row."""
    near = rows @ centres.T
    core = near.max(axis=1) >= np.cos(np.arccos(cosine) / 2) + SLACK
    return pd.DataFrame({"home": near.argmax(axis=1), "core": core})


def other_cells(rows: np.ndarray, home: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """guest (cells beyond a near border) and rim (cells whose core may hold something
    similar), both with a column for each cell."""
    half = np.arccos(cosine) / 2
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-300))
    guest, rim = np.empty((2, len(rows), len(centres)), dtype=bool)
    for start in range(0, len(rows), 5_000):
        some = slice(start, start + 5_000)
        near, at = rows[some] @ centres.T, home[some]
        each = np.arange(len(near))
        guest[some] = near[each, at][:, None] - near <= (np.sin(half) + SLACK) * between[at]
        guest[start + each, at] = False
        rim[some] = near >= np.cos(min(3 * half, np.pi)) - SLACK
    return guest, rim


def connected_rows(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (row, column) of a boolean matrix that connect what all its links connect."""
    rows_left, columns_left = near.any(axis=1), near.any(axis=0)
    while rows_left.any():
        front = [int(rows_left.argmax())]
        rows_left[front[0]] = False
        while front:
            row = front.pop()
            columns = np.flatnonzero(near[row] & columns_left)
            columns_left[columns] = False
            for column in columns.tolist():
                yield row, column
                more = np.flatnonzero(near[:, column] & rows_left)
                rows_left[more] = False
                for other in more.tolist():
                    yield other, column
                front += more.tolist()


class Block:
    """Vectors of one label with their cells, and the links found so far."""

    def __init__(self, rows: pd.DataFrame, centres: np.ndarray, cosine: float):
        self.vectors = unit_rows(rows["vector"], centres.shape[1])
        self.key, self.n, self.home, self.core = (rows[c].to_numpy() for c in ("key", "n", "home", "core"))
        self.guest, self.rim = other_cells(self.vectors, self.home, centres, cosine)
        self.links = np.zeros(len(rows), dtype=np.int64)

    def members(self, cell: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers of a cell's core, its other residents, its guests, and those near its core."""
        at_home, guest = self.home == cell, self.guest[:, cell]
        outer = at_home & ~self.core
        groups = (at_home & self.core, outer, guest, (outer | guest) & self.rim[:, cell])
        return tuple(np.flatnonzero(g) for g in groups)


def compare_rows(one: Block, two: Block, a: np.ndarray, b: np.ndarray, cell: int, cosine: float) -> Iterator[pd.DataFrame]:
    """Counts the links between rows ``a`` and ``b`` that meet in a cell, and gives (key, other)
    that connect them. Rows compared with themselves are the same array."""
    for i in range(0, len(a), TILE):
        for j in range(i if a is b else 0, len(b), TILE):
            rows, columns = a[i : i + TILE], b[j : j + TILE]
            near = one.vectors[rows] @ two.vectors[columns].T >= cosine
            if a is b and i == j:
                near = np.triu(near, 1)
            if not near.any():
                continue
            # Guests of each other's cells meet twice: the smaller cell counts.
            x, y = np.nonzero(near)
            homes = one.home[rows[x]], two.home[columns[y]]
            smaller = np.minimum(*homes)
            before = (smaller < cell) & np.where(homes[0] == cell, one.guest[rows[x], smaller], two.guest[columns[y], smaller])
            near[x[before], y[before]] = False
            one.links[rows] += near @ two.n[columns]
            two.links[columns] += one.n[rows] @ near
            pairs = np.array(list(connected_rows(near)), dtype=np.int64).reshape(-1, 2)
            yield pd.DataFrame({"key": one.key[rows[pairs[:, 0]]], "other": two.key[columns[pairs[:, 1]]]})


def compare_blocks(one: Block, two: Block, cosine: float) -> pd.DataFrame:
    """(key, links, other): linked rows of each vector, and links that connect the groups."""
    found = []
    for cell in np.union1d(one.home, two.home).tolist():
        core, outer, guests, rim = one.members(cell)
        meetings = [(outer, outer), (outer, guests), (core, rim)]
        if one is not two:
            core_2, outer_2, guests_2, rim_2 = two.members(cell)
            meetings = [(outer, outer_2), (outer, guests_2), (guests, outer_2), (core, rim_2), (rim, core_2)]
        for a, b in meetings:
            found += compare_rows(one, two, a, b, cell, cosine)
    connecting = [rows.assign(links=0).astype({"other": "Int64"}) for rows in found]
    counted = [
        pd.DataFrame({"key": rows.key, "links": rows.links, "other": pd.array([pd.NA] * len(rows.key), "Int64")})
        for rows in ([one] if one is two else [one, two])
    ]
    return pd.concat([*[rows[rows["links"] > 0] for rows in counted], *connecting])[["key", "links", "other"]]


def block_pairs(vectors: DataFrame, most: int) -> DataFrame:
    """``vectors`` (label, length, key, ...) once for each block of their label and length.

    ``own`` is a vector's block, of about ``most`` vectors, and ``i`` and ``j`` are the two that meet.
    """
    group = ["label", "length"]
    sizes = vectors.groupBy(group).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = sizes.select(*group, F.ceil(F.col("size") / most).alias("blocks"))
    return (
        vectors.join(broadcast_if_small(blocks), group)
        .withColumn("own", F.pmod(F.xxhash64("key"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .drop("blocks", "other")
    )


def similar_vectors(
    rows: DataFrame,
    cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cell_size: int = CELL,
    block: int = BLOCK,
) -> DataFrame:
    """(id_col, n_links, component_id, kept) of every row."""
    checkpoint_dir(rows.sparkSession)
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    keyed = rows.withColumn("key", F.when(usable, F.xxhash64("label", "vector")))

    # Learned from the table itself, so that the vectors are stored only once, with their cells.
    usable_rows = keyed.where("key is not null")
    total = usable_rows.select("key").distinct().count()
    if total:
        share = min(SAMPLE / total, 1.0)
        drawn = usable_rows.where(F.pmod("key", F.lit(1 << 30)) < int(share * (1 << 30)))
        drawn = drawn.groupBy("key").agg(F.first("vector").alias("vector")).orderBy("key").toPandas()["vector"]
        drawn = drawn if len(drawn) else usable_rows.select("vector").limit(1).toPandas()["vector"]
        width = usable_rows.agg(F.max(F.size("vector"))).first()[0]
        centres = spherical_kmeans(unit_rows(drawn, width), min(-(-total // cell_size), MAX_CELLS), cosine)
    else:
        centres = np.zeros((1, 1))

    @F.pandas_udf("home int, core boolean")
    def place(vectors: pd.Series) -> pd.DataFrame:
        parts = [vectors.iloc[k : k + 5_000] for k in range(0, len(vectors), 5_000)]
        return pd.concat([home_cells(unit_rows(p, centres.shape[1]), centres, cosine) for p in parts], ignore_index=True)

    placed = (
        usable_rows.groupBy("label", "vector")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
        .withColumn("p", place("vector"))
        .select(F.xxhash64("label", "vector").alias("key"), "label", "vector", "n", "first", "p.*")
        .checkpoint()
    )
    sized = placed.withColumn("length", F.size("vector")).drop("first")

    # Cores: everything is linked with everything, so counting is enough.
    cell = ["label", "length", "home"]
    core = sized.where("core").select(*cell, "key", "n")
    cores = core.groupBy(cell).agg(F.sum("n").alias("size"), F.min("key").alias("centre"))
    in_core = core.join(broadcast_if_small(cores), cell).where("size > n")
    core_links = in_core.select("key", (F.col("size") - F.col("n")).alias("links"), F.col("centre").alias("other"))

    # The rest: every two blocks of a label meet once, and each block meets itself.
    dealt = block_pairs(sized, max(1, block * WIDTH // max(centres.shape[1], WIDTH)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = rows["i"].iloc[0], rows["j"].iloc[0]
        one = Block(rows[rows["own"] == i], centres, cosine)
        return compare_blocks(one, one if i == j else Block(rows[rows["own"] == j], centres, cosine), cosine)

    compared = dealt.groupBy("label", "length", "i", "j").applyInPandas(compare, "key long, links long, other long")
    links = compared.unionByName(core_links).checkpoint()
    joined = connected_components(links.where("other is not null").select(F.col("key").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    joined = joined.withColumnRenamed("id", "key")
    known = placed.select("key", "n", "first").join(counted, "key", "left").join(joined, "key", "left")
    known = known.select(
        "key",
        "first",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
        F.coalesce("component", "key").alias("component"),
    )
    # A vector without links needs no row here: its id says it all.
    known = known.where("links > 0").checkpoint()
    smallest = known.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = known.join(smallest, "component").select("key", "links", "smallest")
    found = keyed.select("id", "key").join(broadcast_if_small(groups), "key", "left")
    component = F.when(F.col("links").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"))
