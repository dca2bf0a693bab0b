"""A keyed table kept as a series of immutable parquet folders.

Plain parquet folders have no transactions, yet a merge must take effect as one atomic
step and a retried batch must not be applied twice. Each commit therefore writes a folder
of its own under the table root, named after its version and the batch that produced it:

    <root>/v00000007-b<batch>-<attempt>/part-*.parquet, _SUCCESS     the whole table
    <root>/c00000008-b<batch>-<attempt>/part-*.parquet, _SUCCESS     changes to it

Changes hold how much the values of a key go up or down. A reader adds them to the newest
whole table before them, so a batch writes no more than what it changes. Now and then a
commit writes the table whole again, which keeps reads short. How the values of a column
are put together (sum, min or max) is stored with the column.

Spark's file committer writes ``_SUCCESS`` only after every task's output is in place, so
a commit is visible exactly when its ``_SUCCESS`` exists: readers never see half of one,
and a crashed attempt is simply ignored. The batch name in the folder is the ledger of
applied batches, so committing a batch that is already present is a no-op (a stream only
ever replays its latest batch, so pruning older folders keeps the ledger it needs). One
writer per table is assumed.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources import fs

_NAME = re.compile(r"^([vc])(\d{8})-b(.+)-([0-9a-f]{8})$")
#: Sets of changes after which the table is written whole again.
FOLD_EVERY = 32


def folded(rows: DataFrame, how: Mapping[str, str]) -> DataFrame:
    """One row per key, with its values put together."""
    keys = [c for c in rows.columns if c not in how]
    return rows.groupBy(*keys).agg(*[getattr(F, h)(c).alias(c, metadata={"fold": h}) for c, h in how.items()])


def _whole(rows: DataFrame, how: Mapping[str, str]) -> DataFrame:
    """The table that changes add up to. Keys whose sums are all back at 0 are gone."""
    left = F.greatest(F.lit(0), *[F.abs(c) for c, h in how.items() if h == "sum"])
    return folded(rows, how).where(left > 0)


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, retain_hours: float | None = None):
        """``retain_hours``: when set, a folder that this object committed is removed that
        long after a newer whole table replaced it, so a long-running stream does not pile
        up copies. It must exceed the longest read. Folders written by anyone else, or in
        an earlier run, are never removed."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.retain_hours = retain_hours
        self._own: dict[str, float | None] = {}  # folder, time when it was replaced

    def _names(self) -> list[tuple[int, str, str, str]]:
        """(version, kind, batch, folder) of every folder, committed or not, newest
        first. One directory listing."""
        found = (_NAME.match(name) for name in fs.list_dir_names(self.spark, self.root))
        return sorted(((int(m[2]), m[1], m[3], m[0]) for m in found if m), reverse=True)

    def _is_committed(self, name: str) -> bool:
        return fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS")

    def is_applied(self, batch: str) -> bool:
        return any(b == str(batch) and self._is_committed(n) for _, _, b, n in self._names())

    def applied_batches(self) -> set[str]:
        return {b for _, _, b, n in self._names() if self._is_committed(n)}

    def current_paths(self) -> list[str]:
        """The newest whole table and the changes since, newest first."""
        paths = []
        for _, kind, _, name in self._names():
            if self._is_committed(name):
                paths.append(f"{self.root}/{name}")
                if kind == "v":
                    break
        return paths

    def read(self) -> DataFrame | None:
        """The table with all committed changes, or None if nothing was committed."""
        paths = self.current_paths()
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        how = {f.name: f.metadata["fold"] for f in rows.schema if "fold" in f.metadata}
        return _whole(rows, how) if how else rows

    def commit(self, df: DataFrame, batch: str) -> bool:
        """Write ``df`` as the whole table unless ``batch`` was applied.

        Returns True when it was committed.
        """
        if not self._write(df, batch, "v"):
            return False
        now = time.time()
        *earlier, _ = self._own
        self._own.update({path: self._own[path] or now for path in earlier})
        if self.retain_hours is not None:
            for path in [p for p, at in self._own.items() if at and at < now - 3600 * self.retain_hours]:
                fs.delete_own(self.spark, path)
                del self._own[path]
        return True

    def add(self, changes: DataFrame, batch: str, how: Mapping[str, str]) -> bool:
        """Apply ``changes`` unless ``batch`` was applied. ``how`` names the columns with
        values and whether they add up (sum) or the smallest or largest stays (min, max)."""
        changes = folded(changes, how)
        paths = self.current_paths()
        if len(paths) <= FOLD_EVERY:
            return self._write(changes, batch, "c")
        return self.commit(_whole(self.spark.read.parquet(*paths).unionByName(changes), how), batch)

    def _write(self, df: DataFrame, batch: str, kind: str) -> bool:
        batch = str(batch)
        if not re.fullmatch(r"[A-Za-z0-9_.=-]+", batch):
            raise ValueError(f"batch name {batch!r} must be letters, digits or _.=-")
        if self.is_applied(batch):
            return False
        # Versions only need to be unique and increasing; a crashed attempt's
        # number is simply skipped.
        names = self._names()
        version = names[0][0] + 1 if names else 1
        target = f"{self.root}/{kind}{version:08d}-b{batch}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        self._own[target] = None
        return True


class BatchLogTable:
    """An append-only table made of one committed folder per batch.

    ``<root>/b<batch>-<attempt>/`` holds the rows a batch added; the table is
    the union of all folders with ``_SUCCESS``. Appending a batch that is
    already present is a no-op, so replayed batches are not added twice.
    """

    _PART = re.compile(r"^b(.+)-([0-9a-f]{8})$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[tuple[str, str]]:
        out = []
        for name in fs.list_dir_names(self.spark, self.root):
            m = self._PART.match(name)
            if m and fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append((m.group(1), name))
        return sorted(out)

    def is_applied(self, batch: str) -> bool:
        for name in fs.list_dir_names(self.spark, self.root):
            m = self._PART.match(name)
            if m and m.group(1) == str(batch) and fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                return True
        return False

    def append(self, df: DataFrame, batch: str) -> bool:
        batch = str(batch)
        if not re.fullmatch(r"[A-Za-z0-9_.=-]+", batch):
            raise ValueError(f"batch name {batch!r} must be letters, digits or _.=-")
        if self.is_applied(batch):
            return False
        df.write.mode("errorifexists").parquet(f"{self.root}/b{batch}-{uuid.uuid4().hex[:8]}")
        return True

    def read(self, schema: str | None = None) -> DataFrame | None:
        paths = [f"{self.root}/{name}" for _, name in self._committed()]
        if not paths:
            return self.spark.createDataFrame([], schema) if schema else None
        return self.spark.read.parquet(*paths)
