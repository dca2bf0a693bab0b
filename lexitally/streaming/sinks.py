"""Exactly-once table sinks for Structured Streaming ``foreachBatch``.

A micro-batch's result is merged into a :class:`SnapshotTable` under the
name of query and micro-batch. Spark replays a batch with the same id after a failure, and
the table skips batch ids it has already committed, so every batch lands
exactly once even when the query dies between writing and checkpointing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexitally.sources.snapshots import BatchLogTable, SnapshotTable

# How long a running stream keeps the replaced snapshots of its tables. No read of a
# table may take longer.
RETAIN_HOURS = 24.0


def run_batches(
    stream: DataFrame, mode: str, handler: Callable[[DataFrame, str], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Start a query that hands every micro-batch and its name to ``handler``.

    The name holds the query's own id, so that two queries writing into one table
    don't take each other's batches for repeats. The batch is always computed to the
    end, even when the handler has nothing left to do with it: only then does Spark
    store the state that a restart needs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch.persist()
        batch.count()
        try:
            handler(batch, f"{query}-{batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def derive_into(table: SnapshotTable, derived: DataFrame, batch: str) -> bool:
    """Commit a table recomputed from another sink table after a batch."""
    if table.is_applied(batch):
        return False
    return table.commit(derived, batch)


def append_into(log: BatchLogTable, rows: DataFrame, batch: str) -> bool:
    """Append the batch's rows as their own committed part of ``log``."""
    return log.append(rows, batch)
