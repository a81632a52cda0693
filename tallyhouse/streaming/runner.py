"""Helpers for running a streaming query that keeps a stored table up to date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.arrivals import StreamSource
from tallyhouse.storage.table import Table

LAST_BATCH_KEY = "last_micro_batch"


def start(
    source: StreamSource | DataFrame,
    target: Table,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, with an id that is stable across replays.

    With an ``interval`` such as '1 minute' the query runs until it is stopped; otherwise it stops after
    processing the available data. The checkpoint is stored in the target's folder, so the two stay together.
    """
    source = StreamSource.of(source)

    def dispatch_batch(batch: DataFrame, batch_number: int) -> None:
        # Batch numbers restart at 0 with a new checkpoint, so the number alone could collide with an earlier batch.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(
            source.rows_of(batch, batch_number == 0), f"{query_id}/{batch_number}"
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = source.stream.writeStream.foreachBatch(dispatch_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{target.location}/checkpoint").start()


def is_batch_committed(table: Table, batch_id: str) -> bool:
    """Return whether this micro-batch is already committed to the table. Spark replays only the last batch."""
    return table.marks.get(LAST_BATCH_KEY) == batch_id


def append_idempotent(table: Table, df: DataFrame, batch_id: str) -> None:
    """Append a micro-batch's rows, unless Spark is replaying a batch that is already committed."""
    if not is_batch_committed(table, batch_id):
        table.append(df, {LAST_BATCH_KEY: batch_id})
