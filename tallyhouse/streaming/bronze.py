"""Streams that ingest landed files, and that validate and monitor the raw order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.audits.raw_rows import compute_hourly_quality
from tallyhouse.feeds import ORDERS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.ingest import raw_rows, refused_files, unpacked
from tallyhouse.plans.masters import drop_null_keys, get_null_key_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.arrivals import StreamSource
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.upsert import find_stored_matches
from tallyhouse.storage.warehouse import (
    ACCEPTED_ORDER_ROWS,
    HOURLY_QUALITY,
    KEYLESS_ORDER_ROWS,
    Warehouse,
)
from tallyhouse.streaming.runner import (
    LAST_BATCH_KEY,
    append_idempotent,
    is_batch_committed,
    start,
)


def ingest_files(
    files: StreamSource, feed: Feed, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each new file's records to the feed's streamed raw table, with their source file and position.

    A rejected file, even a zero-byte one, is recorded once in the quarantine table and does not stop the stream.
    """
    feed = warehouse.as_stored(feed)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        table = warehouse.table(feed.streamed_table)
        quarantine = warehouse.refused_files(feed)
        with unpacked(batch, feed, numbered=True) as load:
            rejected_df = refused_files(load)
            if quarantine.exists:
                # Hidden and empty files have no load timestamp and reappear in every micro-batch.
                quarantined_df = quarantine.read().filter(
                    F.isnull(LOAD_TIMESTAMP_COLUMN)
                )
                rejected_df = lookup(
                    rejected_df,
                    quarantined_df,
                    rejected_df.columns,
                    "left_anti",
                    null_safe=True,
                )
            append_idempotent(table, raw_rows(load), batch_id)
            append_idempotent(quarantine, rejected_df, batch_id)
        table.compact()
        quarantine.compact()

    return start(files, warehouse.table(feed.streamed_table), process_batch, interval)


def accept_orders(
    raw_orders: StreamSource, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate order rows and quarantine those with a null id.

    A duplicate has the same load timestamp as the original. However late it arrives, it only needs to be
    compared with accepted rows from its own batch day, and only for the line ids in the micro-batch.
    """

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        accepted = warehouse.table(ACCEPTED_ORDER_ROWS)
        quarantine = warehouse.table(KEYLESS_ORDER_ROWS)
        deduped_df = drop_null_keys(batch, ORDERS).distinct()

        def append_new_rows() -> None:
            if not accepted.exists:
                append_idempotent(accepted, deduped_df, batch_id)
                return
            with materialized(
                drop_null_keys(batch, ORDERS)
                .select("row_id", LOAD_TIMESTAMP_COLUMN)
                .distinct()
            ) as keys_df:
                existing_df = find_stored_matches(accepted, keys_df, keys_df.columns)
                append_idempotent(
                    accepted,
                    lookup(
                        deduped_df,
                        existing_df,
                        deduped_df.columns,
                        "left_anti",
                        null_safe=True,
                    ),
                    batch_id,
                )

        run_concurrently(
            warehouse.spark,
            append_new_rows,
            lambda: append_idempotent(
                quarantine, get_null_key_rows(batch, ORDERS), batch_id
            ),
        )
        accepted.compact()
        quarantine.compact()

    return start(
        raw_orders, warehouse.table(ACCEPTED_ORDER_ROWS), process_batch, interval
    )


def watch_order_quality(
    raw_orders: StreamSource, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of order rows and data quality issues. The state is one small row per hour."""

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        table, counts_df = warehouse.table(HOURLY_QUALITY), compute_hourly_quality(
            batch
        )
        if is_batch_committed(table, batch_id):
            return
        if table.exists:
            grouped_by_hour = counts_df.unionByName(table.read()).groupBy(
                "window_start"
            )
            counts_df = grouped_by_hour.agg(
                *(F.sum(name).alias(name) for name in counts_df.columns[1:])
            )
        table.replace(counts_df, {LAST_BATCH_KEY: batch_id})

    return start(raw_orders, warehouse.table(HOURLY_QUALITY), process_batch, interval)
