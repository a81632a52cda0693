"""Maintenance jobs for an existing warehouse, each run on a temporary one loaded with the folder's raw history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import CUSTOMERS, FEEDS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.jobs.archive import archive_before, count_raw_and_archived_rows
from tallyhouse.jobs.current import ensure_tables
from tallyhouse.jobs.erasure import erase_inactive, with_erased_flag
from tallyhouse.jobs.gold import read_marts
from tallyhouse.jobs.next_day import run_next_day
from tallyhouse.jobs.silver import DEFAULT_BATCH_DAY
from tallyhouse.jobs.withdrawal import with_rollback_actions, roll_back_day
from tallyhouse.queries.inputs import open_landing, raw
from tallyhouse.session import run_concurrently
from tallyhouse.storage.warehouse import ORDER_LINES, Warehouse

# Customer data is retained for one year after the customer's last order.
ERASURE_CUTOFF = date(2023, 3, 18)


def daily_run_on_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files on top of the history and return the four profit marts, counting each line once."""
    warehouse = _build_populated_warehouse(spark, folder)
    run_next_day(open_landing(spark, folder), warehouse)
    return read_marts(warehouse).select(
        "mart", "group_key", "customer_name", "line_count", "loaded_lines", "profit"
    )


def withdraw_batch_day(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the default batch day and return each order line with the ``action`` taken on it."""
    warehouse = _build_populated_warehouse(spark, folder)
    actions = roll_back_day(warehouse, DEFAULT_BATCH_DAY)
    return with_rollback_actions(
        warehouse.table(ORDER_LINES).read().drop(LOAD_TIMESTAMP_COLUMN), actions
    )


def erase_inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw customers after erasing those with no orders in the year before the default batch day."""
    warehouse = _build_populated_warehouse(spark, folder)
    erasure = erase_inactive(warehouse, ERASURE_CUTOFF)
    return with_erased_flag(warehouse.raw(CUSTOMERS), erasure.active)


def archive_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows loaded before the default batch day and count retained and archived rows per feed and day."""
    warehouse = _build_raw_warehouse(spark, folder)
    archive_before(warehouse, DEFAULT_BATCH_DAY)
    return count_raw_and_archived_rows(warehouse)


def _build_raw_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        *(
            partial(warehouse.bronze(feed).append, raw(spark, folder, feed))
            for feed in FEEDS
        ),
    )
    return warehouse


def _build_populated_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = _build_raw_warehouse(spark, folder)
    ensure_tables(warehouse)
    return warehouse
