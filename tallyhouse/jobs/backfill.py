"""Resumable backfill that replays past batch days in chronological order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions.days import batch_day, end_of_day, loaded_between
from tallyhouse.functions.money import null_to_zero, sum_money
from tallyhouse.jobs import silver
from tallyhouse.plans.marts import BY_YEAR, profit_by
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import HistorySource
from tallyhouse.storage.warehouse import (
    BACKFILLED_DAYS,
    CUSTOMERS_MASTER,
    ORDER_LINES,
    PRODUCTS_MASTER,
    Warehouse,
)

LAST_BACKFILLED_DAY_KEY = "backfilled_through"
MASTER_JOBS = {
    CUSTOMERS_MASTER: silver.load_customers,
    PRODUCTS_MASTER: silver.load_products,
}
COUNTED_TABLES = {
    "customer_rows": CUSTOMERS_MASTER,
    "product_rows": PRODUCTS_MASTER,
    "line_count": ORDER_LINES,
}
PROGRESS_COLUMN_TYPES = {
    "batch_day": "date",
    **dict.fromkeys(COUNTED_TABLES, "bigint"),
    "profit": "double",
}


class OutOfOrderError(ValueError):
    """Raised when replaying a batch day into a table that already contains a later one."""


def backfill(
    history: HistorySource,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill the master, order line and yearly profit tables for a range of batch days (all by default).

    Returns the persisted log of completed days, with row counts after each day. Every table checkpoints
    its last applied day together with that day's rows, so a restart skips completed steps, even within
    a day. An incomplete day is rejected once a later one has been applied, since replaying it would
    overwrite newer rows with older ones.
    """
    completed_days = {
        row.batch_day for row in _read_completed_days(warehouse).collect()
    }
    for day in list_batch_days(history, first_day, last_day):
        if day not in completed_days:
            _replay_day(history, warehouse, day)
    return _read_completed_days(warehouse)


def list_batch_days(
    history: HistorySource,
    first_day: date | None = None,
    last_day: date | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> list[date]:
    """Return the days in the range on which any feed delivered data, oldest first. Reads only load timestamps."""
    timestamps_df = reduce(
        DataFrame.union,
        (history.raw(feed).select(LOAD_TIMESTAMP_COLUMN) for feed in feeds),
    )
    days_df = (
        timestamps_df.filter(loaded_between(first_day, last_day))
        .select(batch_day())
        .distinct()
    )
    return sorted(day for (day,) in days_df.collect())


def _read_completed_days(warehouse: Warehouse) -> DataFrame:
    progress_table = warehouse.table(BACKFILLED_DAYS)
    if progress_table.exists:
        return progress_table.read()
    null_columns = (
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in PROGRESS_COLUMN_TYPES.items()
    )
    return warehouse.spark.range(0).select(*null_columns)


def _needs_backfill(warehouse: Warehouse, table_name: str, day: date) -> bool:
    last_applied_day = warehouse.table(table_name).marks.get(
        LAST_BACKFILLED_DAY_KEY, ""
    )
    if last_applied_day > day.isoformat():
        raise OutOfOrderError(
            f"{table_name} already holds {last_applied_day}; replay {day} into a new warehouse"
        )
    return last_applied_day < day.isoformat()


def _replay_day(history: HistorySource, warehouse: Warehouse, day: date) -> None:
    checkpoint = {LAST_BACKFILLED_DAY_KEY: day.isoformat()}
    pending_jobs = [
        job
        for table, job in MASTER_JOBS.items()
        if _needs_backfill(warehouse, table, day)
    ]
    run_time = end_of_day(day)
    run_concurrently(
        warehouse.spark,
        *(
            partial(job, history, warehouse, day, run_time, marks=checkpoint)
            for job in pending_jobs
        ),
    )

    if _needs_backfill(warehouse, ORDER_LINES, day):
        silver.load_lines(history, warehouse, day, marks=checkpoint)
    if _needs_backfill(warehouse, BY_YEAR.table, day):
        warehouse.table(BY_YEAR.table).replace(
            profit_by(BY_YEAR, warehouse.table(ORDER_LINES).read()), checkpoint
        )
    warehouse.table(BACKFILLED_DAYS).append(
        _compute_table_stats(warehouse, day), checkpoint
    )


def _compute_table_stats(warehouse: Warehouse, day: date) -> DataFrame:
    yearly_profit_df = warehouse.table(BY_YEAR.table).read()
    tagged_dfs = (
        warehouse.table(table).read().select(F.lit(1).alias(name))
        for name, table in COUNTED_TABLES.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        tagged_dfs,
        yearly_profit_df,
    ).agg(
        F.lit(day).alias("batch_day"),
        *(F.count(name).alias(name) for name in COUNTED_TABLES),
        null_to_zero(sum_money(BY_YEAR.measure)).alias("profit"),
    )
