"""Queries for the profit marts, reports and multi-layer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import ORDERS
from tallyhouse.functions.days import loaded_before
from tallyhouse.jobs.backfill import backfill
from tallyhouse.jobs.end_to_end import landing_to_gold
from tallyhouse.jobs.gold import (
    rebuild_marts,
    refresh_mart,
    refresh_marts,
    report,
    read_marts,
    verify_marts,
)
from tallyhouse.jobs.incremental import read_customer_totals, refresh_customer_totals
from tallyhouse.jobs.silver import DEFAULT_BATCH_DAY, full_load
from tallyhouse.plans.marts import (
    BY_CATEGORY,
    BY_CUSTOMER,
    BY_SUB_CATEGORY,
    BY_YEAR,
    Mart,
)
from tallyhouse.queries.inputs import (
    catalog,
    build_loaded_warehouse,
    open_history,
    open_landing,
    lines,
    raw,
)
from tallyhouse.sources.dataset import HistorySnapshot
from tallyhouse.storage.warehouse import Warehouse


def gold_profit_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit mart by order year, built from the fully loaded fact table."""
    return (
        _build_warehouse_with_mart(spark, folder, BY_YEAR).table(BY_YEAR.table).read()
    )


def gold_profit_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit mart by product category, built from the fully loaded fact table."""
    return (
        _build_warehouse_with_mart(spark, folder, BY_CATEGORY)
        .table(BY_CATEGORY.table)
        .read()
    )


def gold_profit_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit mart by product sub-category, built from the fully loaded fact table."""
    return (
        _build_warehouse_with_mart(spark, folder, BY_SUB_CATEGORY)
        .table(BY_SUB_CATEGORY.table)
        .read()
    )


def gold_profit_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit mart by customer, built from the fully loaded fact table."""
    return (
        _build_warehouse_with_mart(spark, folder, BY_CUSTOMER)
        .table(BY_CUSTOMER.table)
        .read()
    )


def report_profit_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted report of profit per year from the registered profit mart."""
    return report(_build_warehouse_with_mart(spark, folder, BY_YEAR), "year")


def report_profit_by_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted report of profit per year and category from the registered fact table."""
    return report(build_loaded_warehouse(spark, folder), "year_category")


def report_profit_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted report of profit per customer from the registered profit mart."""
    return report(_build_warehouse_with_mart(spark, folder, BY_CUSTOMER), "customer")


def report_profit_by_year_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted report of profit per year and customer from the registered fact table."""
    return report(build_loaded_warehouse(spark, folder), "year_customer")


def gold_customer_rerun_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer profit mart after runs on the history before the default batch day, then on all of it.

    Rows with ``run_number`` 1 are the stale and null-key rows that an upsert leaves behind.
    """
    history = open_history(spark, folder)
    warehouse = Warehouse.temporary(spark)
    for run_number, source in enumerate(
        [HistorySnapshot(history, DEFAULT_BATCH_DAY), history], start=1
    ):
        full_load(source, warehouse)
        refresh_mart(warehouse, BY_CUSTOMER, run_number=run_number)
    return warehouse.table(BY_CUSTOMER.table).read()


def gold_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all four profit marts together, counting each line once, and return their rows."""
    warehouse = Warehouse.temporary(spark)
    rebuild_marts(lines(spark, folder), catalog(spark, folder), warehouse)
    return read_marts(warehouse).select("mart", "group_key", "line_count", "profit")


def profit_table_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups whose stored profit after a full load differs from the sum of their deduplicated lines."""
    warehouse = build_loaded_warehouse(spark, folder)
    refresh_marts(warehouse)
    return verify_marts(
        lines(spark, folder, in_place=True), catalog(spark, folder), warehouse
    )


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return profit per year and customer after incrementally applying rows from the default batch day onward."""
    orders = raw(spark, folder, ORDERS)
    warehouse = Warehouse.temporary(spark)
    refresh_customer_totals(orders.filter(loaded_before(DEFAULT_BATCH_DAY)), warehouse)
    refresh_customer_totals(orders.filter(~loaded_before(DEFAULT_BATCH_DAY)), warehouse)
    return read_customer_totals(warehouse)


def landing_to_gold_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end from the landing files and return the rows of all four profit marts."""
    warehouse = Warehouse.temporary(spark)
    landing_to_gold(open_landing(spark, folder), warehouse)
    return read_marts(warehouse).select("mart", "group_key", "customer_name", "profit")


def backfill_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run a restartable backfill of the full history and return table sizes and profit after each day."""
    return backfill(open_history(spark, folder), Warehouse.temporary(spark))


def _build_warehouse_with_mart(
    spark: SparkSession, folder: str, mart: Mart
) -> Warehouse:
    warehouse = build_loaded_warehouse(spark, folder)
    refresh_mart(warehouse, mart)
    return warehouse
