"""Queries that ingest landing files into the bronze layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.audits.raw_rows import count_lines_per_day
from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tallyhouse.jobs.bronze import infer_columns, ingest
from tallyhouse.queries.inputs import open_landing, raw
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import Quoting
from tallyhouse.storage.warehouse import Warehouse


def bronze_customers_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw customer table after an initial load of all landed workbooks."""
    return _run_initial_load(spark, folder, CUSTOMERS)


def bronze_orders_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw order table after an initial load of all landed JSON files."""
    return _run_initial_load(spark, folder, ORDERS)


def bronze_products_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw product table after an initial load of all landed CSV files."""
    return _run_initial_load(spark, folder, PRODUCTS)


def ingest_products_legacy_quoting(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial product load with backslash escaping, reproducing the shifted fields in the raw history."""
    return _run_initial_load(spark, folder, PRODUCTS, Quoting.BACKSLASH)


def ingest_orders_inferred_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw order table after an initial load that adds extra fields as columns instead of rejecting them."""
    return _run_initial_load(
        spark, folder, infer_columns(open_landing(spark, folder), ORDERS)
    )


def bronze_reload_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw order rows per batch day after loading the same files twice, in append mode and in replace mode."""
    loads = (
        partial(_load_twice, spark, folder, mode) for mode in ("append", "replace")
    )
    append_counts, replace_counts = run_concurrently(spark, *loads)
    return append_counts.unionByName(replace_counts)


def _run_initial_load(
    spark: SparkSession, folder: str, feed: Feed, quoting: Quoting = Quoting.DOUBLED
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    ingest(open_landing(spark, folder), warehouse, feed, quoting=quoting)
    return warehouse.raw(feed)


def _load_twice(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark, prefix=f"{mode}_")
    warehouse.bronze(ORDERS).append(raw(spark, folder, ORDERS))
    for _ in range(2):
        ingest(
            open_landing(spark, folder),
            warehouse,
            ORDERS,
            replace_days=mode == "replace",
        )
    return count_lines_per_day(warehouse.raw(ORDERS)).select(
        F.lit(mode).alias("load_mode"), "*"
    )
