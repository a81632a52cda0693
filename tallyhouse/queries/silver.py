"""Queries for data cleaning, master tables and fact tables.

The daily jobs run for their default batch day, with that day's last second as the run time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.functions.cleaning import (
    clean_customer_name,
    clean_phone,
    clean_product_name,
)
from tallyhouse.functions.days import batch_day, end_of_day, loaded_before
from tallyhouse.jobs import silver, versions
from tallyhouse.jobs.backfill import list_batch_days
from tallyhouse.jobs.silver import DEFAULT_BATCH_DAY
from tallyhouse.plans.history import enrich_as_of_load_time
from tallyhouse.plans.lines import enriched_lines
from tallyhouse.plans.masters import customer_master, product_catalog, product_master
from tallyhouse.plans.repairs import repair_shifted_rows
from tallyhouse.queries.inputs import (
    FOLLOWING_DAY,
    catalog,
    customers,
    build_loaded_warehouse,
    open_history,
    lines,
    raw,
)
from tallyhouse.sources.dataset import HistorySnapshot
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import (
    CUSTOMER_HISTORY,
    CUSTOMERS_MASTER,
    ENRICHED_ORDERS,
    PRODUCT_HISTORY,
    PRODUCTS_MASTER,
    Layout,
    Warehouse,
)


def clean_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw customer name with its cleaned value."""
    name = F.col("customer_name")
    cleaned = clean_customer_name(name).alias("customer_name")
    return raw(spark, folder, CUSTOMERS).select(
        "customer_id", name.alias("raw_name"), cleaned
    )


def clean_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw phone number with its cleaned value."""
    phone = F.col("phone")
    cleaned = clean_phone(phone).alias("phone")
    return raw(spark, folder, CUSTOMERS).select(
        "customer_id", phone.alias("raw_phone"), cleaned
    )


def clean_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw product name before and after removing CSV quoting."""
    name = F.col("product_name")
    cleaned = clean_product_name(name).alias("product_name")
    return raw(spark, folder, PRODUCTS).select(
        "product_id", "state", name.alias("raw_name"), cleaned
    )


def current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order line, with typed dates and profit."""
    return lines(spark, folder)


def enrich_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return exactly one row per current order line, enriched with customer and product attributes."""
    masters = (customers(spark, folder), catalog(spark, folder))
    id_range = F.expr(Layout().by_line_id.expression)
    return enriched_lines(raw(spark, folder, ORDERS), *masters, id_range).drop(
        LOAD_TIMESTAMP_COLUMN
    )


def enrich_orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each current order line with the country and category as of its load time."""
    order_lines = materialize(
        lines(spark, folder).select(
            "row_id", "customer_id", "product_id", LOAD_TIMESTAMP_COLUMN
        )
    )
    return enrich_as_of_load_time(
        order_lines, raw(spark, folder, CUSTOMERS), raw(spark, folder, PRODUCTS)
    )


def silver_customers_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer master after seeding it from all earlier days and running the daily job."""
    history = open_history(spark, folder)
    warehouse = Warehouse.temporary(spark)
    silver.seed_customers(history, warehouse, before=DEFAULT_BATCH_DAY)
    silver.load_customers(history, warehouse, run_time=end_of_day(DEFAULT_BATCH_DAY))
    return warehouse.table(CUSTOMERS_MASTER).read()


def silver_products_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product master after seeding it from all earlier days and running the daily job."""
    history = open_history(spark, folder)
    warehouse = Warehouse.temporary(spark)
    silver.seed_products(history, warehouse, before=DEFAULT_BATCH_DAY)
    silver.load_products(history, warehouse, run_time=end_of_day(DEFAULT_BATCH_DAY))
    return warehouse.table(PRODUCTS_MASTER).read()


def silver_enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after the first run of the daily jobs."""
    return _run_daily_jobs(spark, folder, [DEFAULT_BATCH_DAY])


def silver_enriched_orders_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after merging in the following day's batch on order id."""
    return _run_daily_jobs(spark, folder, [DEFAULT_BATCH_DAY, FOLLOWING_DAY])


def silver_enriched_orders_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table built from the full raw history in a single batch."""
    return build_loaded_warehouse(spark, folder).table(ENRICHED_ORDERS).read()


def upsert_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert rows from the default batch day onward and return the order lines with the ``action`` taken on each."""
    history = open_history(spark, folder)
    warehouse = Warehouse.temporary(spark)
    snapshot = HistorySnapshot(history, DEFAULT_BATCH_DAY)
    snapshot_masters = customer_master(snapshot.raw(CUSTOMERS)), product_catalog(
        snapshot.raw(PRODUCTS)
    )
    silver.upsert_lines(snapshot.raw(ORDERS), *snapshot_masters, warehouse)
    batch = history.raw(ORDERS).filter(~loaded_before(DEFAULT_BATCH_DAY))
    report = silver.upsert_lines(
        batch, customers(spark, folder), catalog(spark, folder), warehouse
    )
    return report.upserted.actions().drop(LOAD_TIMESTAMP_COLUMN)


def upsert_products_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product master after upserting each batch day with a null-safe match on state."""
    history = open_history(spark, folder)
    warehouse = Warehouse.temporary(spark)
    for day in list_batch_days(history, feeds=[PRODUCTS]) or [DEFAULT_BATCH_DAY]:
        silver.load_products(history, warehouse, day, end_of_day(day), null_safe=True)
    return (
        warehouse.table(PRODUCTS_MASTER)
        .read()
        .withColumn("batch_day", batch_day())
        .drop(LOAD_TIMESTAMP_COLUMN)
    )


def repaired_products_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product master from repaired rows, avoiding the invalid state values caused by split names."""
    return product_master(repair_shifted_rows(raw(spark, folder, PRODUCTS)))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history table of effective-dated customer versions."""
    warehouse = Warehouse.temporary(spark)
    versions.store_customer_history(open_history(spark, folder), warehouse)
    return warehouse.table(CUSTOMER_HISTORY).read()


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history table of effective-dated product versions, including past prices and labels."""
    warehouse = Warehouse.temporary(spark)
    versions.store_product_history(open_history(spark, folder), warehouse)
    return warehouse.table(PRODUCT_HISTORY).read()


def reenrich_late_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attributes backfilled on stored order lines from late-arriving customers and products."""
    warehouse = Warehouse.temporary(spark)
    versions.store_lines_as_loaded(open_history(spark, folder), warehouse)
    return versions.fill_late_attributes(
        customers(spark, folder), catalog(spark, folder), warehouse
    )


def _run_daily_jobs(spark: SparkSession, folder: str, days: list[date]) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    for day in days:
        silver.load_day(open_history(spark, folder), warehouse, day, end_of_day(day))
    return warehouse.table(ENRICHED_ORDERS).read()
