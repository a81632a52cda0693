"""Streaming queries. Each runs until all available input is processed and returns its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tallyhouse.plans.lines import RAW_VALUES_COLUMN
from tallyhouse.queries.inputs import catalog, customers, open_history, open_landing
from tallyhouse.storage.warehouse import (
    ACCEPTED_ORDER_ROWS,
    HOURLY_QUALITY,
    LIVE_CUSTOMERS,
    LIVE_ORDER_LINES,
    PROFIT_BY_YEAR_CATEGORY,
    SAME_DAY_ORDERS,
    Warehouse,
)
from tallyhouse.streaming import bronze, gold, silver


def stream_ingest_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw orders from a stream of landing files, recording each row's source file and position."""
    return _run_streaming_load(spark, folder, ORDERS)


def stream_ingest_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw customers from a stream of landed workbooks, recording each row's source file and position."""
    return _run_streaming_load(spark, folder, CUSTOMERS)


def stream_ingest_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw products from a stream of landing files, recording each row's source file and position."""
    return _run_streaming_load(spark, folder, PRODUCTS)


def stream_accepted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streamed order rows after dropping null ids and exact duplicates."""
    warehouse = Warehouse.temporary(spark)
    bronze.accept_orders(
        open_history(spark, folder).raw_stream(ORDERS), warehouse
    ).awaitTermination()
    return warehouse.table(ACCEPTED_ORDER_ROWS).read()


def stream_quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed order rows, null ids and unparseable values per hourly window."""
    warehouse = Warehouse.temporary(spark)
    bronze.watch_order_quality(
        open_history(spark, folder).raw_stream(ORDERS), warehouse
    ).awaitTermination()
    return warehouse.table(HOURLY_QUALITY).read()


def stream_customers_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer master maintained from a stream of raw customer rows."""
    warehouse = Warehouse.temporary(spark)
    silver.maintain_customers(
        open_history(spark, folder).raw_stream(CUSTOMERS), warehouse
    ).awaitTermination()
    return warehouse.table(LIVE_CUSTOMERS).read().drop(RAW_VALUES_COLUMN)


def stream_enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enriched order lines maintained from a stream of raw order rows."""
    orders = open_history(spark, folder).raw_stream(ORDERS)
    warehouse = Warehouse.temporary(spark)
    silver.maintain_order_lines(
        orders, customers(spark, folder), catalog(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.table(LIVE_ORDER_LINES).read().drop(RAW_VALUES_COLUMN)


def stream_same_day_customer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stream-stream join of order lines with customers from the same batch day."""
    history = open_history(spark, folder)
    warehouse = Warehouse.temporary(spark)
    silver.join_same_day(
        history.raw_stream(ORDERS), history.raw_stream(CUSTOMERS), warehouse
    ).awaitTermination()
    return warehouse.table(SAME_DAY_ORDERS).read().drop(RAW_VALUES_COLUMN)


def stream_gold_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate profit per year and category from the order stream, retracting the old values of corrected lines."""
    orders = open_history(spark, folder).raw_stream(ORDERS)
    warehouse = Warehouse.temporary(spark)
    gold.maintain_category_profit(
        orders, catalog(spark, folder), warehouse
    ).awaitTermination()
    return (
        warehouse.table(PROFIT_BY_YEAR_CATEGORY)
        .read()
        .select("year", "category", "line_count", "profit")
    )


def _run_streaming_load(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    bronze.ingest_files(
        open_landing(spark, folder).file_stream(feed), feed, warehouse
    ).awaitTermination()
    return warehouse.table(feed.streamed_table).read()
