"""Detect changed and missing records between batch days.

Windows run over a record's daily versions, so each partition has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions.days import batch_day
from tallyhouse.plans.lines import parse_order_columns
from tallyhouse.plans.masters import clean_customers, clean_products, get_daily_records


def count_master_changes(
    raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Count new, changed, unchanged and previously seen but absent records per master table and batch day.

    Values are compared after cleaning, so names that differ only in stripped characters are unchanged. Both
    master tables get a row for every day on which any feed has data, which exposes missed deliveries.
    """
    customer_changes = _count_daily_changes(
        clean_customers(get_daily_records(raw_customers, CUSTOMERS)), CUSTOMERS
    )
    product_changes = _count_daily_changes(
        clean_products(get_daily_records(raw_products, PRODUCTS)), PRODUCTS
    )
    load_timestamps = (
        raw_orders.select(LOAD_TIMESTAMP_COLUMN)
        .union(raw_customers.select(LOAD_TIMESTAMP_COLUMN))
        .union(raw_products.select(LOAD_TIMESTAMP_COLUMN))
    )
    batch_days = load_timestamps.select(batch_day().alias("batch_day")).distinct()
    expected_batches = batch_days.select(
        F.explode(F.lit([CUSTOMERS.name, PRODUCTS.name])).alias("source"), "batch_day"
    )
    counts = expected_batches.join(
        customer_changes.unionByName(product_changes), ["source", "batch_day"], "left"
    ).fillna(0)
    known_count = F.sum("new_records").over(
        Window.partitionBy("source").orderBy("batch_day")
    )
    delivered_count = F.expr("new_records + changed_records + unchanged_records")
    return counts.withColumn("absent_records", known_count - delivered_count)


def count_line_corrections(raw_orders: DataFrame) -> DataFrame:
    """Count resent lines, and those whose value changed, per batch day and order column.

    Values are compared after parsing, so adding a leading zero to a date does not count as a correction.
    """
    columns = ORDERS.attributes
    resent_lines = _with_previous_version(
        parse_order_columns(get_daily_records(raw_orders, ORDERS)), ORDERS
    ).filter(F.isnotnull("previous"))
    correction_counts = (
        F.count_if(~F.equal_null(name, f"previous.{name}")).alias(name)
        for name in columns
    )
    counts = resent_lines.groupBy("batch_day").agg(
        F.count("*").alias("resent_lines"), *correction_counts
    )
    unpivoted = counts.unpivot(
        ["batch_day", "resent_lines"], columns, "column_name", "corrected_lines"
    )
    return unpivoted.select(
        "batch_day", "column_name", "resent_lines", "corrected_lines"
    )


def _count_daily_changes(versions: DataFrame, feed: Feed) -> DataFrame:
    is_unchanged = F.struct(*feed.attributes) == F.col("previous")
    grouped = _with_previous_version(versions, feed).groupBy(
        F.lit(feed.name).alias("source"), "batch_day"
    )
    return grouped.agg(
        F.count_if(F.isnull("previous")).alias("new_records"),
        F.count_if(~is_unchanged).alias("changed_records"),
        F.count_if(is_unchanged).alias("unchanged_records"),
    )


def _with_previous_version(versions: DataFrame, feed: Feed) -> DataFrame:
    window = Window.partitionBy(*feed.key).orderBy("batch_day")
    return versions.withColumn(
        "previous", F.lag(F.struct(*feed.attributes)).over(window)
    )
