"""Audit the daily order job's joins and merge for dropped, duplicated or overwritten rows.

Lines are pre-aggregated by join key before joining to master data, so a skewed catch-all id is one row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS, PRODUCTS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.functions.cleaning import ascii_lower
from tallyhouse.functions.days import batch_day
from tallyhouse.functions.money import from_cents, null_to_zero, sum_cents
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.lines import parse_order_columns
from tallyhouse.plans.masters import get_daily_records, drop_null_keys

KEY_COLUMNS = ["column_name", "key_value"]


def find_orphan_keys(
    lines: DataFrame, raw_customers: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Return foreign keys never seen in the master feeds, suggesting a known id that differs only in case or padding."""
    delivered_keys = (
        _get_delivered_keys(raw_customers, raw_products).select(*KEY_COLUMNS).distinct()
    )
    normalized_id = ascii_lower(F.trim("key_value")).alias("loose_id")
    suggestions = delivered_keys.groupBy("column_name", normalized_id).agg(
        F.min("key_value").alias("suggested_id")
    )
    orphans = _aggregate_by_key(lines).join(delivered_keys, KEY_COLUMNS, "left_anti")
    orphan_totals = orphans.select(
        *KEY_COLUMNS, "line_count", from_cents("cents").alias("profit"), normalized_id
    )
    return lookup(orphan_totals, suggestions, ["column_name", "loose_id"]).drop(
        "loose_id"
    )


def audit_same_day_join(
    raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Classify each day's lines by when their customer and product records arrived; only 'same_day' lines join."""
    # The collected set is bounded: at most one entry per calendar day for each id.
    deliveries = _get_delivered_keys(raw_customers, raw_products).distinct()
    delivery_days = deliveries.groupBy(*KEY_COLUMNS).agg(
        F.collect_set("day").alias("days")
    )
    outcome = (
        F.when(F.isnull("key_value"), "null_id")
        .when(F.isnull("days"), "never")
        .when(F.expr("array_contains(days, batch_day)"), "same_day")
        .when(F.expr("array_min(days) < batch_day"), "earlier")
        .otherwise("later")
    )
    key_totals = _aggregate_by_key(
        parse_order_columns(get_daily_records(raw_orders, ORDERS)), "batch_day"
    )
    return (
        key_totals.join(delivery_days, KEY_COLUMNS, "left")
        .groupBy("batch_day", "column_name", outcome.alias("outcome"))
        .agg(
            F.sum("line_count").alias("line_count"),
            from_cents(F.sum("cents")).alias("profit"),
        )
    )


def find_stale_ids(
    lines: DataFrame, raw_customers: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Return ids absent from their feed's latest batch day, with totals for lines loaded since they were last seen.

    Master tables never delete, so these records remain unchanged but no longer match in the daily join.
    """
    last_seen = (
        _get_delivered_keys(raw_customers, raw_products)
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("day").alias("last_delivered"))
    )
    latest_customer_day, latest_product_day = (
        raw.agg(batch_day(F.max(LOAD_TIMESTAMP_COLUMN))).scalar()
        for raw in (raw_customers, raw_products)
    )
    latest_feed_day = F.when(
        F.col("column_name") == "customer_id", latest_customer_day
    ).otherwise(latest_product_day)
    stale_ids = last_seen.withColumn(
        "days_absent", F.datediff(latest_feed_day, "last_delivered")
    ).filter("days_absent > 0")

    key_totals = _aggregate_by_key(
        lines.withColumn("batch_day", batch_day()), "batch_day"
    )
    is_after_last_seen = F.col("batch_day") > F.col("last_delivered")
    grouped = stale_ids.join(key_totals, KEY_COLUMNS, "left").groupBy(
        *stale_ids.columns
    )
    return grouped.agg(
        null_to_zero(F.sum(F.when(is_after_last_seen, F.col("line_count")))).alias(
            "lines_since"
        ),
        from_cents(F.sum(F.when(is_after_last_seen, F.col("cents")))).alias(
            "profit_since"
        ),
    )


def count_states_per_product(raw_products: DataFrame) -> DataFrame:
    """Count distinct states per product, which is the fan-out factor of a join on product id."""
    states = drop_null_keys(raw_products, PRODUCTS).select(*PRODUCTS.key).distinct()
    return states.groupBy("product_id").agg(F.count("*").alias("state_count"))


def measure_join_fanout(lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Measure the rows and profit that the fact table overcounts for each product listed in multiple states."""
    product_totals = lines.groupBy("product_id").agg(
        F.count("*").alias("line_count"), sum_cents("profit").alias("cents")
    )
    duplicates_per_line = F.col("state_count") - 1
    return product_totals.join(
        count_states_per_product(raw_products).filter(duplicates_per_line > 0),
        "product_id",
    ).select(
        "product_id",
        "state_count",
        "line_count",
        from_cents("cents").alias("profit"),
        (F.col("line_count") * duplicates_per_line).alias("extra_rows"),
        from_cents(F.col("cents") * duplicates_per_line).alias("extra_profit"),
    )


def find_merge_conflicts(raw_orders: DataFrame) -> DataFrame:
    """Find previously seen orders in each day's batch and classify whether merging on order id is safe.

    In both windows, a partition has at most one row per batch day, regardless of how many lines an order has.
    """
    # order_id is the first tie-breaker, so pruning the other columns cannot change which order id is selected.
    daily_lines = get_daily_records(
        raw_orders.select("row_id", "order_id", LOAD_TIMESTAMP_COLUMN), ORDERS
    ).filter(F.isnotnull("order_id"))
    first_seen_day = F.min("batch_day").over(Window.partitionBy("order_id", "row_id"))
    daily_counts = (
        daily_lines.withColumn("is_new", F.col("batch_day") == first_seen_day)
        .groupBy("batch_day", "order_id")
        .agg(F.count("*").alias("batch_lines"), F.count_if("is_new").alias("new_lines"))
    )
    running_count = F.sum("new_lines").over(
        Window.partitionBy("order_id").orderBy("batch_day")
    )
    merge_stats = daily_counts.withColumns(
        {
            "earlier_lines": running_count - F.col("new_lines"),
            "lines_at_risk": running_count - F.col("batch_lines"),
        }
    )
    outcome = F.when(F.col("batch_lines") > 1, "ambiguous").when(
        F.col("lines_at_risk") > 0, "overwrites"
    )
    return (
        merge_stats.filter("earlier_lines > 0")
        .withColumn("outcome", outcome.otherwise("safe"))
        .drop("new_lines")
    )


def _aggregate_by_key(lines: DataFrame, *group_cols: str) -> DataFrame:
    unpivoted = lines.unpivot(
        [*group_cols, "profit"], ["customer_id", "product_id"], *KEY_COLUMNS
    )
    return unpivoted.groupBy(*group_cols, *KEY_COLUMNS).agg(
        F.count("*").alias("line_count"), sum_cents("profit").alias("cents")
    )


def _get_delivered_keys(raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    customer_keys = raw_customers.select(
        F.lit("customer_id"), "customer_id", batch_day()
    )
    product_keys = raw_products.select(F.lit("product_id"), "product_id", batch_day())
    return (
        customer_keys.union(product_keys)
        .toDF(*KEY_COLUMNS, "day")
        .filter(F.isnotnull("key_value"))
    )
