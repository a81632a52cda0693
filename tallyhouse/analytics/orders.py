"""Order-level summaries and shipping delay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import null_to_zero, sum_money
from tallyhouse.operators.ranking import reaches_percentile


def summarize_orders(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order. An order is ``consistent`` if its lines share one customer and order date."""
    is_consistent = F.expr(
        "min(customer_id) <=> max(customer_id) AND min(order_date) <=> max(order_date)"
    )
    return (
        lines.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
            F.count("*").alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
            sum_money("profit").alias("profit"),
            is_consistent.alias("consistent"),
        )
    )


def summarize_shipping_delays(lines: DataFrame) -> DataFrame:
    """Summarize days from order to shipment by order year and ship mode; negative delays are only counted.

    Delays are whole days, so exact percentiles can be computed from a small histogram.
    """
    delays = lines.select(
        F.year("order_date").alias("year"),
        "ship_mode",
        F.datediff("ship_date", "order_date").alias("days"),
    )
    histogram = (
        delays.groupBy("year", "ship_mode", "days")
        .agg(F.count("days").alias("lines"))
        .filter("lines > 0")
    )
    window = Window.partitionBy("year", "ship_mode")
    valid_lines = F.when(F.col("days") >= 0, F.col("lines"))
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum(valid_lines).over(window.orderBy("days")),
            "all_lines": F.sum(valid_lines).over(window),
        }
    )
    percentiles = (
        F.min(
            F.when(
                reaches_percentile(F.col("so_far"), F.col("all_lines"), percent),
                F.col("days"),
            )
        ).alias(name)
        for name, percent in {
            "median_days": 50,
            "p95_days": 95,
            "max_days": 100,
        }.items()
    )
    return cumulative_counts.groupBy("year", "ship_mode").agg(
        null_to_zero(F.sum(valid_lines)).alias("line_count"),
        F.expr("sum(if(days < 0, lines, 0)) AS negative_lines"),
        (F.sum(valid_lines * F.col("days")) / F.sum(valid_lines)).alias("mean_days"),
        *percentiles,
    )
