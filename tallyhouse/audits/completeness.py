"""Find order lines missing from the profit tables because they were never delivered or have a null id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS
from tallyhouse.functions.money import sum_money
from tallyhouse.operators.gaps import find_gaps
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.lines import parse_order_columns
from tallyhouse.plans.masters import drop_null_keys, get_null_key_rows

ORDER_PRODUCT_KEY = ["order_id", "product_id"]


def find_line_id_gaps(raw_orders: DataFrame) -> DataFrame:
    """Return ranges of missing line ids. Ids are sequential, so gaps indicate lines that have not arrived yet."""
    gap_size = F.try_add(F.try_subtract("last_missing", "first_missing"), F.lit(1))
    return find_gaps(raw_orders, "row_id").withColumn("missing_ids", gap_size)


def match_null_key_rows(raw_orders: DataFrame) -> DataFrame:
    """Match rows rejected for a null line id to accepted lines by order and product, to check for lost profit.

    ``outcome`` is 'known_line' if an accepted line has the same order and product, with the lowest matching
    id as ``likely_row_id``. Otherwise it is 'missing_line' if the order is known, or 'missing_order' if not.
    Rows that differ only in load timestamp are deduplicated. The match on product id is null-safe,
    but a null order id never matches.
    """
    distinct_rows = parse_order_columns(
        get_null_key_rows(raw_orders, ORDERS).select(*ORDERS.attributes).distinct()
    )
    rejected = distinct_rows.groupBy(*ORDER_PRODUCT_KEY).agg(
        F.count("*").alias("row_count"), sum_money("profit").alias("profit")
    )
    accepted = drop_null_keys(raw_orders, ORDERS).filter(F.isnotnull("order_id"))
    known_lines = accepted.groupBy(*ORDER_PRODUCT_KEY).agg(
        F.min("row_id").alias("likely_row_id")
    )
    known_orders = (
        accepted.select("order_id").distinct().withColumn("order_is_known", F.lit(True))
    )

    outcome = F.when(F.isnotnull("likely_row_id"), "known_line").when(
        F.col("order_is_known"), "missing_line"
    )
    matched = lookup(
        lookup(rejected, known_lines, ORDER_PRODUCT_KEY, null_safe=True),
        known_orders,
        "order_id",
    )
    return matched.select(
        *rejected.columns,
        outcome.otherwise("missing_order").alias("outcome"),
        "likely_row_id",
    )
