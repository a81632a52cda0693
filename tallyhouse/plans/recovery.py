"""Recover order dates and profits that strict parsing turns into null.

Affected lines are missing from their year's total (null date) or from all totals (null profit). Recovered values
are suggested corrections for the source system: each records its ``method``, and none is written to a table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.functions.parsing import parse_amount, parse_date
from tallyhouse.operators.latest import version_struct
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.masters import get_current_records, drop_null_keys

# Regex replacements that convert alternative source formats to the standard format.
DATE_FORMAT_REWRITES = {
    r"\A(\d{4})-(\d\d?)-(\d\d?)\z": "$3/$2/$1",
    r"\A(\d\d?)\.(\d\d?)\.(\d{4})\z": "$1/$2/$3",
    r"\A(\d\d?/\d\d?/\d{4}) \d\d?:\d\d(:\d\d)?\z": "$1",
    r"\A(\d\d?/\d\d?)/(\d\d)\z": "$1/20$2",
}
MONTH_FIRST_REWRITES = {r"\A(\d\d?)/(\d\d?)/(\d{4})\z": "$2/$1/$3"}
AMOUNT_FORMAT_REWRITES = {
    r"\A\$": "",
    r"\A\(([\d.,]+)\)\z": "-$1",
    r"\A(-?\d+),(\d\d?)\z": "$1.$2",
}


def recover_dates(raw_orders: DataFrame) -> DataFrame:
    """Return the current lines without a parseable order date, each with its most likely date.

    Try alternative formats first, then month-first order for dates only valid that way, such as 9/25/2023.
    Otherwise use the date of the other lines in the same order, provided all non-null dates agree.
    """
    # Ties are broken in column order, so columns after order_date cannot affect which date is selected.
    lines = get_current_records(
        raw_orders.select("row_id", "order_id", "order_date", LOAD_TIMESTAMP_COLUMN),
        ORDERS,
    )
    lines = lines.withColumnRenamed("order_date", "raw_date").withColumn(
        "day", parse_date("raw_date")
    )
    common_date = F.when(F.min("day") == F.max("day"), F.min("day"))
    orders = lines.groupBy("order_id").agg(
        common_date.alias("agreed"), F.bool_or(F.isnull("day")).alias("in_need")
    )
    null_date_lines = lookup(
        lines.filter(F.isnull("day")), orders.filter("in_need"), "order_id"
    )
    methods = {
        "other_notation": parse_date(_apply_rewrites("raw_date", DATE_FORMAT_REWRITES)),
        "month_first": parse_date(_apply_rewrites("raw_date", MONTH_FIRST_REWRITES)),
        "same_order": F.col("agreed"),
    }
    return null_date_lines.select(
        "row_id", "order_id", "raw_date", *_coalesce_with_method(methods, "order_date")
    )


def recover_profits(raw_orders: DataFrame) -> DataFrame:
    """Return the current lines without a parseable profit, each with its most likely profit.

    Try alternative formats first, then fall back to the latest version of the line with a parseable
    amount. If several such versions share a load timestamp, use the largest amount.
    """
    versions = drop_null_keys(raw_orders, ORDERS).withColumn(
        "amount", parse_amount("profit")
    )
    lines = versions.groupBy("row_id").agg(
        F.max(version_struct(raw_orders.columns, ORDERS.key))["profit"].alias(
            "raw_profit"
        ),
        F.max(F.when(F.isnotnull("amount"), F.struct(LOAD_TIMESTAMP_COLUMN, "amount")))[
            "amount"
        ].alias("last_readable"),
    )
    methods = {
        "other_notation": parse_amount(
            _apply_rewrites("raw_profit", AMOUNT_FORMAT_REWRITES)
        ),
        "other_version": F.col("last_readable"),
    }
    null_profit_lines = lines.filter(F.isnull(parse_amount("raw_profit")))
    return null_profit_lines.select(
        "row_id", "raw_profit", *_coalesce_with_method(methods, "profit")
    )


def _apply_rewrites(column: str, rewrites: Mapping[str, str]) -> Column:
    return reduce(
        lambda acc, rewrite: F.regexp_replace(acc, *rewrite),
        rewrites.items(),
        F.trim(column),
    )


def _coalesce_with_method(
    methods: Mapping[str, Column], output_column: str
) -> tuple[Column, Column]:
    """Return the first non-null value and the name of the method that produced it, or 'lost' if none did."""
    method = F.coalesce(
        *(F.when(value.isNotNull(), method) for method, value in methods.items()),
        F.lit("lost"),
    )
    return F.coalesce(*methods.values()).alias(output_column), method.alias("method")
