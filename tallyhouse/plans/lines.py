"""Deduplicate and parse order lines, and enrich them with customer and product attributes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.functions.cleaning import NOT_AVAILABLE
from tallyhouse.functions.days import normalize_run_time
from tallyhouse.functions.parsing import parse_amount, parse_date
from tallyhouse.operators.lanes import EnrichFn, JoinFn, BucketPartitioner
from tallyhouse.operators.latest import latest_per_key_low_shuffle
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.masters import (
    get_current_records,
    drop_null_keys,
    select_leading_columns,
)

CUSTOMER_ATTRIBUTES = ("customer_name", "country")
PRODUCT_ATTRIBUTES = ("category", "sub_category")
PARSERS = {"order_date": parse_date, "ship_date": parse_date, "profit": parse_amount}
RAW_VALUES_COLUMN = "delivered_text"


def parse_order_columns(raw_orders: DataFrame) -> DataFrame:
    """Parse the date and profit strings. Unparseable values become null and the row is kept."""
    return raw_orders.withColumns(
        {
            name: parse(name)
            for name, parse in PARSERS.items()
            if name in raw_orders.columns
        }
    )


def preserve_raw_values(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Copy columns into a struct before parsing or cleaning, so :func:`restore_raw_values` can restore them."""
    return raw.withColumn(RAW_VALUES_COLUMN, F.struct(*columns))


def restore_raw_values(df: DataFrame) -> DataFrame:
    names = df.schema[RAW_VALUES_COLUMN].dataType.names
    return df.withColumns(
        {name: F.col(RAW_VALUES_COLUMN)[name] for name in names}
    ).drop(RAW_VALUES_COLUMN)


def current_lines(
    raw_orders: DataFrame, last_column: str | None = None, *, in_place: bool = False
) -> DataFrame:
    """Return the parsed latest version of each order line. Columns after ``last_column``, if given, are pruned.

    With ``in_place``, duplicate ids are found eagerly so that only their rows need to be shuffled.
    """
    df = (
        select_leading_columns(raw_orders, ORDERS, last_column)
        if last_column
        else raw_orders
    )
    return parse_order_columns(
        latest_per_key_low_shuffle(drop_null_keys(df, ORDERS), ORDERS.key)
        if in_place
        else get_current_records(df, ORDERS)
    )


def enrich_lines_by_partition(
    raw_orders: DataFrame, part: Column, enrich_fn: EnrichFn
) -> DataFrame:
    """Apply ``enrich_fn`` to :func:`current_lines`, clustered by table partition ``part``; see :class:`BucketPartitioner`."""
    partitioner = BucketPartitioner(
        drop_null_keys(raw_orders, ORDERS), ORDERS.id_column, part
    )
    return partitioner.described(
        current_lines(raw_orders, in_place=partitioner.are_needed), enrich_fn
    )


def enriched_lines(
    raw_orders: DataFrame, customers: DataFrame, products: DataFrame, part: Column
) -> DataFrame:
    """Apply :func:`enrich` to :func:`current_lines`, clustered by table partition ``part``."""
    return enrich_lines_by_partition(
        raw_orders,
        part,
        lambda lines, join_fn: enrich(lines, customers, products, join_fn),
    )


def enrich(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    join_fn: JoinFn = lookup,
) -> DataFrame:
    """Add customer name, country, category and sub-category, leaving them null for unmatched ids.

    A line appears once per matching row of ``products``: once with a product catalog, and once per
    state with a product master.
    """
    with_customer = join_fn(
        lines, customers.select("customer_id", *CUSTOMER_ATTRIBUTES), "customer_id"
    )
    return join_fn(
        with_customer, products.select("product_id", *PRODUCT_ATTRIBUTES), "product_id"
    )


def with_category_labels(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up ``category`` and ``sub_category`` by product id, using 'NA' for unknown products."""
    joined = lookup(
        df.drop(*PRODUCT_ATTRIBUTES),
        catalog.select("product_id", *PRODUCT_ATTRIBUTES),
        "product_id",
    )
    return joined.fillna(NOT_AVAILABLE, PRODUCT_ATTRIBUTES)


def with_year(lines: DataFrame) -> DataFrame:
    """Add the calendar ``year`` of the order date, or null if the date is missing."""
    return lines.withColumn("year", F.year("order_date"))


def with_load_timestamp(df: DataFrame, run_time: datetime | None) -> DataFrame:
    """Set the load timestamp to the time of the run that writes the rows."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, F.lit(normalize_run_time(run_time)))
