"""Build the customer and product master tables from the latest cleaned record per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, PRODUCTS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions import quoted
from tallyhouse.functions.cleaning import (
    clean_customer_name,
    clean_phone,
    clean_product_name,
    fill_null_label,
)
from tallyhouse.functions.days import batch_day
from tallyhouse.operators.latest import latest_per_key


def drop_null_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows with a null id. An empty string is a valid id."""
    return raw.filter(F.isnotnull(feed.id_column))


def get_null_key_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return rows with a null id, which are rejected because they cannot be identified."""
    return raw.filter(F.isnull(feed.id_column))


def select_leading_columns(raw: DataFrame, feed: Feed, last_column: str) -> DataFrame:
    """Select the columns through ``last_column``, plus the load timestamp.

    Deduplication breaks ties in column order, so dropping later columns does not affect the selected values.
    """
    return raw.select(
        *feed.columns[: feed.columns.index(last_column) + 1], LOAD_TIMESTAMP_COLUMN
    )


def get_current_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest raw row per key. This also removes exact duplicates, so no separate step is needed."""
    return latest_per_key(drop_null_keys(raw, feed), feed.key)


def get_daily_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Add ``batch_day`` and return the latest raw row per key and batch day."""
    return latest_per_key(
        drop_null_keys(raw, feed).withColumn("batch_day", batch_day()),
        [*feed.key, "batch_day"],
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {
            "customer_name": clean_customer_name("customer_name"),
            "phone": clean_phone("phone"),
        }
    )


def clean_products(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            "category": fill_null_label("category"),
            "sub_category": fill_null_label("sub_category"),
            "product_name": clean_product_name("product_name"),
        }
    )


def customer_master(raw_customers: DataFrame) -> DataFrame:
    """Return one cleaned row per customer. Deduplication comes first so that cleaning runs once per customer."""
    return clean_customers(get_current_records(raw_customers, CUSTOMERS))


def product_master(raw_products: DataFrame) -> DataFrame:
    """Return one cleaned row per (product, state) pair."""
    return clean_products(get_current_records(raw_products, PRODUCTS))


def state_sort_key() -> Column:
    """Return a sort key that orders states alphabetically, nulls last."""
    return F.struct(F.isnull("state").alias("missing"), "state")


def deduplicate_products(master: DataFrame, *group_columns: str) -> DataFrame:
    """Keep the row whose state sorts first for each combination of product and ``group_columns``.

    Order lines have a product id but no state, so joining them to the full master would duplicate them.
    """
    first_state_row = F.min_by(F.struct(*map(quoted, master.columns)), state_sort_key())
    return (
        master.groupBy("product_id", *group_columns)
        .agg(first_state_row.alias("row"))
        .select("row.*")
    )


def product_catalog(raw_products: DataFrame) -> DataFrame:
    """Return one cleaned row per product."""
    return clean_products(
        deduplicate_products(get_current_records(raw_products, PRODUCTS))
    )
