"""Shared input helpers for the queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tallyhouse.functions.days import end_of_day
from tallyhouse.jobs.silver import DEFAULT_BATCH_DAY, full_load
from tallyhouse.plans.lines import current_lines
from tallyhouse.plans.masters import customer_master, product_catalog
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.storage.files import Folder
from tallyhouse.storage.warehouse import Warehouse

FOLLOWING_DAY = DEFAULT_BATCH_DAY + timedelta(days=1)


def open_history(spark: SparkSession, folder: str) -> Dataset | Warehouse:
    """Open the raw tables in either a warehouse or a folder of plain Parquet tables."""
    return (
        Warehouse(spark, folder)
        if Folder(spark, folder).has("bronze")
        else Dataset(spark, folder)
    )


def open_landing(spark: SparkSession, folder: str) -> Dataset | LandingFolder:
    """Open the landing files in a folder, stored either as individual files or packed into Parquet tables."""
    root = Folder(spark, folder)
    has_feed_folders = any(root.has(feed.folder) for feed in FEEDS)
    return LandingFolder(spark, folder) if has_feed_folders else Dataset(spark, folder)


def raw(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return open_history(spark, folder).raw(feed)


def lines(
    spark: SparkSession,
    folder: str,
    last_needed: str | None = None,
    *,
    in_place: bool = False,
) -> DataFrame:
    return current_lines(raw(spark, folder, ORDERS), last_needed, in_place=in_place)


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return customer_master(raw(spark, folder, CUSTOMERS))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return product_catalog(raw(spark, folder, PRODUCTS))


def build_loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Build a temporary warehouse with the master and fact tables loaded from the full raw history."""
    warehouse = Warehouse.temporary(spark)
    full_load(open_history(spark, folder), warehouse, end_of_day(FOLLOWING_DAY))
    return warehouse
