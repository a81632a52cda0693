"""Jobs that write effective-dated history tables and backfill late-arriving customer and product attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tallyhouse.functions.days import batch_day, loaded_before
from tallyhouse.plans.history import (
    backfill_late_attributes,
    enrich_as_of_batch_day,
    find_late_arrivals,
    build_master_history,
)
from tallyhouse.plans.lines import enrich_lines_by_partition
from tallyhouse.sources.dataset import HistorySource
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table
from tallyhouse.storage.upsert import upsert_unique
from tallyhouse.storage.warehouse import (
    CUSTOMER_HISTORY,
    LINES_AS_LOADED,
    PRODUCT_HISTORY,
    Warehouse,
)


def store_customer_history(
    history: HistorySource, warehouse: Warehouse, first_day: date | None = None
) -> None:
    """Write the effective-dated customer history table.

    Most customers are redelivered daily, so raw rows far outnumber versions. If the table already
    covers the days before ``first_day``, pass that day to read only the raw rows from then on.
    """
    _store_versions(history, CUSTOMERS, warehouse.table(CUSTOMER_HISTORY), first_day)


def store_product_history(
    history: HistorySource, warehouse: Warehouse, first_day: date | None = None
) -> None:
    """Write the product history table, keyed by product and state. See :func:`store_customer_history`."""
    _store_versions(history, PRODUCTS, warehouse.table(PRODUCT_HISTORY), first_day)


def store_lines_as_loaded(history: HistorySource, warehouse: Warehouse) -> None:
    """Write all current order lines, enriched with the attributes known as of each line's batch day."""
    orders_df, *master_dfs = (
        history.raw(feed) for feed in (ORDERS, CUSTOMERS, PRODUCTS)
    )
    enriched_df = enrich_lines_by_partition(
        orders_df,
        batch_day(),
        lambda lines, join: enrich_as_of_batch_day(lines, *master_dfs, join),
    )
    warehouse.table(LINES_AS_LOADED).replace(enriched_df, gathered=True)


def fill_late_attributes(
    customers: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Backfill stored lines whose customer or product was missing at load time, leaving other values unchanged.

    Returns the updated lines with only their keys and backfilled values.
    """
    table = warehouse.table(LINES_AS_LOADED)
    late_arrivals_df = materialize(find_late_arrivals(table.read(), customers, catalog))
    upsert_unique(
        table, backfill_late_attributes(late_arrivals_df), ["batch_day", "row_id"]
    )
    return late_arrivals_df.select(
        "row_id", "batch_day", "late_customer.*", "late_product.*"
    )


def _store_versions(
    history: HistorySource, feed: Feed, table: Table, first_day: date | None
) -> None:
    raw_df = history.raw(feed)
    prior_versions_df = None
    if first_day and table.exists:
        raw_df = raw_df.filter(~loaded_before(first_day))
        prior_versions_df = table.read().filter(F.col("valid_from") < first_day)
    table.replace(build_master_history(raw_df, feed, prior_versions_df))
