"""Maintain the master, deduplicated order line and profit tables.

The daily load, rollback and erasure jobs all start from these tables and keep them consistent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tallyhouse.functions import quoted
from tallyhouse.jobs.gold import publish_marts
from tallyhouse.jobs.silver import read_masters
from tallyhouse.plans.lines import enriched_lines
from tallyhouse.plans.marts import MARTS, compute_fact_totals, mart_from_fact_totals
from tallyhouse.plans.masters import customer_master, product_master
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.upsert import upsert_unique
from tallyhouse.storage.warehouse import (
    CUSTOMERS_MASTER,
    ORDER_LINES,
    PRODUCTS_MASTER,
    Warehouse,
)

MASTERS = {
    CUSTOMERS: (CUSTOMERS_MASTER, customer_master),
    PRODUCTS: (PRODUCTS_MASTER, product_master),
}


def ensure_tables(warehouse: Warehouse) -> None:
    """Ensure that all ten tables exist and are registered in the catalog.

    Externally created master, order line and profit tables are adopted, and missing ones are built.
    """
    for feed in FEEDS:
        if (raw_table := warehouse.bronze(feed)).exists:
            raw_table.register()
        elif warehouse.foreign_raw(feed) is None:
            raw_table.append(warehouse.no_rows(feed))

    def ensure_master(feed: Feed) -> None:
        table_name, plan = MASTERS[feed]
        if not (table := warehouse.taken_over(table_name)).exists:
            table.replace(plan(warehouse.raw(feed)))

    run_concurrently(
        warehouse.spark, *(partial(ensure_master, feed) for feed in MASTERS)
    )
    if not (lines_table := warehouse.taken_over(ORDER_LINES)).exists:
        lines_table.replace(
            enrich_latest_lines(warehouse.raw(ORDERS), warehouse), gathered=True
        )
    if [mart for mart in MARTS if not warehouse.taken_over(mart.table).exists]:
        rebuild_profit_tables(warehouse)


def enrich_latest_lines(raw_orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each line in ``raw_orders``, enriched from the current master tables."""
    return enriched_lines(
        raw_orders, *read_masters(warehouse), warehouse.table(ORDER_LINES).part
    )


def upsert_current_records(
    warehouse: Warehouse,
    table_name: str,
    feed: Feed,
    updates_df: DataFrame,
    removing: DataFrame | None = None,
) -> None:
    """Cast a feed's current records to the target table's schema and upsert them."""
    table = warehouse.table(table_name)
    columns = (
        F.col(quoted(column)).cast(dtype) for column, dtype in table.contents.columns
    )
    upsert_unique(
        table, updates_df.select(*columns), feed.key, null_safe=True, removing=removing
    )


def rebuild_profit_tables(
    warehouse: Warehouse, loaded_ids: DataFrame | None = None
) -> None:
    """Rebuild the four profit tables from a single scan of the stored order lines.

    Each group also counts how many of its lines are in ``loaded_ids``, which must be distinct.
    """
    with materialized(
        compute_fact_totals(warehouse.table(ORDER_LINES).read(), loaded_ids)
    ) as totals:
        publish_marts(warehouse, partial(mart_from_fact_totals, totals=totals))
