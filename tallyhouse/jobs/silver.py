"""Silver-layer jobs that maintain the customer master, product master and fact tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions.days import (
    batch_day,
    end_of_day_column,
    loaded_before,
    loaded_on,
    normalize_run_time,
)
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.plans import masters
from tallyhouse.plans.lines import (
    current_lines,
    enrich,
    enriched_lines,
    with_load_timestamp,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import HistorySource
from tallyhouse.storage.table import CommitMetadata
from tallyhouse.storage.upsert import UpsertResult, upsert, upsert_unique
from tallyhouse.storage.warehouse import (
    AMBIGUOUS_ORDER_ROWS,
    CUSTOMERS_MASTER,
    ENRICHED_ORDERS,
    ORDER_LINES,
    PRODUCTS_MASTER,
    Warehouse,
)

log = logging.getLogger(__name__)

DEFAULT_BATCH_DAY = date(2024, 3, 18)


@dataclass(frozen=True)
class LoadReport:
    """A job's target table and the number of raw rows rejected for a null id.

    After an upsert on a unique key, ``upserted`` holds the outcome for each row.
    """

    table: str
    null_key_rows: int
    upserted: UpsertResult | None = field(default=None, repr=False)


def load_customers(
    history: HistorySource,
    warehouse: Warehouse,
    day: date = DEFAULT_BATCH_DAY,
    run_time: datetime | None = None,
    *,
    marks: CommitMetadata | None = None,
) -> LoadReport:
    """Clean one batch day's customers and upsert them into the master. A rerun only updates load timestamps."""
    batch_df = history.raw(CUSTOMERS, day)
    updates_df = with_load_timestamp(masters.customer_master(batch_df), run_time)
    write_fn = partial(
        upsert_unique,
        warehouse.table(CUSTOMERS_MASTER),
        updates_df,
        CUSTOMERS.key,
        marks=marks,
    )
    return _write_and_report(CUSTOMERS_MASTER, CUSTOMERS, batch_df, write_fn)


def load_products(
    history: HistorySource,
    warehouse: Warehouse,
    day: date = DEFAULT_BATCH_DAY,
    run_time: datetime | None = None,
    *,
    null_safe: bool = False,
    marks: CommitMetadata | None = None,
) -> LoadReport:
    """Clean one batch day's products and upsert them into the master by product and state.

    A null state never matches, so a product without a state is inserted again on every run. Set
    ``null_safe`` to match the existing row instead.
    """
    batch_df = history.raw(PRODUCTS, day)
    updates_df = with_load_timestamp(masters.product_master(batch_df), run_time)
    table = warehouse.table(PRODUCTS_MASTER)
    write_fn = partial(
        upsert_unique, table, updates_df, PRODUCTS.key, null_safe=null_safe, marks=marks
    )
    return _write_and_report(PRODUCTS_MASTER, PRODUCTS, batch_df, write_fn)


def load_orders(
    history: HistorySource,
    warehouse: Warehouse,
    day: date = DEFAULT_BATCH_DAY,
    run_time: datetime | None = None,
    *,
    whole_masters: bool = False,
) -> LoadReport:
    """Cast and enrich one batch day's order lines, and merge them into the fact table by order id.

    Only master rows written on the day of ``run_time`` are joined, unless ``whole_masters`` is set, and
    each line fans out to one row per product state. If multiple source rows match an existing order,
    the match is ambiguous and those rows are quarantined. If exactly one matches, it overwrites every
    line of that order. :func:`upsert_lines` maintains a fact table without these side effects.
    """
    run_time = normalize_run_time(run_time)
    master_filter = F.lit(True) if whole_masters else loaded_on(run_time.date())
    customers, products = (
        warehouse.table(name).read().filter(master_filter)
        for name in (CUSTOMERS_MASTER, PRODUCTS_MASTER)
    )
    batch_df = history.raw(ORDERS, day)
    updates_df = with_load_timestamp(
        enrich(current_lines(batch_df), customers, products), run_time
    )

    def quarantine(ambiguous_df: DataFrame) -> None:
        warehouse.table(AMBIGUOUS_ORDER_ROWS).replace_parts(
            ambiguous_df.withColumn("batch_day", F.lit(day))
        )

    write_fn = partial(
        upsert,
        warehouse.table(ENRICHED_ORDERS),
        updates_df,
        ["order_id"],
        set_aside=quarantine,
    )
    return _write_and_report(ENRICHED_ORDERS, ORDERS, batch_df, write_fn)


def load_day(
    history: HistorySource,
    warehouse: Warehouse,
    day: date = DEFAULT_BATCH_DAY,
    run_time: datetime | None = None,
) -> list[LoadReport]:
    """Run both master jobs and then the order job for one batch day, all with the same run time."""
    run_time = normalize_run_time(run_time)
    reports = run_concurrently(
        warehouse.spark,
        lambda: load_customers(history, warehouse, day, run_time),
        lambda: load_products(history, warehouse, day, run_time),
    )
    return [*reports, load_orders(history, warehouse, day, run_time)]


def full_load(
    history: HistorySource, warehouse: Warehouse, run_time: datetime | None = None
) -> list[LoadReport]:
    """Rebuild both masters and the fact table from the full raw history, processed as a single batch."""
    run_time = normalize_run_time(run_time)

    def rebuild(
        name: str,
        feed: Feed,
        transform: Callable[[DataFrame], DataFrame],
        gathered: bool = False,
    ) -> LoadReport:
        raw_df = history.raw(feed)
        table = warehouse.table(name)
        return _write_and_report(
            name,
            feed,
            raw_df,
            lambda: table.replace(
                with_load_timestamp(transform(raw_df), run_time), gathered=gathered
            ),
        )

    reports = run_concurrently(
        warehouse.spark,
        lambda: rebuild(CUSTOMERS_MASTER, CUSTOMERS, masters.customer_master),
        lambda: rebuild(PRODUCTS_MASTER, PRODUCTS, masters.product_master),
    )
    customers, products = (
        warehouse.table(name).read() for name in (CUSTOMERS_MASTER, PRODUCTS_MASTER)
    )
    build_facts = partial(
        enriched_lines,
        customers=customers,
        products=products,
        part=warehouse.table(ENRICHED_ORDERS).part,
    )
    return [*reports, rebuild(ENRICHED_ORDERS, ORDERS, build_facts, gathered=True)]


def load_lines(
    history: HistorySource,
    warehouse: Warehouse,
    day: date = DEFAULT_BATCH_DAY,
    *,
    marks: CommitMetadata | None = None,
) -> LoadReport:
    """Run :func:`upsert_lines` for one batch day against the full master tables."""
    return upsert_lines(
        history.raw(ORDERS, day), *read_masters(warehouse), warehouse, marks=marks
    )


def read_masters(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the customer master and a product catalog deduplicated to one row per product."""
    # Rows with a null state can accumulate as duplicates in the product master, so keep only the latest.
    catalog = masters.deduplicate_products(
        latest_per_key(warehouse.table(PRODUCTS_MASTER).read(), PRODUCTS.key)
    )
    return warehouse.table(CUSTOMERS_MASTER).read(), catalog


def upsert_lines(
    batch_df: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    *,
    marks: CommitMetadata | None = None,
) -> LoadReport:
    """Upsert a batch of raw order rows into the fact table that has exactly one row per order line.

    Merging on the line id lets a correction update its own line without affecting the rest of the order.
    The batch is rejected if a duplicate id in ``customers`` or ``catalog`` would duplicate a stored line.
    """
    table = warehouse.table(ORDER_LINES)
    updates_df = enriched_lines(batch_df, customers, catalog, table.part)
    write_fn = partial(
        upsert_unique,
        table,
        updates_df,
        ORDERS.key,
        verify=True,
        gathered=True,
        marks=marks,
    )
    return _write_and_report(ORDER_LINES, ORDERS, batch_df, write_fn)


def seed_customers(history: HistorySource, warehouse: Warehouse, before: date) -> None:
    """Backfill the customer master in one pass, equivalent to daily runs up to but excluding ``before``."""
    master_df = masters.customer_master(
        history.raw(CUSTOMERS).filter(loaded_before(before))
    )
    warehouse.table(CUSTOMERS_MASTER).replace(
        master_df.withColumn(LOAD_TIMESTAMP_COLUMN, end_of_day_column(batch_day()))
    )


def seed_products(history: HistorySource, warehouse: Warehouse, before: date) -> None:
    """Like :func:`seed_customers`, for products. As in daily runs, a product with a null state keeps one row per day."""
    raw_df = masters.drop_null_keys(
        history.raw(PRODUCTS).filter(loaded_before(before)), PRODUCTS
    )
    keyed_df = raw_df.withColumn(
        "stateless_day", F.when(F.isnull("state"), batch_day())
    )
    master_df = masters.clean_products(
        latest_per_key(keyed_df, [*PRODUCTS.key, "stateless_day"]).drop("stateless_day")
    )
    warehouse.table(PRODUCTS_MASTER).replace(
        master_df.withColumn(LOAD_TIMESTAMP_COLUMN, end_of_day_column(batch_day()))
    )


def _write_and_report(
    table_name: str,
    feed: Feed,
    batch_df: DataFrame,
    write_fn: Callable[[], UpsertResult | None],
) -> LoadReport:
    # Count null keys with a separate scan of the id column. An observed metric would double-count if a stage reran.
    upsert_result, null_key_count = run_concurrently(
        batch_df.sparkSession, write_fn, masters.get_null_key_rows(batch_df, feed).count
    )
    report = LoadReport(table_name, null_key_count, upsert_result)
    log.info("%s", report)
    return report
