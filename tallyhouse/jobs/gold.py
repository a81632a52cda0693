"""Maintain the profit (gold) tables and run reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.audits.reconciliation import detect_mart_drift
from tallyhouse.plans import reports
from tallyhouse.plans.marts import (
    BY_CUSTOMER,
    BY_YEAR,
    MARTS,
    Mart,
    mart_from_subtotals,
    profit_by,
    union_marts,
    compute_subtotals,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize, materialized
from tallyhouse.storage.upsert import upsert
from tallyhouse.storage.warehouse import ENRICHED_ORDERS, Warehouse

# Maps each report name to its registered source table and the plan that builds the report.
REPORTS = {
    "year": (BY_YEAR.table, reports.by_year),
    "year_category": (ENRICHED_ORDERS, reports.by_year_and_category),
    "customer": (BY_CUSTOMER.table, reports.by_customer),
    "year_customer": (ENRICHED_ORDERS, reports.by_year_and_customer),
}


def refresh_mart(
    warehouse: Warehouse,
    mart: Mart,
    *,
    replace: bool = False,
    run_number: int | None = None,
) -> None:
    """Aggregate the full fact table and upsert the totals into one profit table.

    An upsert never deletes rows or matches null keys, so a group with no remaining lines keeps its stale
    row, and the null group gains a row on every run. Pass ``run_number`` to record which run last wrote
    each row. The upsert also fails if two 'NA' source rows match the same target row. With ``replace``,
    the table is overwritten instead, which avoids all three problems.
    """
    totals = profit_by(mart, warehouse.table(ENRICHED_ORDERS).read())
    if run_number is not None:
        totals = totals.withColumn("run_number", F.lit(run_number))
    table = warehouse.table(mart.table)
    if replace:
        table.replace(totals)
    else:
        upsert(table, totals, [mart.key])


def refresh_marts(warehouse: Warehouse, *, replace: bool = False) -> None:
    """Refresh all four profit tables concurrently."""
    run_concurrently(
        warehouse.spark,
        *(partial(refresh_mart, warehouse, mart, replace=replace) for mart in MARTS),
    )


def rebuild_marts(
    lines: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    customers: DataFrame | None = None,
) -> None:
    """Rebuild all four profit tables from the current lines, leaving them consistent and free of stale rows.

    Customer names are joined from ``customers``, or are null if it is omitted.
    """

    def build_mart(mart: Mart, totals: DataFrame) -> DataFrame:
        mart_df = mart_from_subtotals(mart, totals, catalog)
        if mart is BY_CUSTOMER:
            mart_df = _with_customer_names(mart_df, customers).select(
                mart.key, "customer_name", mart.measure, "line_count"
            )
        return mart_df

    with materialized(compute_subtotals(lines)) as totals:
        publish_marts(warehouse, partial(build_mart, totals=totals))


def publish_marts(
    warehouse: Warehouse, build_mart: Callable[[Mart], DataFrame]
) -> None:
    """Overwrite the four profit tables, staging all of them before publishing any."""
    tables = {mart: warehouse.table(mart.table) for mart in MARTS}
    staged = run_concurrently(
        warehouse.spark,
        *(partial(tables[mart].stage, build_mart(mart)) for mart in MARTS),
    )
    run_concurrently(
        warehouse.spark,
        *(
            partial(tables[mart].publish, contents)
            for mart, contents in zip(MARTS, staged)
        ),
    )


def read_marts(warehouse: Warehouse) -> DataFrame:
    """Return the union of the four stored profit tables, labeled by a ``mart`` column."""
    return union_marts(lambda mart: warehouse.table(mart.table).read())


def verify_marts(
    lines: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the groups in the stored profit tables that :func:`rebuild_marts` would change, with the differences."""
    totals = materialize(compute_subtotals(lines))
    return detect_mart_drift(
        read_marts(warehouse),
        union_marts(lambda mart: mart_from_subtotals(mart, totals, catalog)),
    )


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build the named report in :data:`REPORTS` from its registered source table."""
    table_name, plan = REPORTS[name]
    return plan(warehouse.table(table_name).read_registered())


def _with_customer_names(totals: DataFrame, customers: DataFrame | None) -> DataFrame:
    if customers is None:
        return totals.withColumn("customer_name", F.lit(None).cast("string"))
    return totals.join(
        customers.select("customer_id", "customer_name"), "customer_id", "left"
    )
