"""Incrementally update profit totals from new and corrected order lines, without a full recompute."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.plans.lines import (
    PRODUCT_ATTRIBUTES,
    with_category_labels,
    parse_order_columns,
    with_year,
)
from tallyhouse.plans.masters import drop_null_keys
from tallyhouse.plans.totals import (
    to_signed_changelog,
    find_changed_lines,
    counted_versions,
    aggregate_deltas,
    apply_deltas,
)
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.upsert import find_stored_matches, upsert_unique
from tallyhouse.storage.warehouse import (
    PROFIT_BY_YEAR_CATEGORY,
    PROFIT_BY_YEAR_CUSTOMER,
    Warehouse,
)

REVISION = "revision"
CHANGED_PARTS = "changed_parts"


class RunningTotals:
    """Incrementally maintained profit totals grouped by ``keys``, with a ledger of the line versions applied.

    The ledger identifies which incoming rows change a line and which version each one supersedes.
    Duplicates and stale versions are ignored, so updates are idempotent and may arrive out of order.
    Each update appends only its changed lines to the ledger as a numbered revision, then applies that
    revision to the affected groups. ``add_group_keys`` adds any missing grouping columns to parsed lines.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        add_group_keys: Callable[[DataFrame], DataFrame],
    ):
        self._totals = warehouse.table(name)
        self._ledger = self._totals.companion("ledger", warehouse.layout.by_line_id)
        self._keys = keys
        self._describe = add_group_keys

    def apply(self, raw_orders: DataFrame) -> None:
        """Complete any interrupted update, then apply ``raw_orders`` to the totals."""
        self._book_last_revision()
        self._record(
            drop_null_keys(raw_orders, ORDERS).select(
                *ORDERS.columns, LOAD_TIMESTAMP_COLUMN
            )
        )
        self._book_last_revision()
        self._ledger.compact(reduce=counted_versions)

    def _record(self, incoming_df: DataFrame) -> None:
        revision = self._ledger.marks.get(REVISION, 0) + 1
        with ExitStack() as stack:
            existing_df = None
            if self._ledger.exists:
                row_ids = stack.enter_context(
                    materialized(incoming_df.select("row_id").distinct())
                )
                existing_df = find_stored_matches(self._ledger, row_ids, ORDERS.key)
            staged = self._ledger.stage(
                find_changed_lines(incoming_df, existing_df).withColumn(
                    REVISION, F.lit(revision)
                )
            )
        self._ledger.publish(
            self._ledger.contents + staged,
            {REVISION: revision, CHANGED_PARTS: sorted(staged.parts)},
        )

    def _book_last_revision(self) -> None:
        revision = self._ledger.marks.get(REVISION, 0)
        if revision <= self._totals.marks.get(REVISION, 0):
            return
        changes_df = self._ledger.read(self._ledger.marks[CHANGED_PARTS]).filter(
            F.col(REVISION) == revision
        )
        with materialized(
            aggregate_deltas(
                self._describe(parse_order_columns(to_signed_changelog(changes_df))),
                self._keys,
            )
        ) as deltas_df:
            existing_df = (
                find_stored_matches(self._totals, deltas_df, self._keys, null_safe=True)
                if self._totals.exists
                else None
            )
            updates_df = apply_deltas(existing_df, deltas_df, self._keys).withColumn(
                REVISION, F.lit(revision)
            )
            upsert_unique(
                self._totals,
                updates_df,
                self._keys,
                null_safe=True,
                removing=deltas_df,
                marks={REVISION: revision},
            )


def refresh_customer_totals(raw_orders: DataFrame, warehouse: Warehouse) -> None:
    """Apply raw order rows to the stored profit per year and customer, retracting superseded versions."""
    RunningTotals(
        warehouse, PROFIT_BY_YEAR_CUSTOMER, ["year", "customer_id"], with_year
    ).apply(raw_orders)


def read_customer_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored profit per year and customer, with the ``profit_change`` from the latest update."""
    table = warehouse.table(PROFIT_BY_YEAR_CUSTOMER)
    profit_change = F.when(
        F.col(REVISION) == table.marks.get(REVISION), F.col("profit_change")
    ).otherwise(0.0)
    return table.read().select(
        "year",
        "customer_id",
        "line_count",
        "profit",
        profit_change.alias("profit_change"),
    )


def refresh_category_totals(
    raw_orders: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> None:
    """Like :func:`refresh_customer_totals`, but grouped by year and category.

    A line must be retracted from the category it was added to, so the first ``catalog`` is snapshotted
    with the totals and used for all later updates. To recategorize products, rebuild the totals.
    """
    catalog_snapshot = warehouse.table(PROFIT_BY_YEAR_CATEGORY).companion("catalog")
    if not catalog_snapshot.exists:
        catalog_snapshot.replace(catalog.select("product_id", *PRODUCT_ATTRIBUTES))

    def add_group_keys(lines: DataFrame) -> DataFrame:
        return with_category_labels(with_year(lines), catalog_snapshot.read())

    RunningTotals(
        warehouse, PROFIT_BY_YEAR_CATEGORY, ["year", "category"], add_group_keys
    ).apply(raw_orders)
