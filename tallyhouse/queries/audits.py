"""Audit queries for landing files, raw rows, master tables and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import (
    changes,
    completeness,
    audit_all_feeds,
    joins,
    landing,
    masters,
    raw_rows,
    reconciliation,
)
from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tallyhouse.jobs.quarantine import quarantine_orders
from tallyhouse.plans.masters import product_master
from tallyhouse.plans.recovery import recover_dates, recover_profits
from tallyhouse.plans.repairs import find_shifted_rows
from tallyhouse.queries.inputs import open_history, open_landing, lines, raw
from tallyhouse.storage.warehouse import FAILED_ORDER_ROWS, Warehouse


def standardize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landing file header with its standardized name and the number of name collisions."""
    return audit_all_feeds(landing.header_usage, open_landing(spark, folder).files)


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each landing file is loadable, its row count, and the file it duplicates, if any."""
    return landing.with_originals(
        audit_all_feeds(landing.file_statuses, open_landing(spark, folder).files)
    )


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing, extra and duplicate columns of each landing file."""
    return audit_all_feeds(landing.schema_drift, open_landing(spark, folder).files)


def infer_order_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a merged schema across all order landing files, showing fields with mixed types."""
    return landing.json_schema(open_landing(spark, folder).files(ORDERS))


def batch_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected, duplicate, superseded and retained rows per raw table and batch day."""
    return audit_all_feeds(raw_rows.batch_counts, open_history(spark, folder).raw)


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw string column by day to help detect bad batches."""
    return audit_all_feeds(raw_rows.column_profile, open_history(spark, folder).raw)


def conflicting_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys with conflicting values within a batch day."""
    return audit_all_feeds(raw_rows.conflicting_keys, open_history(spark, folder).raw)


def quarantine_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine order rows with a null id or an unparseable value and return them with their failure reasons."""
    warehouse = Warehouse.temporary(spark)
    quarantine_orders(raw(spark, folder, ORDERS), warehouse)
    return warehouse.table(FAILED_ORDER_ROWS).read()


def recover_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines that have no order year because their date is unparseable, with an imputed date."""
    return recover_dates(raw(spark, folder, ORDERS))


def recover_line_profits(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines excluded from totals because their profit is unparseable, with an imputed profit."""
    return recover_profits(raw(spark, folder, ORDERS))


def missing_line_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of line ids not yet received, so they can be requested from the source."""
    return completeness.find_line_id_gaps(raw(spark, folder, ORDERS))


def keyless_order_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each order row rejected for a null id duplicates a known line or is missing from the totals."""
    return completeness.match_null_key_rows(raw(spark, folder, ORDERS))


def approx_hot_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find skewed join keys covering at least 1% of a day's order rows, such as catch-all accounts."""
    return raw_rows.find_skewed_join_keys(raw(spark, folder, ORDERS))


def cleaning_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose name or phone number is lost during cleaning."""
    return masters.find_cleaning_losses(raw(spark, folder, CUSTOMERS))


def product_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find products whose category or sub-category differs across states."""
    return masters.find_category_conflicts(product_master(raw(spark, folder, PRODUCTS)))


def repair_shifted_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw product rows whose name was split at a comma, repaired where possible."""
    return find_shifted_rows(raw(spark, folder, PRODUCTS))


def daily_master_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, changed, unchanged and absent customers and products per batch day."""
    return changes.count_master_changes(
        *(raw(spark, folder, feed) for feed in (ORDERS, CUSTOMERS, PRODUCTS))
    )


def order_line_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Count corrections to existing order lines per batch day and column."""
    return changes.count_line_corrections(raw(spark, folder, ORDERS))


def stale_master_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers and products no longer in their feed, with the lines and profit loaded since last seen."""
    return joins.find_stale_ids(
        lines(spark, folder),
        raw(spark, folder, CUSTOMERS),
        raw(spark, folder, PRODUCTS),
    )


def orphan_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and product ids on order lines that have no master record, and suggest a likely match."""
    return joins.find_orphan_keys(
        lines(spark, folder),
        raw(spark, folder, CUSTOMERS),
        raw(spark, folder, PRODUCTS),
    )


def same_day_lookup_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the lines and profit left unmatched when joining only to master rows from the same batch day."""
    history = open_history(spark, folder)
    return joins.audit_same_day_join(
        history.raw(ORDERS), history.raw(CUSTOMERS), history.raw(PRODUCTS)
    )


def product_fanout_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the rows and profit overcounted per product due to fan-out when joining on product id alone."""
    return joins.measure_join_fanout(lines(spark, folder), raw(spark, folder, PRODUCTS))


def merge_conflicts_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders for which the daily merge on order id is ambiguous or overwrites other lines."""
    return joins.find_merge_conflicts(raw(spark, folder, ORDERS))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and profit per order year at each stage from the raw table to the fact table."""
    return reconciliation.compute_stage_totals(
        raw(spark, folder, ORDERS), raw(spark, folder, PRODUCTS)
    )


def profit_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit change from new lines and from corrections, per batch day and order year."""
    return reconciliation.compute_restatements(raw(spark, folder, ORDERS))
