"""Erase the personal data (PII) of customers with no recent orders."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.feeds import CUSTOMERS
from tallyhouse.jobs.current import ensure_tables
from tallyhouse.operators.key_sets import BloomFilter
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.marts import BY_CUSTOMER
from tallyhouse.session import run_concurrently
from tallyhouse.storage.catalog import backup_table_name
from tallyhouse.storage.files import remove_if_owned
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import CUSTOMERS_MASTER, ORDER_LINES, Warehouse

log = logging.getLogger(__name__)

PERSONAL_COLUMNS = ("customer_name", "email", "phone", "address")
PII_TABLES = (CUSTOMERS.raw_table, CUSTOMERS_MASTER, ORDER_LINES, BY_CUSTOMER.table)


@dataclass(frozen=True)
class ErasureReport:
    """The ``active`` customer ids, plus the folders and backups of adopted tables that still contain erased PII.

    Erasure is complete only when both lists are empty or everything they list has been deleted.
    """

    active: DataFrame
    folders_to_delete: list[str]
    tables_to_drop: list[str]


def erase_inactive(warehouse: Warehouse, cutoff: date) -> ErasureReport:
    """Set the name, email, phone and address of inactive customers to null in every stored table.

    A customer is active if any of their order lines is dated on or after ``cutoff``, or has no date. PII is also
    erased from rows with a null customer id. Row counts are preserved and only folders with PII to erase are
    rewritten, so the job can safely be interrupted and rerun at any point.

    Folders that these tables no longer reference are deleted if this application wrote them. The library never
    deletes pre-existing data, so any other folders are reported and logged.
    """
    spark = warehouse.spark
    ensure_tables(warehouse)
    table_names = [warehouse.taken_over(name).name for name in PII_TABLES]
    recent_lines = (
        warehouse.table(ORDER_LINES)
        .read()
        .filter(F.isnull("order_date") | (F.col("order_date") >= cutoff))
    )
    active = materialize(recent_lines.select("customer_id").dropna().distinct())

    existing_tables = [
        table
        for parent in warehouse.tables()
        for table in (parent, *parent.companions())
        if table.exists
    ]
    affected_tables = [
        table for table in existing_tables if _has_customer_pii(table.read().schema)
    ]
    run_concurrently(
        spark,
        *(partial(_erase_personal_data, table, active) for table in affected_tables),
    )

    folders_to_delete = [
        path
        for table in affected_tables
        for path in table.unused_folders()
        if not remove_if_owned(spark, path)
    ]
    tables_to_drop = [
        backup_table_name(name)
        for name in table_names
        if spark.catalog.tableExists(backup_table_name(name))
    ]
    if folders_to_delete or tables_to_drop:
        log.warning(
            "erased values remain in %s folders of earlier runs, and in the tables %s",
            len(folders_to_delete),
            tables_to_drop,
        )
    return ErasureReport(active, folders_to_delete, tables_to_drop)


def with_erased_flag(
    df: DataFrame, active: DataFrame, customer_id_column: str = "customer_id"
) -> DataFrame:
    """Add an ``erased`` flag that is true for rows whose customer is not in ``active``."""
    active_flags_df = active.select(
        F.col("customer_id").alias("owner_id"), F.lit(False).alias("erased")
    )
    flagged_df = lookup(
        df.withColumn("owner_id", F.col(customer_id_column)),
        active_flags_df,
        "owner_id",
    )
    return flagged_df.drop("owner_id").fillna(True, "erased")


def _erase_personal_data(table: Table, active: DataFrame) -> None:
    """Null out inactive customers' PII. Rows ruled out by the Bloom filter skip the join and are not shuffled."""
    schema = table.read().schema
    pii_paths, (customer_id_path, *_) = _find_column_paths(
        PERSONAL_COLUMNS, schema
    ), _find_column_paths(("customer_id",), schema)
    has_pii = F.coalesce(*pii_paths).isNotNull()
    customer_ids = (
        table.read()
        .filter(has_pii)
        .select(F.col(customer_id_path).alias("customer_id"))
        .distinct()
    )
    inactive_filter = BloomFilter(
        with_erased_flag(customer_ids, active).filter("erased").select("customer_id")
    )

    def find_rows_to_erase(df: DataFrame) -> DataFrame:
        return with_erased_flag(
            inactive_filter.passing(df.filter(has_pii), customer_id_path),
            active,
            customer_id_path,
        ).filter("erased")

    def nullify_pii(df: DataFrame) -> DataFrame:
        df = with_erased_flag(df, active, customer_id_path)
        for path in pii_paths:
            column, _, field = path.partition(".")
            value = F.when(~F.col("erased"), F.col(path))
            df = df.withColumn(
                column, F.col(column).withField(field, value) if field else value
            )
        return df.drop("erased")

    affected = table.contents.holding(find_rows_to_erase)
    if affected.folders:
        redacted_df = table.gather(
            nullify_pii(inactive_filter.passing(affected.read(), customer_id_path))
        )
        rewritten_df = inactive_filter.ruled_out(
            affected.read(), customer_id_path
        ).unionByName(redacted_df)
        table.publish(
            table.contents.without(affected.folders)
            + table.restage(affected, rewritten_df, in_place=True)
        )


def _has_customer_pii(schema: StructType) -> bool:
    return bool(
        _find_column_paths(("customer_id",), schema)
        and _find_column_paths(PERSONAL_COLUMNS, schema)
    )


def _find_column_paths(names: tuple[str, ...], schema: StructType) -> list[str]:
    """Return the paths of columns matching ``names``, including struct fields, where jobs keep source values."""
    struct_fields = (
        field for field in schema if isinstance(field.dataType, StructType)
    )
    nested_paths = [
        f"{struct.name}.{name}"
        for struct in struct_fields
        for name in struct.dataType.names
        if name in names
    ]
    return [name for name in schema.names if name in names] + nested_paths
