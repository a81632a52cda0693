"""Tests for daily loads, rollbacks, customer data erasure and archiving on existing warehouses."""

import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse.feeds import CUSTOMERS, FEEDS, ORDERS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.jobs import next_day
from tallyhouse.jobs.archive import archive_before
from tallyhouse.jobs.current import ensure_tables
from tallyhouse.jobs.erasure import erase_inactive
from tallyhouse.jobs.gold import read_marts
from tallyhouse.jobs.next_day import run_next_day
from tallyhouse.jobs.withdrawal import ArchivedRowsError, roll_back_day
from tallyhouse.plans.marts import BY_CUSTOMER, MARTS
from tallyhouse.plans.masters import get_current_records
from tallyhouse.queries import upkeep
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.storage import warehouse as tables
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.silver import maintain_customers
from tests.builders import (
    march_timestamp,
    make_customer,
    make_order,
    product,
    make_workbook,
    write_dataset,
    write_landing_folder,
)
from tests.comparing import rows, run_sql, run_reference_sql, collect_table_rows
from tests.plain_loader import loaded_rows
from tests.stopping import SimulatedInterruption, run_with_interruptions, stopped_after

MARCH_18 = date(2024, 3, 18)
DERIVED_TABLES = [
    tables.CUSTOMERS_MASTER,
    tables.PRODUCTS_MASTER,
    tables.ORDER_LINES,
    *(mart.table for mart in MARTS),
]
# Synthetic test data.
NEW_FILES = {
    "order/a.json": '[{"Row ID": 2, "Customer ID": "C1", "Profit": 5}, {"Row ID": 3}, {"Row ID": 3}, {}]',
    "order/cut.json": "[{",
    "order/empty.json": "",
    "customer/a.xlsx": make_workbook(
        [["Customer ID", "Customer Name"], ["C1", "Zed Volt"]]
    ),
}


def read_bronze_history(dataset_dir):
    return [
        run_sql(dataset_dir, f"FROM bronze_{feed.name}").to_pylist() for feed in FEEDS
    ]


def get_expected_lines_by_id(dataset_dir):
    return {
        line["row_id"]: line
        for line in run_reference_sql(dataset_dir, "enrich_order_lines").to_pylist()
    }


def populate_warehouse(warehouse, dataset_dir):
    for feed in FEEDS:
        warehouse.bronze(feed).append(Dataset(warehouse.spark, dataset_dir).raw(feed))
    ensure_tables(warehouse)


@pytest.fixture
def small_shop(tmp_path):
    orders = [make_order(1), make_order(2, customer_id="C2", order_date="1/2/2020")]
    inactive_records = [
        make_customer("C2", march_timestamp(17), customer_name="Old Name"),
        make_customer("C2", customer_name="Tor Ek"),
    ]
    customers = [
        make_customer("C1"),
        *inactive_records,
        make_customer(None, phone="555"),
    ]
    return write_dataset(tmp_path / "shop", orders, customers, [product("P1")])


def test_daily_run_merges_new_batch_with_history(spark, any_shop, tmp_path):
    new_batches = [loaded_rows(any_shop, feed) for feed in FEEDS]
    loaded_ids = {row["row_id"] for row in new_batches[0]} - {None}
    refreshed_lines = get_expected_lines_by_id(
        write_dataset(
            tmp_path,
            *(
                old + new
                for old, new in zip(read_bronze_history(any_shop), new_batches)
            ),
        )
    )
    groups = defaultdict(list)
    for line in (
        get_expected_lines_by_id(any_shop)
        | {row_id: refreshed_lines[row_id] for row_id in loaded_ids}
    ).values():
        groups["year", line["order_date"] and str(line["order_date"].year)].append(line)
        groups["customer", line["customer_id"]].append(line)
        for dimension in ("category", "sub_category"):
            groups[
                dimension, "NA" if line[dimension] is None else line[dimension]
            ].append(line)
    expected = []
    for (mart, key), lines in groups.items():
        names = [
            line["customer_name"]
            for line in lines
            if line["customer_name"] is not None and mart == "customer"
        ]
        profits = [
            Decimal(str(line["profit"])) for line in lines if line["profit"] is not None
        ]
        counts = len(lines), sum(line["row_id"] in loaded_ids for line in lines)
        expected.append(
            (
                mart,
                key,
                min(names, default=None),
                *counts,
                float(sum(profits)) if profits else None,
            )
        )
    assert rows(upkeep.daily_run_on_history(spark, any_shop)) == rows(expected)


def assert_day_was_added(warehouse):
    assert rows(warehouse.raw(ORDERS).select("row_id")) == [
        (None,),
        (1,),
        (2,),
        (2,),
        (3,),
        (3,),
    ]
    names = collect_table_rows(warehouse, tables.ORDER_LINES, "row_id", "customer_name")
    assert names == [(1, "Mira Volt"), (2, "Zed Volt"), (3, None)]
    assert collect_table_rows(warehouse, BY_CUSTOMER.table) == [
        (None, None, None, 1, 1),
        ("C1", "Mira Volt", 6.0, 2, 1),
    ]
    rejected_files = rows(warehouse.refused_files(ORDERS).read().select("file_path"))
    assert rejected_files == [("order/cut.json",), ("order/empty.json",)]
    for table_name in [*(feed.raw_table for feed in FEEDS), *DERIVED_TABLES]:
        assert warehouse.spark.catalog.getTable(
            warehouse.catalog_name(table_name)
        ).tableType in ("EXTERNAL", "MANAGED")


def test_interrupted_daily_run_resumes_and_loads_each_path_once(
    spark, warehouse, small_shop, tmp_path
):
    populate_warehouse(warehouse, small_shop)
    landing = LandingFolder(
        spark, write_landing_folder(tmp_path / "landing", NEW_FILES)
    )
    assert (
        run_with_interruptions(
            lambda: run_next_day(landing, warehouse), [1, 2, 4, 4, 99]
        )
        == 4
    )
    with stopped_after(0):
        assert run_next_day(landing, warehouse) == []
    assert_day_was_added(warehouse)

    corrected_json = '[{"Row ID": 4}, {}]'
    write_landing_folder(
        tmp_path / "landing",
        {"order/empty.json": corrected_json, "order/a.json": corrected_json},
    )
    assert run_next_day(landing, warehouse) == [
        next_day.FeedReport("bronze.orders", 2, 1, {})
    ]


def test_daily_run_appends_to_unowned_raw_tables_in_place(spark, small_shop, tmp_path):
    spark.sql("CREATE DATABASE lake")
    for feed in FEEDS:
        raw_df = Dataset(spark, small_shop).raw(feed)
        raw_df.select(*reversed(raw_df.columns)).write.saveAsTable(f"lake.{feed.name}")
    spark.range(1).write.saveAsTable("lake.profit")
    catalog_names = {
        **{feed.raw_table: f"lake.{feed.name}" for feed in FEEDS},
        BY_CUSTOMER.table: "lake.profit",
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), names=catalog_names)
    landing = LandingFolder(
        spark, write_landing_folder(tmp_path / "landing", NEW_FILES)
    )

    def fail_after_partial_insert(table_name, df, original_insert=next_day.insert_into):
        original_insert(table_name, df.limit(2))
        raise SimulatedInterruption

    with patch.object(
        next_day, "insert_into", fail_after_partial_insert
    ), pytest.raises(SimulatedInterruption):
        run_next_day(landing, warehouse)
    assert run_next_day(landing, warehouse) == [
        next_day.FeedReport("lake.orders", 4, 1, {"unreadable": 2}),
        next_day.FeedReport("lake.customers", 1, 0, {}),
    ]
    assert_day_was_added(warehouse)
    assert (
        spark.table("lake.orders").count() == 6 and not warehouse.bronze(ORDERS).exists
    )
    assert (
        spark.table("lake.profit").count(),
        rows(spark.table("lake.profit_before_tallyhouse")),
    ) == (2, [(0,)])


def write_dataset_without_day(source_dir, target_dir):
    return write_dataset(
        target_dir,
        *(
            [row for row in feed_rows if row[LOAD_TIMESTAMP_COLUMN].date() != MARCH_18]
            for feed_rows in read_bronze_history(source_dir)
        ),
    )


def test_rollback_reports_status_of_each_line(spark, any_shop, tmp_path):
    before = get_expected_lines_by_id(any_shop)
    after = get_expected_lines_by_id(write_dataset_without_day(any_shop, tmp_path))
    load_timestamps = dict(
        rows(
            run_reference_sql(any_shop, "current_order_lines").select(
                ["row_id", LOAD_TIMESTAMP_COLUMN]
            )
        )
    )
    expected = []
    for row_id, line in before.items():
        if row_id not in after:
            expected.append((row_id, *[None] * (len(line) - 1), "removed"))
            continue
        values = list(after[row_id].values())
        enrichment_status = (
            "relabelled" if values[-4:] != list(line.values())[-4:] else "kept"
        )
        expected.append(
            (
                *values,
                (
                    "reverted"
                    if load_timestamps[row_id].date() == MARCH_18
                    else enrichment_status
                ),
            )
        )
    assert rows(upkeep.withdraw_batch_day(spark, any_shop)) == rows(expected)


def test_resumed_rollback_matches_warehouse_built_without_the_day(
    spark, odd_shop, warehouse, tmp_path
):
    expected_dataset_dir = write_dataset_without_day(odd_shop, tmp_path / "rest")
    expected_warehouse = Warehouse.temporary(spark)
    populate_warehouse(expected_warehouse, expected_dataset_dir)
    populate_warehouse(warehouse, odd_shop)
    unaffected_files = warehouse.raw(ORDERS, date(2024, 3, 19)).inputFiles()
    assert (
        run_with_interruptions(
            lambda: roll_back_day(warehouse, MARCH_18), [1, 4, 8, 99]
        )
        == 3
    )
    with stopped_after(0):
        assert roll_back_day(warehouse, MARCH_18).isEmpty()
    assert [rows(table.read()) for table in warehouse.tables()] == [
        rows(table.read()) for table in expected_warehouse.tables()
    ]
    expected_totals = run_reference_sql(expected_dataset_dir, "gold_full_refresh")
    assert rows(read_marts(warehouse).select(*expected_totals.column_names)) == rows(
        expected_totals
    )
    assert warehouse.raw(ORDERS, date(2024, 3, 19)).inputFiles() == unaffected_files


def test_erasure_removes_pii_from_all_tables_and_data_files(warehouse, small_shop):
    populate_warehouse(warehouse, small_shop)
    maintain_customers(warehouse.raw_stream(CUSTOMERS), warehouse).awaitTermination()
    archive_before(warehouse, MARCH_18)
    row_counts = [table.read().count() for table in warehouse.tables()]
    previous_run_dir = Path(warehouse.root) / "bronze/customers/data/00000000-earlier"
    previous_run_dir.mkdir()

    assert (
        run_with_interruptions(
            lambda: erase_inactive(warehouse, date(2023, 2, 1)), [1, 2, 99]
        )
        == 2
    )
    with stopped_after(0):
        assert erase_inactive(warehouse, date(2023, 2, 1)).folders_to_delete == [
            f"file:{previous_run_dir}"
        ]
    assert [table.read().count() for table in warehouse.tables()] == row_counts
    assert collect_table_rows(warehouse, BY_CUSTOMER.table) == [
        ("C1", "Mira Volt", 1.0, 1, 0),
        ("C2", None, 1.0, 1, 0),
    ]
    lines = collect_table_rows(
        warehouse, tables.ORDER_LINES, "customer_name", "country"
    )
    assert lines == [(None, "Norland"), ("Mira Volt", "Norland")]
    parquet_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(warehouse.root).rglob("part-*.parquet")
        ]
    )
    assert "Mira Volt" in parquet_contents and not re.search(
        "Tor Ek|Old Name|'555'", parquet_contents
    )


def test_archiving_preserves_all_rows_and_current_records(spark, odd_shop, warehouse):
    populate_warehouse(warehouse, odd_shop)
    recent_files = warehouse.raw(ORDERS, MARCH_18).inputFiles()
    assert (
        run_with_interruptions(lambda: archive_before(warehouse, MARCH_18), [1, 3, 99])
        == 2
    )
    with stopped_after(0):
        archive_before(warehouse, MARCH_18)
        with pytest.raises(ArchivedRowsError):
            roll_back_day(warehouse, MARCH_18)
    for feed in FEEDS:
        source_df = Dataset(spark, odd_shop).raw(feed)
        retained_df = warehouse.raw(feed)
        assert rows(
            retained_df.union(warehouse.table(f"archive.{feed.name}").read())
        ) == rows(source_df)
        assert rows(get_current_records(retained_df, feed)) == rows(
            get_current_records(source_df, feed)
        )
    assert warehouse.raw(ORDERS, MARCH_18).inputFiles() == recent_files
