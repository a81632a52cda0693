"""Tests for batch job outputs, table registration, reports, reruns and recovery from interruptions."""

from datetime import date
from itertools import repeat

import pytest

from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.functions.days import loaded_before
from tallyhouse.jobs import gold, silver, versions
from tallyhouse.jobs.backfill import OutOfOrderError, backfill
from tallyhouse.jobs.incremental import refresh_customer_totals
from tallyhouse.jobs.quarantine import quarantine_orders
from tallyhouse.plans.lines import current_lines
from tallyhouse.plans.marts import BY_CATEGORY, BY_CUSTOMER, BY_YEAR
from tallyhouse.plans.masters import customer_master, product_catalog
from tallyhouse.sources.dataset import Dataset, HistorySnapshot
from tallyhouse.storage import warehouse as tables
from tallyhouse.storage.upsert import AmbiguousMatchError
from tallyhouse.storage.warehouse import Warehouse
from tests.builders import (
    march_timestamp,
    make_customer,
    make_order,
    product,
    raw_table,
    write_dataset,
)
from tests.comparing import (
    assert_same_rows,
    rows,
    run_sql,
    run_reference_sql,
    collect_table_rows,
)
from tests.stopping import SimulatedInterruption, run_with_interruptions, stopped_after

MARCH_17, MARCH_18, MARCH_19 = (date(2024, 3, day) for day in (17, 18, 19))


@pytest.fixture
def dataset_of(spark, tmp_path):
    return lambda **records: Dataset(
        spark, write_dataset(tmp_path / "dataset", **records)
    )


def test_daily_jobs_report_null_ids_and_register_their_tables(
    spark, warehouse, dataset_of
):
    dataset = dataset_of(
        orders=[
            make_order(1),
            make_order(None),
            make_order(None),
            make_order(None, march_timestamp(17)),
        ],
        customers=[make_customer("C1"), make_customer(None)],
        products=[product("P1")],
    )
    reports = silver.load_day(dataset, warehouse, run_time=march_timestamp(25))
    assert [(report.table, report.null_key_rows) for report in reports] == [
        ("silver.customers_master", 1),
        ("silver.products_master", 0),
        ("silver.enriched_orders", 2),
    ]
    facts = spark.sql(
        "SELECT row_id, customer_name, category, _processing_date FROM silver.enriched_orders"
    )
    assert rows(facts) == [(1, "Mira Volt", "Garden", march_timestamp(25))]


def test_daily_load_is_idempotent_except_for_products_with_null_state(
    warehouse, dataset_of
):
    dataset = dataset_of(
        customers=[make_customer("C1")],
        products=[product("P1"), product("P1", state=None)],
    )
    for _ in range(2):
        silver.load_customers(dataset, warehouse, run_time=march_timestamp(18))
        silver.load_products(
            dataset, warehouse, run_time=march_timestamp(18), null_safe=True
        )
    assert collect_table_rows(warehouse, tables.CUSTOMERS_MASTER, "customer_id") == [
        ("C1",)
    ]
    assert collect_table_rows(warehouse, tables.PRODUCTS_MASTER, "state") == [
        (None,),
        ("East",),
    ]
    silver.load_products(dataset, warehouse, run_time=march_timestamp(18))
    assert collect_table_rows(warehouse, tables.PRODUCTS_MASTER, "state") == [
        (None,),
        (None,),
        ("East",),
    ]


def test_seeding_matches_replayed_daily_loads(spark, odd_shop, warehouse):
    dataset = Dataset(spark, odd_shop)
    replayed_warehouse = Warehouse.temporary(spark)
    backfill(dataset, replayed_warehouse, last_day=MARCH_18)
    silver.seed_customers(dataset, warehouse, before=MARCH_19)
    silver.seed_products(dataset, warehouse, before=MARCH_19)
    for table in (tables.CUSTOMERS_MASTER, tables.PRODUCTS_MASTER):
        assert collect_table_rows(warehouse, table) == collect_table_rows(
            replayed_warehouse, table
        )


@pytest.mark.parametrize("whole_masters, name", [(False, None), (True, "Mira Volt")])
def test_master_rows_from_earlier_runs_are_joined_only_with_whole_masters(
    warehouse, dataset_of, whole_masters, name
):
    dataset = dataset_of(
        orders=[make_order(1)], customers=[make_customer("C1", march_timestamp(17))]
    )
    silver.load_day(dataset, warehouse, MARCH_17, march_timestamp(17))
    silver.load_orders(
        dataset, warehouse, MARCH_18, march_timestamp(18), whole_masters=whole_masters
    )
    assert collect_table_rows(
        warehouse, tables.ENRICHED_ORDERS, "row_id", "customer_name"
    ) == [(1, name)]


def test_ambiguous_order_rows_are_quarantined_once_despite_interrupted_merge(
    warehouse, dataset_of
):
    first_batch = [
        make_order(1, order_id="A"),
        make_order(2, order_id="A"),
        make_order(3, order_id="B"),
    ]
    second_batch = [
        make_order(4, march_timestamp(19), order_id="A"),
        make_order(5, march_timestamp(19), order_id="B"),
        make_order(6, march_timestamp(19), order_id="B"),
    ]
    dataset = dataset_of(orders=first_batch + second_batch)
    silver.load_day(dataset, warehouse, MARCH_18, march_timestamp(18))
    with stopped_after(1), pytest.raises(SimulatedInterruption):
        silver.load_orders(dataset, warehouse, MARCH_19, march_timestamp(19))
    assert collect_table_rows(warehouse, tables.ENRICHED_ORDERS, "row_id") == [
        (1,),
        (2,),
        (3,),
    ]

    silver.load_orders(dataset, warehouse, MARCH_19, march_timestamp(19))
    assert collect_table_rows(warehouse, tables.ENRICHED_ORDERS, "row_id") == [
        (3,),
        (4,),
        (4,),
    ]
    assert collect_table_rows(
        warehouse, tables.AMBIGUOUS_ORDER_ROWS, "row_id", "batch_day"
    ) == [(5, MARCH_19), (6, MARCH_19)]


def test_upsert_rejects_multiple_source_rows_for_an_existing_line(
    warehouse, dataset_of
):
    dataset = dataset_of(orders=[make_order(1)], products=[product("P1")])
    orders = dataset.raw(ORDERS)
    customers = customer_master(dataset.raw(CUSTOMERS))
    catalog = product_catalog(dataset.raw(PRODUCTS))
    silver.upsert_lines(orders, customers, catalog, warehouse)
    with pytest.raises(AmbiguousMatchError):
        silver.upsert_lines(orders, customers, catalog.union(catalog), warehouse)
    assert collect_table_rows(warehouse, tables.ORDER_LINES, "row_id") == [(1,)]


def test_duplicate_na_keys_fail_upsert_but_not_rebuild(warehouse, dataset_of):
    dataset = dataset_of(
        orders=[make_order(1), make_order(2, product_id="unknown", profit="2")],
        customers=[make_customer("C1")],
        products=[product("P1", category=None)],
    )
    silver.full_load(dataset, warehouse)
    gold.refresh_marts(warehouse)
    with pytest.raises(AmbiguousMatchError):
        gold.refresh_mart(warehouse, BY_CATEGORY)
    assert collect_table_rows(warehouse, BY_CATEGORY.table) == [
        ("NA", 1.0),
        ("NA", 2.0),
    ]

    lines = current_lines(dataset.raw(ORDERS))
    catalog = product_catalog(dataset.raw(PRODUCTS))
    gold.rebuild_marts(
        lines, catalog, warehouse, customer_master(dataset.raw(CUSTOMERS))
    )
    assert collect_table_rows(warehouse, BY_CATEGORY.table) == [("NA", 3.0, 2)]
    assert rows(gold.report(warehouse, "customer")) == [("C1", "Mira Volt", 3.0)]
    gold.refresh_mart(warehouse, BY_CUSTOMER)
    assert collect_table_rows(warehouse, BY_CUSTOMER.table) == [
        ("C1", "Mira Volt", 3.0)
    ]


def test_verify_marts_detects_discrepancies_after_upserts(spark, warehouse, dataset_of):
    first_batch = [
        make_order(1),
        make_order(2, customer_id=None, profit="2"),
        make_order(3, customer_id="C3"),
    ]
    dataset = dataset_of(orders=first_batch, products=[product("P1")])
    silver.full_load(dataset, warehouse)
    gold.refresh_marts(warehouse)
    gold.refresh_mart(warehouse, BY_CUSTOMER)

    corrections = [
        make_order(1, march_timestamp(19), customer_id="C2", profit="0.5"),
        make_order(3, march_timestamp(19), customer_id="C3", profit="1.5"),
    ]
    lines = current_lines(
        spark.createDataFrame(raw_table(ORDERS, first_batch + corrections))
    )
    assert rows(
        gold.verify_marts(lines, product_catalog(dataset.raw(PRODUCTS)), warehouse)
    ) == [
        ("customer", None, "repeated", 4.0, 2.0, 2.0),
        ("customer", "C1", "stale", 1.0, None, 1.0),
        ("customer", "C2", "missing", None, 0.5, -0.5),
        ("customer", "C3", "misstated", 1.0, 1.5, -0.5),
    ]


def test_backfill_interrupted_at_every_step_matches_uninterrupted_run(
    spark, odd_shop, warehouse
):
    dataset = Dataset(spark, odd_shop)
    baseline_warehouse = Warehouse.temporary(spark)
    day_count = backfill(dataset, baseline_warehouse, MARCH_17, MARCH_18).count()
    interruption_count = run_with_interruptions(
        lambda: backfill(dataset, warehouse, MARCH_17, MARCH_18), repeat(1, 20)
    )
    assert (day_count, interruption_count + 1) == (2, 2 * len(warehouse.tables()))
    assert [rows(table.read()) for table in warehouse.tables()] == [
        rows(table.read()) for table in baseline_warehouse.tables()
    ]


def test_backfill_resumes_after_last_completed_day(spark, odd_shop, warehouse):
    dataset = Dataset(spark, odd_shop)
    backfill(dataset, warehouse, last_day=MARCH_17)
    assert_same_rows(
        backfill(dataset, warehouse),
        run_reference_sql(odd_shop, "backfill_with_restart"),
    )
    lines, totals = (
        rows(run_reference_sql(odd_shop, name))
        for name in ("current_order_lines", "gold_full_refresh")
    )
    assert (
        collect_table_rows(
            warehouse, tables.ORDER_LINES, *ORDERS.columns, LOAD_TIMESTAMP_COLUMN
        )
        == lines
    )
    yearly_totals = [
        (key and int(key), profit) for mart, key, _, profit in totals if mart == "year"
    ]
    assert collect_table_rows(warehouse, BY_YEAR.table) == rows(yearly_totals)
    with stopped_after(0):
        backfill(dataset, warehouse)


def test_backfill_rejects_out_of_order_days(warehouse, dataset_of):
    dataset = dataset_of(
        orders=[make_order(1, march_timestamp(17)), make_order(1, profit="2")]
    )
    backfill(dataset, warehouse, first_day=MARCH_18)
    with pytest.raises(OutOfOrderError, match="2024-03-17"):
        backfill(dataset, warehouse)
    assert collect_table_rows(warehouse, tables.BACKFILLED_DAYS) == [
        (MARCH_18, 0, 0, 1, 2.0)
    ]


@pytest.mark.parametrize(
    "store, name",
    [
        (versions.store_customer_history, "customer_history"),
        (versions.store_product_history, "product_history"),
    ],
)
def test_incremental_version_history_matches_full_rebuild(
    spark, odd_shop, warehouse, store, name
):
    dataset = Dataset(spark, odd_shop)
    store(HistorySnapshot(dataset, MARCH_18), warehouse)
    for _ in range(2):
        store(dataset, warehouse, first_day=MARCH_18)
        assert_same_rows(
            warehouse.table(f"silver.{name}").read(), run_reference_sql(odd_shop, name)
        )


@pytest.mark.parametrize("changes", [0, 1])
def test_incremental_totals_handle_interruption_and_replayed_rows(
    spark, odd_shop, warehouse, changes
):
    orders = Dataset(spark, odd_shop).raw(ORDERS)
    columns = ["year", "customer_id", "line_count", "profit"]
    refresh_customer_totals(orders.filter(~loaded_before(MARCH_19)), warehouse)
    initial_totals = collect_table_rows(warehouse, tables.PROFIT_BY_YEAR_CUSTOMER)
    with stopped_after(changes), pytest.raises(SimulatedInterruption):
        refresh_customer_totals(orders.filter(loaded_before(MARCH_18)), warehouse)
    assert (
        collect_table_rows(warehouse, tables.PROFIT_BY_YEAR_CUSTOMER) == initial_totals
    )

    expected = rows(
        run_reference_sql(odd_shop, "gold_incremental_refresh").select(columns)
    )
    for _ in range(2):
        refresh_customer_totals(orders, warehouse)
        assert (
            collect_table_rows(warehouse, tables.PROFIT_BY_YEAR_CUSTOMER, *columns)
            == expected
        )


@pytest.mark.parametrize("wild", [1e22, 1e26, -1e300])
def test_totals_include_extreme_amount_and_are_exact_after_correction(
    spark, warehouse, wild
):
    steps = [
        ([make_order(1, profit="0.01"), make_order(2, profit=str(wild))], wild),
        ([make_order(2, march_timestamp(19), profit="0.02")], 0.03),
    ]
    for batch, expected_total in steps:
        refresh_customer_totals(
            spark.createDataFrame(raw_table(ORDERS, batch)), warehouse
        )
        assert collect_table_rows(
            warehouse, tables.PROFIT_BY_YEAR_CUSTOMER, "line_count", "profit"
        ) == [(2, expected_total)]


def test_fills_late_arriving_attributes_without_overwriting_existing_values(
    warehouse, dataset_of
):
    dataset = dataset_of(
        orders=[
            make_order(1, march_timestamp(16)),
            make_order(2, march_timestamp(17)),
            make_order(3, march_timestamp(18), product_id="P2"),
            make_order(4, march_timestamp(19)),
        ],
        customers=[
            make_customer("C1", march_timestamp(17, 23), country="Then"),
            make_customer("C1", march_timestamp(19), country="Now"),
        ],
        products=[
            product("P1", march_timestamp(15), state="B", category="First"),
            product("P1", march_timestamp(17), state="C", category="Other state"),
            product("P1", march_timestamp(19), state="A", category="Least"),
        ],
    )
    versions.store_lines_as_loaded(dataset, warehouse)
    unchanged_rows = [(2, "Then", "First"), (3, "Then", None), (4, "Now", "Least")]
    assert collect_table_rows(
        warehouse, tables.LINES_AS_LOADED, "row_id", "country", "category"
    ) == [(1, None, "First"), *unchanged_rows]

    masters = customer_master(dataset.raw(CUSTOMERS)), product_catalog(
        dataset.raw(PRODUCTS)
    )
    assert [
        versions.fill_late_attributes(*masters, warehouse).count() for _ in range(2)
    ] == [1, 0]
    assert collect_table_rows(
        warehouse, tables.LINES_AS_LOADED, "row_id", "country", "category"
    ) == [(1, "Now", "First"), *unchanged_rows]


def test_quarantined_and_passed_rows_reconcile_with_input(spark, odd_shop, warehouse):
    counts = quarantine_orders(Dataset(spark, odd_shop).raw(ORDERS), warehouse)
    failed_rows = collect_table_rows(warehouse, tables.FAILED_ORDER_ROWS)
    all_rows = collect_table_rows(warehouse, tables.PASSED_ORDER_ROWS) + [
        row[:-1] for row in failed_rows
    ]
    assert rows(all_rows) == rows(run_sql(odd_shop, "FROM bronze_orders"))
    rules = ["null_row_id", "bad_order_date", "bad_ship_date", "bad_profit"]
    assert counts == {
        rule: sum(rule in row[-1] for row in failed_rows) for rule in rules
    }


def test_revalidating_a_day_overwrites_only_that_day(spark, warehouse):
    for batch in (
        [
            make_order(1, march_timestamp(17), profit="?"),
            make_order(2, march_timestamp(17)),
            make_order(3, profit="?"),
        ],
        [make_order(3)],
    ):
        counts = quarantine_orders(
            spark.createDataFrame(raw_table(ORDERS, batch)), warehouse
        )
    assert collect_table_rows(warehouse, tables.FAILED_ORDER_ROWS, "row_id") == [(1,)]
    assert collect_table_rows(warehouse, tables.PASSED_ORDER_ROWS, "row_id") == [
        (2,),
        (3,),
    ]
    assert counts == {}
