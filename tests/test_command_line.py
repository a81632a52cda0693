"""End-to-end tests for every CLI command, invoked as a scheduler would invoke it."""

import shlex

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.plans.marts import BY_CATEGORY, BY_YEAR
from tallyhouse.queries.index import all_queries
from tallyhouse.storage import warehouse as tables
from tests.builders import (
    march_timestamp,
    make_customer,
    make_order,
    product,
    make_workbook,
    write_dataset,
    write_landing_folder,
)
from tests.comparing import rows, collect_table_rows
from tests.odd_files import VALID_CUSTOMERS, VALID_ORDERS, VALID_PRODUCTS


@pytest.fixture
def call(warehouse):
    return lambda command: cli.main(
        [*shlex.split(command), "--warehouse", warehouse.root]
    )


@pytest.fixture
def result_of(call, tmp_path_factory):
    def run(command):
        output = tmp_path_factory.mktemp("result") / "rows"
        call(f"{command} --output {output}")
        return rows(pq.read_table(output))

    return run


@pytest.fixture
def landing(tmp_path):
    files = {
        "order/a.json": VALID_ORDERS,
        "customer/a.XLSX": VALID_CUSTOMERS,
        "product/march/a.csv": VALID_PRODUCTS,
    }
    return write_landing_folder(tmp_path / "landing", files)


@pytest.fixture
def raw(tmp_path):
    """Write two daily batches; the second has a corrected order line and a late-arriving customer."""
    orders = [
        make_order(1, march_timestamp(17)),
        make_order(2, march_timestamp(17)),
        make_order(2, profit="5"),
        make_order(None),
    ]
    return write_dataset(
        tmp_path / "raw",
        orders,
        [make_customer("C1")],
        [product("P1", march_timestamp(17)), product("P1")],
    )


def test_run_populates_all_layers_and_can_be_rerun(
    spark, call, result_of, landing, warehouse
):
    for day in (20, 21):
        call(f"run --landing {landing} --run-time 2024-03-{day}T12:00")
        assert collect_table_rows(warehouse, BY_CATEGORY.table) == [
            ("Garden", 1.5),
            ("NA", -100.0),
            ("NA", 2.01),
            ("Studio", 1.5),
        ]
    assert result_of("report year") == [(None, -97.99), (2023, 3.0)]
    assert rows(
        spark.sql(
            f"SELECT DISTINCT {LOAD_TIMESTAMP_COLUMN} FROM silver.enriched_orders"
        )
    ) == [(march_timestamp(21),)]
    with pytest.raises(SystemExit, match="several new rows match.*'category': 'NA'"):
        call("profit --mart category")
    layers = [table.name.partition(".")[0] for table in warehouse.tables()]
    assert [layers.count(layer) for layer in ("bronze", "silver", "gold")] == [3, 3, 4]


def test_daily_jobs_run_individually(call, result_of, raw, warehouse):
    call(f"daily --raw {raw} --day 2024-03-17")
    for job in ("customers", "products --null-safe", "orders --whole-masters", "lines"):
        call(f"{job} --raw {raw}")
    facts = collect_table_rows(
        warehouse, tables.ENRICHED_ORDERS, "row_id", "profit", "customer_name"
    )
    assert facts == [(1, 1.0, None), (2, 5.0, "Mira Volt")]
    assert collect_table_rows(warehouse, tables.ORDER_LINES, "row_id", "category") == [
        (2, "Garden")
    ]

    call("profit --mart year")
    assert (
        collect_table_rows(warehouse, BY_YEAR.table) == [(2023, 6.0)]
        and not warehouse.table(BY_CATEGORY.table).exists
    )
    call("profit --replace")
    assert result_of(f"verify-profit --raw {raw}") == []


@pytest.mark.parametrize(
    "job, table, columns, expected",
    [
        (
            "full-load",
            tables.ENRICHED_ORDERS,
            ["row_id", "country"],
            [(1, "Norland"), (2, "Norland")],
        ),
        ("rebuild-profit", BY_YEAR.table, [], [(2023, 6.0, 2)]),
        (
            "update-profit",
            tables.PROFIT_BY_YEAR_CUSTOMER,
            ["customer_id", "profit"],
            [("C1", 5.0)],
        ),
        (
            "backfill --last-day 2024-03-17",
            tables.BACKFILLED_DAYS,
            ["line_count", "profit"],
            [(2, 2.0)],
        ),
        ("quarantine", tables.FAILED_ORDER_ROWS, ["reasons"], [("null_row_id",)]),
        (
            "customer-history",
            tables.CUSTOMER_HISTORY,
            ["customer_id", "version_number"],
            [("C1", 1)],
        ),
        (
            "product-history",
            tables.PRODUCT_HISTORY,
            ["product_id", "version_number"],
            [("P1", 1)],
        ),
        ("customer-identities", tables.CUSTOMER_IDENTITIES, [], [("C1", "C1", 1)]),
        ("stream-accepted", tables.ACCEPTED_ORDER_ROWS, ["row_id"], [(1,), (2,), (2,)]),
        (
            "stream-quality",
            tables.HOURLY_QUALITY,
            ["row_count", "null_id_rows"],
            [(2, 0), (2, 1)],
        ),
        ("stream-customers", tables.LIVE_CUSTOMERS, ["customer_id"], [("C1",)]),
        (
            "stream-orders",
            tables.LIVE_ORDER_LINES,
            ["row_id", "profit"],
            [(1, 1.0), (2, 5.0)],
        ),
        (
            "stream-same-day",
            tables.SAME_DAY_ORDERS,
            ["row_id", "country"],
            [(1, None), (2, None), (2, "Norland")],
        ),
        (
            "stream-profit",
            tables.PROFIT_BY_YEAR_CATEGORY,
            ["category", "profit"],
            [("Garden", 6.0)],
        ),
    ],
)
def test_job_on_raw_tables_writes_its_target_table(
    call, raw, warehouse, job, table, columns, expected
):
    call(f"{job} --raw {raw}")
    assert collect_table_rows(warehouse, table, *columns) == expected


def test_fills_late_arriving_customer_attributes(call, result_of, raw):
    call(f"lines-as-loaded --raw {raw}")
    assert result_of(f"fill-late --raw {raw}") == [
        (1, march_timestamp(17).date(), "Mira Volt", "Norland", None, None)
    ]


def test_batch_and_streaming_ingestion_share_one_raw_history(
    call, landing, warehouse, capsys
):
    call(f"ingest customers --landing {landing} --run-time now")
    call(f"stream-files customers --landing {landing}")
    assert rows(warehouse.raw(CUSTOMERS).select("customer_id")) == rows(
        [(None,), ("C1",), ("C2",)] * 2
    )
    cli.main(["query", "clean_customer_names", "--data", warehouse.root])
    assert capsys.readouterr().out.count("MiraVolt") == 2


def test_ingest_options(call, landing, warehouse, tmp_path):
    for _ in range(2):
        call(f"ingest products --landing {landing} --replace-days --backslash-quoting")
    assert rows(
        warehouse.raw(PRODUCTS).filter("category = 'Garden'").select("state")
    ) == [(' wide"',)]

    extra_columns_landing = write_landing_folder(
        tmp_path / "wider",
        {"order/a.json": '[{"Row ID": 1, "Tax 1": 2, "Tax 2": 0.5}]'},
    )
    call(
        f"ingest orders --landing {extra_columns_landing} --infer-columns --keep-digits"
    )
    assert rows(warehouse.raw(ORDERS).select("row_id", "tax_1", "tax_2")) == [
        (1, 2, 0.5)
    ]


def test_inferred_columns_propagate_to_master_and_fact_tables(
    call, warehouse, tmp_path
):
    files = {
        "order/a.json": '[{"Row ID": 1, "Customer ID": "C1", "Product ID": "P1", "Profit": 2, "Sales": 9.5}]',
        "customer/a.xlsx": make_workbook(
            [["Customer ID", "Postal Code"], ["C1", 1234]]
        ),
        "product/a.csv": "Product ID,Category,Price per box\nP1,Garden,3",
    }
    call(
        f"run --landing {write_landing_folder(tmp_path / 'wider', files)} --infer-columns"
    )
    assert collect_table_rows(warehouse, tables.CUSTOMERS_MASTER, "postal_code") == [
        ("1234",)
    ]
    assert collect_table_rows(warehouse, tables.PRODUCTS_MASTER, "price_per_box") == [
        ("3",)
    ]
    assert collect_table_rows(
        warehouse, tables.ENRICHED_ORDERS, "category", "sales"
    ) == [("Garden", 9.5)]


def test_warehouse_maintenance_commands(call, result_of, landing, warehouse, capsys):
    call(
        f"next-day --files {landing}/order/a.json --table silver.order_lines=testing.facts"
    )
    call(f"next-day --landing {landing}")
    assert collect_table_rows(warehouse, tables.ORDER_LINES, "row_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert (
        warehouse.spark.table("testing.facts").count()
        == warehouse.raw(ORDERS).count() - 2
        == 3
    )

    call("erase --cutoff 2024-01-01")
    assert collect_table_rows(
        warehouse, tables.CUSTOMERS_MASTER, "customer_id", "customer_name"
    ) == [("C1", None), ("C2", "NA")]
    assert capsys.readouterr().out == ""
    counts = result_of("archive --cutoff 9999-01-01")
    assert {row[0]: row[2:] for row in counts} == {
        "customers": (2, 1),
        "orders": (3, 2),
        "products": (5, 2),
    }
    assert result_of(f"withdraw {counts[0][1]}") == [
        (1, "removed"),
        (2, "removed"),
        (3, "removed"),
    ]


def test_missing_table_error_includes_table_path(call):
    with pytest.raises(SystemExit, match="no table .*gold/profit_by_year"):
        call("report year")


def test_compact_register_and_unused_paths_commands(spark, call, warehouse, capsys):
    for row_count in (1, 2):
        warehouse.table("gold.numbers").replace(spark.range(row_count))
    call("compact")
    call("register --prefix other_")
    assert rows(spark.table("other_gold.numbers")) == [(0,), (1,)]
    call("unused-paths")
    assert [
        path.rpartition("/")[2][:8] for path in capsys.readouterr().out.split()
    ] == ["00000001"] * 2


def test_lists_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(descriptions.values())
