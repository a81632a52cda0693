"""Query tests on small datasets, with expected results calculated by hand, independently of the reference SQL."""

from datetime import date

import pytest

from tallyhouse.queries import analytics, audits, silver
from tests.builders import (
    march_timestamp,
    make_customer,
    make_order,
    product,
    write_dataset,
)
from tests.comparing import rows

MARCH_17, MARCH_18, MARCH_19 = (date(2024, 3, day) for day in (17, 18, 19))
# A correction moves line 1 to another year, line 2 is duplicated, line 3 is new, and one row has a null ID.
TWO_DAY_ORDERS = [
    make_order(1, march_timestamp(17), order_date="1/2/2022", profit="10"),
    make_order(2, march_timestamp(17), profit="3"),
    make_order(2, march_timestamp(17), profit="3"),
    make_order(1, march_timestamp(18), profit="7"),
    make_order(3, march_timestamp(18), profit="?"),
    make_order(None, march_timestamp(18), profit="100"),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **records: rows(
        query(spark, write_dataset(tmp_path, **records))
    )


def test_profit_restatements(run):
    assert run(audits.profit_restatements, orders=TWO_DAY_ORDERS) == [
        (MARCH_17, 2022, 1, 10.0, 10.0, 0.0),
        (MARCH_17, 2023, 1, 3.0, 3.0, 0.0),
        (MARCH_18, 2022, 0, 0.0, 0.0, -10.0),
        (MARCH_18, 2023, 3, 10.0, 0.0, 7.0),
    ]


def test_layer_reconciliation(run):
    assert run(
        audits.layer_reconciliation,
        orders=TWO_DAY_ORDERS,
        products=[product("P1"), product("P1", state="West")],
    ) == [
        ("distinct", 2022, 1, 0, 10.0),
        ("distinct", 2023, 3, 1, 10.0),
        ("joined", 2023, 6, 2, 20.0),
        ("keyed", 2022, 1, 0, 10.0),
        ("keyed", 2023, 4, 1, 13.0),
        ("latest", 2023, 3, 1, 10.0),
        ("raw", 2022, 1, 0, 10.0),
        ("raw", 2023, 5, 1, 113.0),
    ]


def test_order_line_corrections(run):
    actual = run(audits.order_line_corrections, orders=TWO_DAY_ORDERS)
    assert [row for row in actual if row[3]] == [
        (MARCH_18, "order_date", 1, 1),
        (MARCH_18, "profit", 1, 1),
    ]
    assert len(actual) == 10


def test_orphan_order_keys(run):
    orders = [
        make_order(1),
        make_order(2, customer_id=" c1"),
        make_order(3, customer_id=" c1", product_id="P9", profit="2.5"),
    ]
    assert run(
        audits.orphan_order_keys,
        orders=orders,
        customers=[make_customer("C1")],
        products=[product("P1")],
    ) == [
        ("customer_id", " c1", 2, 3.5, "C1"),
        ("product_id", "P9", 1, 2.5, None),
    ]


def test_same_day_lookup_loss(run):
    orders = [
        make_order(n, customer_id=customer_id, profit=str(2**n))
        for n, customer_id in enumerate(["C1", "C2", "C3", "C4", None])
    ]
    customers = [
        make_customer("C1"),
        make_customer("C2", march_timestamp(17)),
        make_customer("C2", march_timestamp(19)),
        make_customer("C3", march_timestamp(19)),
    ]
    assert run(
        audits.same_day_lookup_loss,
        orders=orders,
        customers=customers,
        products=[product("P1")],
    ) == [
        (MARCH_18, "customer_id", "earlier", 1, 2.0),
        (MARCH_18, "customer_id", "later", 1, 4.0),
        (MARCH_18, "customer_id", "never", 1, 8.0),
        (MARCH_18, "customer_id", "null_id", 1, 16.0),
        (MARCH_18, "customer_id", "same_day", 1, 1.0),
        (MARCH_18, "product_id", "same_day", 5, 31.0),
    ]


def test_stale_master_records(run):
    customers = [
        make_customer("C1", march_timestamp(17)),
        make_customer("C2", march_timestamp(17)),
        make_customer("C2", march_timestamp(19)),
        make_customer("C3", march_timestamp(18)),
    ]
    assert run(
        audits.stale_master_records,
        orders=TWO_DAY_ORDERS,
        customers=customers,
        products=[product("P1", march_timestamp(17))],
    ) == [
        ("customer_id", "C1", MARCH_17, 2, 2, 7.0),
        ("customer_id", "C3", MARCH_18, 1, 0, None),
    ]


def test_daily_master_changes_include_days_without_feed_data(run):
    products = [
        product("P1", march_timestamp(17)),
        product("P2", march_timestamp(17)),
        product("P1", category="Studio"),
        product("P2"),
    ]
    records = {
        "orders": [make_order(1, march_timestamp(19))],
        "customers": [make_customer("C1", march_timestamp(17))],
        "products": products,
    }
    assert run(audits.daily_master_changes, **records) == [
        ("customers", MARCH_17, 1, 0, 0, 0),
        ("customers", MARCH_18, 0, 0, 0, 1),
        ("customers", MARCH_19, 0, 0, 0, 1),
        ("products", MARCH_17, 2, 0, 0, 0),
        ("products", MARCH_18, 0, 1, 1, 0),
        ("products", MARCH_19, 0, 0, 0, 2),
    ]


def test_keyless_order_matches(run):
    keyed_orders = [
        make_order(1, order_id="A", product_id=None),
        make_order(2, order_id=None),
    ]
    null_key_orders = [{**row, "row_id": None} for row in keyed_orders] + [
        make_order(None, order_id="A"),
        make_order(None, order_id="B"),
    ]
    assert run(audits.keyless_order_matches, orders=keyed_orders + null_key_orders) == [
        (None, "P1", 1, 1.0, "missing_order", None),
        ("A", None, 1, 1.0, "known_line", 1),
        ("A", "P1", 1, 1.0, "missing_line", None),
        ("B", "P1", 1, 1.0, "missing_order", None),
    ]


def test_recover_order_dates(run):
    raw_dates = ["2023-09-03", "9/25/2023", "31/31/2023"]
    orders = [
        *(make_order(n, order_date=raw_date) for n, raw_date in enumerate(raw_dates)),
        make_order(7),
    ]
    assert run(
        audits.recover_order_dates,
        orders=[*orders, make_order(8, order_id="O-7", order_date=None)],
    ) == [
        (0, "O-0", raw_dates[0], date(2023, 9, 3), "other_notation"),
        (1, "O-1", raw_dates[1], date(2023, 9, 25), "month_first"),
        (2, "O-2", raw_dates[2], None, "lost"),
        (8, "O-7", None, date(2023, 2, 1), "same_order"),
    ]


def test_recover_line_profits(run):
    orders = [
        make_order(n, profit=raw_profit)
        for n, raw_profit in enumerate(["$1.20", "(6.06)", "3,50", "n/a", None, "4"])
    ]
    assert run(
        audits.recover_line_profits,
        orders=[*orders, make_order(3, march_timestamp(17), profit="8")],
    ) == [
        (0, "$1.20", 1.2, "other_notation"),
        (1, "(6.06)", -6.06, "other_notation"),
        (2, "3,50", 3.5, "other_notation"),
        (3, "n/a", 8.0, "other_version"),
        (4, None, None, "lost"),
    ]


def test_profit_bridge_by_category(run):
    prior_year_orders = [
        make_order(1, quantity=2, profit="10"),
        make_order(2, product_id="P2", quantity=1, profit="4"),
    ]
    current_year_orders = [
        make_order(3, quantity=3, profit="12"),
        make_order(4, product_id="P3", quantity=1, profit="6"),
    ]
    orders = [
        {**row, "order_date": "1/2/2022"} for row in prior_year_orders
    ] + current_year_orders
    actual = run(
        analytics.profit_bridge_by_category,
        orders=orders,
        products=map(product, ["P1", "P2", "P3"]),
    )
    assert actual == [("Garden", 2023, 14.0, 5.0, -3.0, 6.0, -4.0, 18.0)]


def test_profit_by_discount(run):
    sales = [(0.0, "5"), (0.2, "3"), (0.2, "-1"), (0.2, None), (1.5, "9")]
    orders = [
        make_order(n, quantity=2, price=10.0, discount=discount, profit=profit)
        for n, (discount, profit) in enumerate(sales)
    ]
    assert run(
        analytics.profit_by_discount, orders=orders, products=[product("P1")]
    ) == [
        ("Pots", 0, 1, 0, 20.0, 5.0, 0.25),
        ("Pots", 20, 2, 1, 40.0, 2.0, 0.05),
    ]


def test_repaired_products_master(run):
    misaligned_record = product(
        "P1", product_name='"Rack 2"" x 2', state=' wide"', unit_price="East"
    )
    actual = run(
        silver.repaired_products_master,
        products=[
            product("P1", march_timestamp(17), unit_price="1.50"),
            misaligned_record,
        ],
    )
    assert actual == [
        ("P1", "Garden", "Pots", 'Rack 2" x 2, wide', "East", None, march_timestamp(18))
    ]
