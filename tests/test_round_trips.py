"""Round-trip tests that write random synthetic edge-case strings to each file format and load them back."""

import json
import random

import pytest

from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tallyhouse.functions.cleaning import clean_product_name
from tallyhouse.queries import bronze
from tests.builders import make_workbook, write_dataset
from tests.comparing import rows

TEXT_FRAGMENTS = [
    "a",
    "7",
    " ",
    "\t",
    ",",
    '"',
    '"',
    "'",
    "\\",
    "#",
    "{",
    "}",
    "]",
    ":",
    "<",
    "&",
    "é",
    "\U0001f600",
    "null",
]
INVISIBLE_CHARS = ["\x00", "\x0b", "\x85", "\u2028", "\ufeff"]


@pytest.fixture
def draw():
    return random.Random(11)


def generate_random_records(rng, num_columns, fragments):
    return [
        [
            "".join(rng.choices(fragments, k=rng.randint(0, 4)))
            for _ in range(num_columns)
        ]
        for _ in range(2000)
    ]


def split_into_batches(records):
    return [records[start : start + 100] for start in range(0, len(records), 100)]


def replace_empty_strings_with_nulls(records):
    return rows([[value or None for value in record] for record in records])


def test_csv_round_trip(spark, tmp_path, draw):
    def format_field(value):
        needs_quotes = set(value) & set(',"\r') or draw.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def to_csv(records):
        return "".join(
            ",".join(map(format_field, record)) + draw.choice(["\n", "\r\n", "\n\n"])
            for record in records
        )

    records = generate_random_records(
        draw, len(PRODUCTS.columns), [*TEXT_FRAGMENTS, *INVISIBLE_CHARS, "\r"]
    )
    folder = write_dataset(
        tmp_path,
        files={
            PRODUCTS: [
                to_csv([PRODUCTS.columns, *batch])
                for batch in split_into_batches(records)
            ]
        },
    )
    loaded_df = bronze.bronze_products_ingest(spark, folder).withColumn(
        "product_name", clean_product_name("product_name")
    )
    assert rows(
        loaded_df.select(*PRODUCTS.columns)
    ) == replace_empty_strings_with_nulls(records)


def test_json_round_trip(spark, tmp_path, draw):
    def to_json(records):
        objects = [
            dict(draw.sample(list(zip(columns, record)), len(columns)))
            for record in records
        ]
        return json.dumps(
            objects, indent=draw.choice([None, 2]), ensure_ascii=draw.random() < 0.5
        )

    columns = [name for name, dtype in ORDERS.types.items() if dtype == "string"]
    records = generate_random_records(
        draw, len(columns), [*TEXT_FRAGMENTS, *INVISIBLE_CHARS, "\r", "\n"]
    )
    folder = write_dataset(
        tmp_path,
        files={ORDERS: [to_json(batch) for batch in split_into_batches(records)]},
    )
    assert rows(bronze.bronze_orders_ingest(spark, folder).select(*columns)) == rows(
        records
    )


def test_workbook_round_trip(spark, tmp_path, draw):
    records = generate_random_records(
        draw, len(CUSTOMERS.columns), [*TEXT_FRAGMENTS, "\n"]
    )
    files = [
        make_workbook([CUSTOMERS.columns, *batch], shared=draw.random() < 0.5)
        for batch in split_into_batches(records)
    ]
    loaded_df = bronze.bronze_customers_ingest(
        spark, write_dataset(tmp_path, files={CUSTOMERS: files})
    )
    assert rows(
        loaded_df.select(*CUSTOMERS.columns)
    ) == replace_empty_strings_with_nulls(records)
