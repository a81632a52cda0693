"""A small retail dataset with frequent ties, nulls, duplicates and unparseable values.

Names, emails, phone numbers and the deliberately corrupted text are all synthetic test data.
"""

import math
import random

from tallyhouse.feeds import LOAD_TIMESTAMP_COLUMN
from tests.builders import march_timestamp

TIMESTAMPS = [
    *(
        march_timestamp(14, 23, 59, 59),
        march_timestamp(17, 0),
        march_timestamp(17, 23, 59, 59, 999_999),
    ),
    *(
        march_timestamp(18, 0),
        march_timestamp(18, 9),
        march_timestamp(18, 23, 59, 59),
        march_timestamp(19, 3),
    ),
]
CUSTOMER_IDS = [
    *(f"C{i}" for i in range(30)),
    "c1",
    " C2 ",
    "",
    "É",
    "é",
    "\U0001f600",
    "Ａ",
    None,
]
PRODUCT_IDS = [*(f"P{i}" for i in range(16)), "p1", "P2 ", "", None]
DATES = [
    *(
        f"{day}/{month}/{year}"
        for year in (2019, 2021, 2022)
        for month, day in ((1, 1), (2, 28), (7, 15), (12, 31))
    ),
    *(
        "07/03/2021",
        "29/2/2020",
        "29/2/2021",
        "31/4/2022",
        "0/1/2022",
        "1/13/2022",
        "7/3/21",
        "1/1/0000",
    ),
    *(
        " 7/3/2021",
        "7/3/2021\n",
        "7/3/2021 00:00",
        "2021-03-07",
        "007/3/2021",
        "٧/٣/٢٠٢١",
        "",
        None,
    ),
]
PROFITS = [
    *(
        "1.005",
        "-1.005",
        "2.675",
        "0.004",
        "-0.004",
        "0",
        "-0",
        "12",
        "-40.5",
        "99.999",
        "+3.50",
        " 4.25 ",
        "\t5\n",
    ),
    *(
        "1e2",
        "1.2345E+2",
        "-5E-3",
        ".5",
        "6.",
        "1.00499999999999999",
        "123456789.125",
        "-7000",
        "0.10",
        "0.20",
    ),
    *(
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "$1.20",
        "(6.06)",
        "3,50",
        "1d",
        "0x10",
        "1_0",
        ".",
        "e5",
        "n/a",
        "",
        None,
    ),
]
NAMES = [
    *(
        "Mira Volt",
        "Mira Bolt",
        "Mira Volts",
        "MIRA VOLT",
        "Mira Vlot",
        "ira Volt",
        "Mi. . ra Vol#t",
        "mira volt",
    ),
    *(
        "Aa",
        "Aaa",
        "Ab",
        "a",
        "b",
        "a b c",
        "- Zém",
        "Vun O'Drask",
        "  Tor\tEk  ",
        "Tor\n\nEk",
        "Tor\x0bek",
        "123",
        "",
    ),
    *("Мира", "K Ek", "Long " * 200, "Long " * 200 + "r", "NA", None),
]
PHONES = [
    *(f"150-234-67{i:02d}" for i in range(90)),
    *(
        "(150)234-6701x41",
        "001-150-234-6702",
        "+1-150-234-6703",
        "150-001-6789",
        "000-000-0000",
        "777.777.7777",
    ),
    *(
        "not provided",
        "12-345-----",
        "(12) 345-67",
        "1x2x3x4x5x6",
        "١٥٠٢٣٤٦٧٨٩",
        "#ERROR!",
        "12345",
        "",
        *[None] * 200,
    ),
]
EMAILS = [
    *(f"person{i}@shop.example" for i in range(120)),
    *(
        " PERSON1@shop.example ",
        "É@shop.example",
        "é@shop.example",
        "none",
        " ",
        "",
        *[None] * 200,
    ),
]
PRODUCT_NAMES = [
    "Oak Bench",
    "OAK bench",
    '"Rasp 4"" x 9"""',
    'Rasp 4"',
    '"Rack 2"" x 2',
    '"',
    '""',
    '"a"\n',
    "",
    None,
]

ORDER_VALUES = {
    "row_id": [*range(170), -1, 2**28, 2**62, -(2**63), None, None, None],
    "order_id": [
        *(f"O{i}" for i in range(60)),
        *["big", "large", "huge"] * 12,
        "o1",
        "",
        None,
        None,
    ],
    "order_date": DATES,
    "ship_date": DATES,
    "ship_mode": ["Air", "air", "", None],
    "customer_id": [*CUSTOMER_IDS, *["C1"] * 15, "unknown", "c3", " c4"],
    "product_id": [*PRODUCT_IDS, *["P1"] * 8, "unknown", "p3"],
    "quantity": [1, 2, 0, -3, None],
    "price": [9.5, 20.0, 0.0, math.nan, math.inf, None],
    "discount": [0.0, 0.2, -0.1, math.nan, math.inf, None],
    "profit": PROFITS,
    LOAD_TIMESTAMP_COLUMN: TIMESTAMPS,
}
CUSTOMER_VALUES = {
    "customer_id": CUSTOMER_IDS,
    "customer_name": NAMES,
    "email": EMAILS,
    "phone": PHONES,
    "address": ["1 Low Road", "1 Low Road\nUnit 2", "  ", None],
    "segment": ["Trade", None],
    "country": ["Norland", "NORLAND", "NA", "", None],
    "city": [*["Ostby"] * 5, "ostby", "", None],
    LOAD_TIMESTAMP_COLUMN: [*TIMESTAMPS, march_timestamp(16), march_timestamp(21)],
}
PRODUCT_VALUES = {
    "product_id": PRODUCT_IDS,
    "category": ["Garden", "GARDEN", "Studio", "NA", "", None],
    "sub_category": ["Pots", "Pots ", "Frames", "Sound", "a|b", "NA", "", None],
    "product_name": PRODUCT_NAMES,
    "state": ["East", "West", "east", ' wide"', " deep", "", None, None],
    "unit_price": ["1.50", ' oak"', "East", None],
    LOAD_TIMESTAMP_COLUMN: TIMESTAMPS,
}


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "orders": _generate_rows_with_duplicates(rng, ORDER_VALUES, 420),
        "customers": _generate_rows_with_duplicates(rng, CUSTOMER_VALUES, 110),
        "products": _generate_rows_with_duplicates(rng, PRODUCT_VALUES, 55),
    }


def _generate_rows_with_duplicates(
    rng: random.Random, column_values: dict[str, list], n_rows: int
) -> list[dict]:
    """Generate random rows, then add exact duplicates and near-duplicates with a single column resampled."""
    records = [
        {column: rng.choice(values) for column, values in column_values.items()}
        for _ in range(n_rows)
    ]
    records += rng.choices(records, k=n_rows // 6)
    for record in rng.choices(records, k=n_rows // 2):
        column = rng.choice(
            [*column_values, LOAD_TIMESTAMP_COLUMN, LOAD_TIMESTAMP_COLUMN]
        )
        records.append({**record, column: rng.choice(column_values[column])})
    rng.shuffle(records)
    return records
