"""Synthetic landing files, deliberately malformed to cover every defect the loader must handle."""

from tallyhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tests.builders import make_workbook

VALID_ORDERS = """[
  {"Row ID": 1, "Order ID": "O1", "Order Date": "1/2/2023", "Customer ID": "C1", "Product ID": "P1", "Profit": 1.50},
  {"Row ID": 2, "Order ID": "O1", "Order Date": "soon", "Customer ID": "C2", "Product ID": "P2", "Profit": "2.005"},
  {"Row ID": 3, "Quantity": 2, "Price": 3, "Discount": 1e-1, "Product ID": "P9", "Profit": -1E2, "Ship Mode": null},
  {"Row ID": null, "Profit": 4}, {}
]"""
VALID_CUSTOMERS = make_workbook(
    [
        ["Customer ID", "Customer Name", "phone", "Country"],
        ["C1", " Mira  Volt ", 1205550, "Norland"],
        [None, "", None, ""],
        ["C2", None, "#ERROR!", "", "beyond the headers"],
        [None, "No Id"],
    ]
)
VALID_PRODUCTS = (
    '\ufeffProduct ID,Category,"Sub-Category",Product Name,State,Unit Price\r\n'
    'P1,Garden,Pots,"Rack 2"" x 2, wide",East,1.50\r\n'
    "\r\n"
    'P1,Studio,"", Plain ,West,2,surplus\n'
    'P2,,,"Rasp 4""",\n'
    '"","a\\","b,c","""",é\n'
    " \n"
    ",,,,,\n"
    "P3"
)

EDGE_CASE_FILES = {
    ORDERS: [
        VALID_ORDERS,
        VALID_ORDERS,
        '[{"ROW-ID": "4", "quantity": 2.0, "price": "3", "order_id": 70, "profit": true,'
        ' "ship.mode": "\\"\\u00e9\\n"}]',
        '[{"Row ID": 9223372036854775807, "Quantity": 9223372036854775808, "Price": -0, "Profit": ""}]',
        '[{"Row ID": 5, "Row ID": 6, "Order ID": "null", "Discount": false}]',
        "[]",
        " [ {} ] ",
        '[{"Row ID": 7}, {"row id": 8}]',
        '[{"Row ID": 9, "Note 1": "a", "Note 2": 2.5}]',
        '[{"Row ID": 10, "Q3 (net)": null, "ÄRGER": 1, "": 2}]',
        "[{" + ", ".join(f'"{letter}": 1' for letter in "abcdefghijklmno") + "}]",
        "",
        "",
        VALID_ORDERS[:-20],
        '{"Row ID": 11}',
        '[{"Row ID": 12}, 13]',
        '[{"Row ID": 14}, null]',
        '[{"Row ID": 15}] []',
        '[{"Row ID": 16, "Price": NaN}]',
        "[{'Row ID': 17}]",
    ],
    CUSTOMERS: [
        VALID_CUSTOMERS,
        VALID_CUSTOMERS,
        make_workbook(
            [["CITY", "customer.id"], ["Ost\nby & <Co>", "C3"]], shared=False
        ),
        make_workbook([["Customer ID"]]),
        make_workbook([["Customer ID", "Customer ID"], ["C4", "C5"]]),
        make_workbook([["Customer ID", "Customer-ID", "Fax"], ["C6", "C7", 1]]),
        make_workbook([["Customer ID", None, "City"], ["C8", "unnamed", "Ostby"]]),
        make_workbook([]),
        make_workbook([["", None], ["Customer ID"]]),
        VALID_CUSTOMERS[:300],
        b"",
        b"not a workbook",
    ],
    PRODUCTS: [
        VALID_PRODUCTS,
        VALID_PRODUCTS,
        "\n\nSTATE,product.id\nNorth,P4\n",
        "Product ID",
        "Product ID,PRODUCT ID\nP5,P6\n",
        'Product ID,"Size, packed","4"" wide"\nP7,1,2\n',
        ",Product ID,\n1,P8,2\n",
        "Product ID,Category,Sub-Category,Product Name,State,Unit Price,Aisle/Bay\nP9\n",
        "",
        "\ufeff",
        "\r\n\n",
    ],
}
