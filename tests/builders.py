"""Test data builders. All people, addresses and corrupt files here are synthetic."""

import io
import zipfile
from datetime import datetime, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    PRODUCTS,
    LOAD_TIMESTAMP_COLUMN,
    Feed,
)

ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINK_NAMESPACE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def march_timestamp(
    day: int, hour: int = 12, minute: int = 0, second: int = 0, microsecond: int = 0
) -> datetime:
    """Return a UTC timestamp in March 2024."""
    return datetime(2024, 3, day, hour, minute, second, microsecond, timezone.utc)


def make_order(row_id, stamp=march_timestamp(18), **values) -> dict:
    defaults = {
        "order_date": "1/2/2023",
        "customer_id": "C1",
        "product_id": "P1",
        "profit": "1",
    }
    return {
        "row_id": row_id,
        "order_id": f"O-{row_id}",
        **defaults,
        **values,
        LOAD_TIMESTAMP_COLUMN: stamp,
    }


def make_customer(customer_id, stamp=march_timestamp(18), **values) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": "Mira Volt",
        "country": "Norland",
        **values,
        LOAD_TIMESTAMP_COLUMN: stamp,
    }


def product(product_id, stamp=march_timestamp(18), **values) -> dict:
    defaults = {
        "category": "Garden",
        "sub_category": "Pots",
        "product_name": "Pot",
        "state": "East",
    }
    return {
        "product_id": product_id,
        **defaults,
        **values,
        LOAD_TIMESTAMP_COLUMN: stamp,
    }


def raw_table(feed: Feed, records: list[dict]) -> pa.Table:
    columns = [(name, ARROW_TYPES[data_type]) for name, data_type in feed.types.items()]
    return pa.Table.from_pylist(
        list(records), pa.schema([*columns, (LOAD_TIMESTAMP_COLUMN, UTC_TIMESTAMP)])
    )


def write_dataset(
    folder: Path, orders=(), customers=(), products=(), files=None
) -> str:
    """Write a dataset's six bronze and landing tables. ``files`` maps a feed to the contents of its landing files."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed, records in (
        (ORDERS, orders),
        (CUSTOMERS, customers),
        (PRODUCTS, products),
    ):
        pq.write_table(raw_table(feed, records), folder / f"bronze_{feed.name}.parquet")
    for feed in FEEDS:
        contents = (files or {}).get(feed, [])
        content_column, content_type = (
            ("file_bytes", pa.binary())
            if feed is CUSTOMERS
            else ("file_text", pa.string())
        )
        indices = range(len(contents))
        columns = {
            "file_path": pa.array(
                [f"{feed.folder}/{index:03d}.{feed.extension}" for index in indices],
                pa.string(),
            ),
            "landed_at": pa.array(
                [
                    march_timestamp(19 + index % 2, 23, 59, index, 750_000)
                    for index in indices
                ],
                UTC_TIMESTAMP,
            ),
            content_column: pa.array(contents, content_type),
        }
        pq.write_table(
            pa.table(columns), folder / f"landing_{feed.folder}_files.parquet"
        )
    return str(folder)


def write_landing_folder(root: Path, files: dict[str, str | bytes]) -> str:
    """Write each file to its relative path under the landing folder."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def make_workbook(table: list[list], shared: bool = True) -> bytes:
    """Build an xlsx file with one row per list, using shared or inline strings. None values omit the cell."""
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_rows = ""
    for row_number, values in enumerate(table, start=1):
        cells = [
            render_cell(f"{chr(65 + column)}{row_number}", value)
            for column, value in enumerate(values)
            if value is not None
        ]
        sheet_rows += f'<row r="{row_number}">{"".join(cells)}</row>'
    return make_workbook_from_xml(
        sheet_rows, "".join(shared_strings) if shared else None
    )


def make_workbook_from_xml(sheet_rows: str, shared_strings: str | None = None) -> bytes:
    """Build an xlsx file whose first sheet is stored after its second, as happens when sheets are reordered."""
    links = {
        "r1": ("worksheet", "worksheets/sheet1.xml"),
        "r2": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    notes = '<row><c t="inlineStr"><is><t>Notes</t></is></c></row>'
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{LINK_NAMESPACE}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="r2"/><sheet name="Notes" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{notes}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{sheet_rows}</sheetData>'
        "</worksheet>",
    }
    if shared_strings is not None:
        links["r3"] = ("sharedStrings", "sharedStrings.xml")
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SHEET_NAMESPACE}">{shared_strings}</sst>'
        )
    relationships = "".join(
        f'<Relationship Id="{link_id}" Type="{LINK_NAMESPACE}/{link_type}" Target="{target}"/>'
        for link_id, (link_type, target) in links.items()
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
