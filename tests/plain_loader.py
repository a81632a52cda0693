"""Pure-Python reference loader that processes one file at a time, used to validate the Spark loader."""

import csv
import io
import json
import re
import zipfile
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from xml.dom import minidom

import pyarrow.parquet as pq

from tallyhouse.feeds import LOAD_TIMESTAMP_COLUMN, Feed


class RawJsonNumber(str):
    """A JSON number that preserves its source text."""

    @property
    def is_bigint(self) -> bool:
        return bool(re.fullmatch(r"-?\d+", self)) and -(2**63) <= int(self) < 2**63


@dataclass
class LandedFile:
    feed: Feed
    path: str
    landed_at: datetime
    content: bytes
    headers: list[str] | None
    records: list[dict]

    @property
    def names(self) -> Counter:
        return Counter(standard(header) for header in self.headers or [])

    @property
    def status(self) -> str:
        if self.headers is None:
            return "unreadable"
        if len(self.names) < len(self.headers):
            return "header_clash"
        return (
            "unknown_column" if set(self.names) - set(self.feed.columns) else "accepted"
        )

    def raw_rows(self) -> list[dict]:
        rows = []
        for record in self.records if self.status == "accepted" else []:
            values = {standard(header): value for header, value in record.items()}
            row = {
                column: self._stored(column, values.get(column))
                for column in self.feed.columns
            }
            rows.append(
                {**row, LOAD_TIMESTAMP_COLUMN: self.landed_at.replace(microsecond=0)}
            )
        return rows

    def _stored(self, column: str, value):
        data_type = self.feed.types[column]
        if data_type == "bigint":
            return (
                int(value)
                if isinstance(value, RawJsonNumber) and value.is_bigint
                else None
            )
        if data_type == "double":
            return float(value) if isinstance(value, RawJsonNumber) else None
        if column == "product_name" and value and '"' in value:
            return '"' + value.replace('"', '""') + '"'
        return json.dumps(value) if isinstance(value, bool) else value and str(value)


def standard(header: str, digits: str = "0123456789") -> str:
    return "".join(
        "_" if char in digits + ' \t\n,-./:;{}()="' else char for char in header.lower()
    )


def read_landed_files(data_dir: str, feed: Feed) -> list[LandedFile]:
    reader = {"json": _read_json, "csv": _read_csv, "xlsx": _read_workbook}[
        feed.extension
    ]
    files = []
    for row in pq.read_table(
        f"{data_dir}/landing_{feed.folder}_files.parquet"
    ).to_pylist():
        content = (
            row["file_bytes"] if "file_bytes" in row else row["file_text"].encode()
        )
        files.append(
            LandedFile(
                feed, row["file_path"], row["landed_at"], content, *reader(content)
            )
        )
    return files


def loaded_rows(data_dir: str, feed: Feed) -> list[dict]:
    return [
        row for file in read_landed_files(data_dir, feed) for row in file.raw_rows()
    ]


def _read_json(content: bytes):
    try:
        records = json.loads(
            content,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None, []
    if not isinstance(records, list) or any(
        not isinstance(record, dict) for record in records
    ):
        return None, []
    return sorted(set().union(*records)), records


def _read_csv(content: bytes):
    lines = [
        next(csv.reader([line]))
        for line in re.split(r"\r?\n", content.decode("utf-8-sig"))
        if line
    ]
    if not lines:
        return None, []
    return lines[0], [
        {header: value or None for header, value in zip(lines[0], line)}
        for line in lines[1:]
    ]


def _read_workbook(content: bytes):
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None, []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    first_sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    (sheet_path,) = [
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_rel_id
    ]
    table = []
    for row in find_elements("xl/" + sheet_path.removeprefix("/xl/"), "row"):
        table.append({})
        for cell in row.getElementsByTagName("c"):
            is_shared = cell.getAttribute("t") == "s"
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if is_shared
                else get_text(cell, "v") + get_text(cell, "t")
            )
            if value:
                table[-1][ord(cell.getAttribute("r")[0]) - ord("A")] = value
    if not table or not table[0]:
        return None, []
    headers = [table[0].get(column, "") for column in range(max(table[0]) + 1)]
    return headers, [
        {header: row.get(column) for column, header in enumerate(headers)}
        for row in table[1:]
        if row
    ]
