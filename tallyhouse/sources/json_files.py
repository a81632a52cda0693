"""Parses files that contain a single JSON array of objects.

Spark's built-in JSON functions normalize numbers (1.50 becomes 1.5) and cannot distinguish 3 from "3"
once a value is read as text. The raw table must preserve values as delivered, so each file is parsed
into cells with the standard library and then cast in Spark. Strings are encoded with one leading quote;
all other values keep their exact source text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.sources import DECODED_FILE_TYPE
from tallyhouse.sources.per_file import map_files

NEXT_OBJECT_OR_FIELD = re.compile(r'\{|("(?:[^"\\]|\\.)*")\s*:\s*')
SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")

# JSON strings are str and null is None. Other values keep their source bytes, to distinguish them from strings.
Value = str | bytes | None


def decode(content: Column, width: int) -> Column:
    """Decode each file into its distinct field names and each object's cells for the first ``width`` fields."""
    return map_files(_parse_records, DECODED_FILE_TYPE, content, width)


def extract_fields(content: Column) -> Column:
    """Map each field name in a file to the cells of all objects with that field. Unreadable files yield null."""
    return map_files(
        _parse_columns, pa.map_(pa.string(), pa.list_(pa.string())), content
    )


def cast_cell(cell: Column, kind: str) -> Column:
    """Cast a cell to 'string', 'bigint' or 'double'. Only JSON numbers cast to numeric types; "3" yields null."""
    if kind == "string":
        return F.when(cell.startswith('"'), F.substr(cell, F.lit(2))).otherwise(cell)
    return F.when(
        cell.rlike(r"\A-?\d+\z" if kind == "bigint" else r"\A-?\d"), cell.try_cast(kind)
    )


def _parse_records(
    content: bytes, width: int
) -> tuple[list[str], list[list[Value]]] | None:
    records = _read_objects(content)
    if records is None:
        return None
    headers = list(dict.fromkeys(chain.from_iterable(records)))
    selected_headers = headers[:width]
    return headers, [
        _encode_cells(map(record.get, selected_headers)) for record in records
    ]


def _parse_columns(content: bytes) -> list[tuple[str, list[Value]]] | None:
    records = _read_objects(content)
    if records is None:
        return None
    columns: dict[str, list[Value]] = {}
    for record in records:
        for name, value in record.items():
            columns.setdefault(name, []).append(value)
    return [(name, _encode_cells(values)) for name, values in columns.items()]


def _encode_cells(values: Iterable[Value]) -> list[Value]:
    return ['"' + value if type(value) is str else value for value in values]


def _read_objects(content: bytes) -> list[dict[str, Value]] | None:
    decoder = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=_reject_constant
    )
    try:
        text = content.decode("utf-8-sig", "replace")
        records = decoder.decode(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return None
    value_types = set(map(type, chain.from_iterable(map(dict.values, records))))
    if value_types & {bool, list, dict} or SURROGATE_ESCAPE.search(text):
        return _read_field_by_field(text, decoder)
    return records


def _read_field_by_field(
    text: str, decoder: json.JSONDecoder
) -> list[dict[str, Value]]:
    """Parse valid JSON on a slower path that preserves nested values verbatim and replaces unpaired surrogates."""
    records: list[dict[str, Value]] = []
    position = 0
    while match := NEXT_OBJECT_OR_FIELD.search(text, position):
        position = match.end()
        if match[1] is None:
            records.append({})
            continue
        value, position = decoder.raw_decode(text, position)
        if value is not None:
            value = (
                _replace_surrogates(value)
                if isinstance(value, str)
                else text[match.end() : position].encode()
            )
        records[-1][_replace_surrogates(json.loads(match[1]))] = value
    return records


def _replace_surrogates(text: str) -> str:
    return text.encode("utf-8", "replace").decode()


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
