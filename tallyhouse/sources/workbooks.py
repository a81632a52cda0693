"""Parses the first sheet of xlsx workbooks, returning each cell's stored value as text.

Spark has no built-in xlsx reader. A workbook is a zip archive of XML parts, so the standard library is
enough to extract the cells, while Spark distributes the workbooks across tasks.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import Column

from tallyhouse.sources import DECODED_FILE_TYPE
from tallyhouse.sources.per_file import map_files

COLUMN_LETTERS = re.compile(r"[A-Z]{1,3}")
# Control characters that XML cannot represent are escaped like _x000D_, and a literal underscore as _x005F_.
ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
# Exceptions raised by the zip and XML modules for truncated, encrypted or malformed workbooks.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode(content: Column, width: int) -> Column:
    """Decode each workbook into its header row and the first ``width`` cells of each non-empty data row."""
    return map_files(_read_first_sheet, DECODED_FILE_TYPE, content, width)


def _read_first_sheet(
    content: bytes, width: int
) -> tuple[list[str], list[list[str | None]]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _locate_parts(archive)
            strings = (
                [_text(item) for item in _iter_elements(archive, strings_part, "si")]
                if strings_part
                else []
            )
            rows = (
                _parse_row_cells(row, strings)
                for row in _iter_elements(archive, sheet_part, "row")
            )
            header_row = next(rows, None)
            if not header_row:
                return None
            headers = [
                header_row.get(column, "") for column in range(max(header_row) + 1)
            ]
            return headers, [
                [row.get(column) for column in range(width)] for row in rows if row
            ]
    except CORRUPT_FILE_ERRORS:
        return None


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet in tab order and of the shared strings table, if present."""
    paths_by_id, strings_part = {}, None
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        path = paths_by_id[rel.attrib["Id"]] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            strings_part = path
    sheets = _iter_elements(archive, "xl/workbook.xml", "sheet")
    rel_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return paths_by_id[rel_ids[0]], strings_part


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Yield elements named ``name`` in any namespace, clearing each after use so the full tree is never in memory."""
    tag_suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix) or element.tag == name:
                yield element
                element.clear()


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str]:
    """Return a row's non-empty cells by column index. A cell without a cell reference takes the next column."""
    value_tag = _namespace(row) + "v"
    inline_tag = _namespace(row) + "is"
    values, column = {}, -1
    for cell in row:
        column_match = COLUMN_LETTERS.match(cell.get("r", ""))
        column = _column_number(column_match[0]) if column_match else column + 1
        inline_string = cell.find(inline_tag)
        value = (
            cell.findtext(value_tag) if inline_string is None else _text(inline_string)
        )
        if value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        if value:
            values[column] = value
    return values


def _text(item: ElementTree.Element) -> str:
    """Return the text of a string item, concatenating its rich text runs and excluding phonetic guides."""
    namespace = _namespace(item)
    text = "".join(
        [
            run.findtext(namespace + "t", "")
            for run in (item, *item.findall(namespace + "r"))
        ]
    )
    return (
        ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.rfind("}") + 1]


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
