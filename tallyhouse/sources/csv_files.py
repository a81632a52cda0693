"""Parsing for CSV files with a header line. Multiline records are not supported."""

from __future__ import annotations

from collections.abc import Callable
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import evaluate_once
from tallyhouse.operators.lookup import lookup

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
NON_BLANK_PATTERN = r"[^\x00-\x20]"

# Materializes an intermediate result for as long as the caller needs it.
MaterializeFn = Callable[[DataFrame], DataFrame]


class Quoting(Enum):
    """How a quote inside a quoted field is escaped; the value is the escape character.

    The source files double their quotes. Reading them with ``BACKSLASH``, which is Spark's default,
    leaves such fields escaped and splits them at a later comma. The raw history was loaded that way.
    """

    DOUBLED = '"'
    BACKSLASH = "\\"


def decode(content: Column) -> Column:
    """Parse a file's full content into ``headers``, with the remaining non-empty lines as ``records``."""

    def split_header(lines: Column) -> Column:
        return F.struct(
            split_all_fields(F.get(lines, 0)).alias("headers"),
            F.slice(lines, 2, F.size(lines)).alias("records"),
        )

    text = content.cast("string")
    text = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return evaluate_once(
        F.array_compact(F.transform(F.split(text, "\n"), line_text)), split_header
    )


def line_text(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending. Return null if the result is empty."""
    stripped = F.substr(line.cast("binary"), F.lit(1), F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(
        ~line.isin("", "\r"),
        F.make_valid_utf8(F.when(line.endswith("\r"), stripped).otherwise(line)),
    )


def summarize_files(lines: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Return ``n_lines``, ``first_line`` and its occurrence count (``copies``) for each file read line by line.

    Each task reads a ``block`` in order, and null lines are ignored. Aggregating on a string would make Spark sort
    all lines, so one scan finds the hash of the first line and a second fetches the lines with that hash.
    """
    file_columns = ("file_path", "landed_at", "size_bytes")
    blocks = lines.withColumn("line_id", _line_id()).groupBy(*file_columns, "block")
    blocks = blocks.agg(
        F.count("line").alias("n_lines"),
        F.min_by(F.xxhash64("line"), "line_id").alias("hash"),
    )
    first_hash = F.min_by("hash", F.when(F.col("n_lines") > 0, F.col("block")))
    files = materialize(
        blocks.groupBy(*file_columns).agg(
            F.sum("n_lines").alias("n_lines"), first_hash.alias("hash")
        )
    )

    hashed_lines = lines.select(
        "file_path", F.col("line").alias("first_line"), F.xxhash64("line").alias("hash")
    )
    matched_lines = lookup(
        hashed_lines, files.select("hash").distinct(), "hash", "left_semi"
    )
    first_line_counts = matched_lines.groupBy("file_path", "hash", "first_line").agg(
        F.count("*").alias("copies")
    )
    return files.join(first_line_counts, ["file_path", "hash"], "left").drop("hash")


def with_line_numbers(lines: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Return the non-null lines with their zero-based ``number`` within each file, without sorting them.

    Lines are materialized with consecutive ids within each block, then offset by the line count of earlier blocks.
    """
    lines = materialize(
        lines.select("file_path", "block", "line", _line_id().alias("line_id")).filter(
            "line IS NOT NULL"
        )
    )
    blocks = lines.groupBy("file_path", "block").agg(
        F.min("line_id").alias("first_id"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("size")
    offsets = materialize(
        blocks.select(
            "file_path", "block", (preceding_count - F.col("first_id")).alias("shift")
        )
    )
    lines_with_offsets = lookup(lines, offsets, ["file_path", "block"], "inner")
    return lines_with_offsets.selectExpr(
        "file_path", "line_id + shift AS number", "line"
    )


def split_record(line: Column, num_fields: int, quoting: Quoting) -> Column:
    """Split a line into fields. Only the first ``num_fields`` are guaranteed to be kept; empty fields may be null."""
    field_names = [f"field_{position}" for position in range(num_fields)]
    # Set lineSep so the parser does not treat an embedded carriage return as a line ending.
    options = {"escape": quoting.value, "lineSep": "\n"}
    parsed = F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), options
    )
    # Most lines have no quotes, and splitting them is much faster than parsing them.
    fields = F.when(~line.contains('"'), F.split(line, ","))
    if quoting is Quoting.DOUBLED:
        # Spark's parser drops some NUL characters.
        fields = fields.when(line.contains("\x00"), split_all_fields(line))
    return fields.when(
        line.isNotNull(),
        evaluate_once(
            parsed, lambda record: F.array(*(record[name] for name in field_names))
        ),
    )


def split_all_fields(line: Column) -> Column:
    """Return all fields of a line, unquoted. Spark's CSV parser is faster but needs the field count in advance."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1
    )
    return F.transform(
        raw_fields,
        lambda field: F.when(
            field.like('"%"'), F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
        ).otherwise(field),
    )


def _line_id() -> Column:
    return F.when(F.isnotnull("line"), F.monotonically_increasing_id())
