"""Ingest landed files as raw rows: decode each file, validate its headers and align it with the table schema."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import LINEAGE_COLUMNS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions.cleaning import escape_product_name
from tallyhouse.functions.days import whole_seconds
from tallyhouse.functions.headers import standard_name
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources import csv_files, json_files, workbooks
from tallyhouse.sources.csv_files import Quoting, MaterializeFn
from tallyhouse.storage.scratch import cached, materialize, materialized

ACCEPTED = "accepted"
HIDDEN_NAME = "hidden_name"
UNREADABLE = "unreadable"
HEADER_CLASH = "header_clash"
UNKNOWN_COLUMN = "unknown_column"
TYPE_MISMATCH = "type_mismatch"


def validate_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its ``headers``, their standardized ``names``, ``n_records`` and ``status``.

    The whole file is rejected if it is unreadable, if two headers map to the same name, if it has a column
    that the raw table lacks, or if a value does not match the inferred type of a column added by schema evolution.
    Partially loading such a file would silently lose data. Missing columns become null.
    """
    if "content" not in files.columns:
        return _validate_line_files(_decode_lines(files), feed, materialize)
    return _validate_whole_files(files, feed, cells=bool(feed.adopted)).withColumn(
        "n_records", F.size("records")
    )


@contextmanager
def unpacked(
    files: DataFrame,
    feed: Feed,
    quoting: Quoting = Quoting.DOUBLED,
    *,
    numbered: bool = False,
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per accepted ``record``, plus a null record for each empty or rejected file.

    Split the result with :func:`raw_rows` and :func:`refused_files`; inside the ``with`` block, this does not
    decode any file twice. CSV lines use the same parser whether the file was read whole or line by line. Numbering
    the records of files read line by line requires materializing them, so their number is 0 unless ``numbered`` is set.
    """
    with ExitStack() as stack:
        if "content" in files.columns:
            validated_files = _with_column_positions(
                _validate_whole_files(files, feed, cells=True), feed
            )
            accepted_records = F.when(F.col("status") == ACCEPTED, F.col("records"))
            rows = validated_files.select(
                "*", F.posexplode_outer(accepted_records).alias("offset", "cells")
            )
            yield stack.enter_context(cached(_to_records(rows, feed, quoting)))
        else:
            rows = _extract_record_lines(
                _decode_lines(files),
                feed,
                numbered,
                lambda df: stack.enter_context(materialized(df)),
            )
            yield _to_records(rows, feed, quoting)


def raw_rows(batch: DataFrame) -> DataFrame:
    """Return the new raw table rows, prefixed with the ``file_path`` and ``record_number`` lineage columns."""
    return batch.filter(F.isnotnull("record_number")).select(
        *LINEAGE_COLUMNS, "record.*", LOAD_TIMESTAMP_COLUMN
    )


def refused_files(batch: DataFrame) -> DataFrame:
    """Return the rejected files with their rejection reason."""
    return batch.filter(F.col("status") != ACCEPTED).select(
        "file_path", F.col("status").alias("reason"), LOAD_TIMESTAMP_COLUMN
    )


def _validate_whole_files(files: DataFrame, feed: Feed, cells: bool) -> DataFrame:
    """Decode and validate files that were read whole. If ``cells`` is false, use the records only for counting."""
    content = F.col("content")
    if feed.extension == "csv":
        decoded = csv_files.decode(content)
    else:
        # A file with more headers than the table has columns is rejected, so extra cells are never needed.
        decoded = (json_files if feed.extension == "json" else workbooks).decode(
            content, len(feed.columns) * cells
        )
    return _with_status(
        files.withColumn("decoded", decoded).select(*files.columns, "decoded.*"), feed
    )


def _decode_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", csv_files.line_text(F.col("line")))


def _validate_line_files(
    lines: DataFrame, feed: Feed, materialize_fn: MaterializeFn
) -> DataFrame:
    metadata_columns = {
        "headers": csv_files.split_all_fields(F.col("first_line")),
        "n_records": F.col("n_lines") - 1,
    }
    return _with_status(
        csv_files.summarize_files(lines, materialize_fn).withColumns(metadata_columns),
        feed,
    )


def _extract_record_lines(
    lines: DataFrame, feed: Feed, numbered: bool, materialize_fn: MaterializeFn
) -> DataFrame:
    # Materialize the validation results so Spark knows their size and can avoid shuffling the lines.
    validated_files = materialize_fn(
        _with_column_positions(
            _validate_line_files(lines, feed, materialize_fn), feed
        ).drop("headers", "names")
    )
    has_rows = (F.col("status") == ACCEPTED) & (F.col("n_records") > 0)
    loadable_files = validated_files.filter(has_rows)
    if numbered:
        records = lookup(
            csv_files.with_line_numbers(lines, materialize_fn).filter("number > 0"),
            loadable_files,
            "file_path",
            "inner",
        )
    else:
        data_lines = lookup(
            lines.select("file_path", "line"), loadable_files, "file_path", "inner"
        )
        data_lines = data_lines.filter("coalesce(line, first_line) <> first_line")
        repeated_headers = loadable_files.withColumn(
            "line", F.expr("explode(array_repeat(first_line, int(copies - 1)))")
        )
        records = data_lines.unionByName(repeated_headers).withColumn(
            "number", F.lit(0)
        )
    # A literal status lets Spark prune the records branch when filtering for rejected files.
    record_columns = {
        "status": F.lit(ACCEPTED),
        "offset": F.expr("int(number - 1)"),
        "cells": F.col("line"),
    }
    return records.withColumns(record_columns).unionByName(
        validated_files.filter(~has_rows), allowMissingColumns=True
    )


def _with_status(files: DataFrame, feed: Feed) -> DataFrame:
    status = (
        F.when(
            F.isnull("content" if "content" in files.columns else "size_bytes"),
            HIDDEN_NAME,
        )
        .when(F.isnull("headers"), UNREADABLE)
        .when(F.size(F.array_distinct("names")) < F.size("names"), HEADER_CLASH)
        .when(F.size(F.array_except("names", F.lit(feed.columns))) > 0, UNKNOWN_COLUMN)
    )
    for name in feed.adopted:
        if feed.extension == "json" and feed.types[name] != "string":
            status = status.when(
                _has_type_mismatch(name, feed.types[name]), TYPE_MISMATCH
            )
    names = F.transform(
        "headers", lambda header: standard_name(header, keep_digits=feed.keep_digits)
    )
    return files.withColumn("names", names).withColumn(
        "status", status.otherwise(ACCEPTED)
    )


def _has_type_mismatch(name: str, data_type: str) -> Column:
    cells = F.transform(
        "records", lambda record: F.get(record, _column_index(F.lit(name)))
    )
    return F.exists(
        cells,
        lambda cell: cell.isNotNull() & json_files.cast_cell(cell, data_type).isNull(),
    )


def _column_index(name: Column) -> Column:
    """Return the column's zero-based index in the file, or -1 if it is missing."""
    return F.array_position("names", name).cast("int") - 1


def _with_column_positions(validated_files: DataFrame, feed: Feed) -> DataFrame:
    return validated_files.withColumn(
        "positions", F.transform(F.lit(feed.columns), _column_index)
    )


def _to_records(rows: DataFrame, feed: Feed, quoting: Quoting) -> DataFrame:
    if feed.extension == "csv":
        if quoting is Quoting.BACKSLASH:
            # Skip whitespace-only lines to match Spark's file reader, which loaded the historical data.
            rows = rows.withColumn(
                "offset",
                F.when(
                    F.col("cells").rlike(csv_files.NON_BLANK_PATTERN), F.col("offset")
                ),
            )
        rows = rows.withColumn(
            "cells", csv_files.split_record(F.col("cells"), len(feed.columns), quoting)
        )
    values = [
        _parse_cell(
            feed, name, F.expr(f"get(cells, positions[{index}])"), quoting
        ).alias(name)
        for index, name in enumerate(feed.columns)
    ]
    return rows.select(
        "file_path",
        "status",
        (F.col("offset") + 1).alias("record_number"),
        F.when(F.isnotnull("offset"), F.struct(*values)).alias("record"),
        whole_seconds("landed_at").alias(LOAD_TIMESTAMP_COLUMN),
    )


def _parse_cell(feed: Feed, name: str, cell: Column, quoting: Quoting) -> Column:
    if feed.extension == "json":
        return json_files.cast_cell(cell, feed.types[name])
    cell = F.when(cell != "", cell)
    # With backslash quoting, product names are already escaped.
    return (
        escape_product_name(cell)
        if name == "product_name" and quoting is Quoting.DOUBLED
        else cell
    )
