"""Helpers for comparing results regardless of row order and running reference SQL in DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.feeds import FEEDS
from tallyhouse.queries import statements
from tallyhouse.storage.catalog import WRITE_ID_COLUMN
from tallyhouse.storage.contents import PART

# Unrounded ratios need a tolerance, as floating-point error depends on evaluation order. Money must match exactly.
RATIO_COLUMNS = {"lift", "running_share", "mean_days", "margin"}


def rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(_cast_timestamps_to_utc(column).to_pylist() for column in result.columns)
        )
    normalized_rows = (tuple(map(_normalize_nan, row)) for row in result)
    return sorted(
        normalized_rows,
        key=lambda row: [(type(value).__name__, value) for value in row],
    )


def collect_table_rows(warehouse, table: str, *columns: str) -> list[tuple]:
    """Collect the rows of a warehouse table, selecting the given columns (all by default)."""
    return rows(warehouse.table(table).read().select(*columns or "*"))


def read_catalog_table(spark, name: str) -> DataFrame:
    """Read a catalog table and drop its two partition columns."""
    return spark.table(name).drop(PART, WRITE_ID_COLUMN)


def run_sql(folder, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for feed in FEEDS:
            path = Path(folder) / f"bronze_{feed.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(f"bronze_{feed.name}")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(folder, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``folder``."""
    return run_sql(folder, statements.build_statement(query_name))


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [
        (name, _cast_timestamps_to_utc(actual[name]).type)
        for name in actual.column_names
    ] == [
        (name, _cast_timestamps_to_utc(expected[name]).type)
        for name in expected.column_names
    ]
    exact_columns = [name for name in actual.column_names if name not in RATIO_COLUMNS]
    assert rows(actual.select(exact_columns)) == rows(expected.select(exact_columns))
    for name in RATIO_COLUMNS.intersection(actual.column_names):
        ratios = (
            [row[-1] for row in rows(table.select([*exact_columns, name]))]
            for table in (actual, expected)
        )
        assert all(
            left == right or math.isclose(left, right, rel_tol=1e-12)
            for left, right in zip(*ratios)
        )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Override Spark session configs within a ``with`` block and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _normalize_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _cast_timestamps_to_utc(column):
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )
