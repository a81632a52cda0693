"""Ingest landing files into the raw (bronze) tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.audits.landing import delivered_columns
from tallyhouse.feeds import LINEAGE_COLUMNS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions import quoted
from tallyhouse.plans.ingest import raw_rows, refused_files, unpacked
from tallyhouse.plans.lines import with_load_timestamp
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import Quoting
from tallyhouse.sources.landing import LandingSource
from tallyhouse.storage.catalog import WRITE_ID_COLUMN
from tallyhouse.storage.contents import FOLDER, PART, SchemaMismatchError
from tallyhouse.storage.table import BUCKET_COLUMN
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Source columns cannot use these names, which are reserved for ingestion and storage.
RESERVED_NAMES = (
    "",
    *LINEAGE_COLUMNS,
    LOAD_TIMESTAMP_COLUMN,
    PART,
    WRITE_ID_COLUMN,
    FOLDER,
    BUCKET_COLUMN,
    "_metadata",
)


@dataclass(frozen=True)
class IngestReport:
    """Summary of a load. ``refused_files`` counts rejected files per reason; the quarantine table has their paths."""

    table: str
    loaded_rows: int
    refused_files: dict[str, int]


def ingest(
    landing: LandingSource,
    warehouse: Warehouse,
    feed: Feed,
    *,
    run_time: datetime | None = None,
    replace_days: bool = False,
    quoting: Quoting = Quoting.DOUBLED,
) -> IngestReport:
    """Load a feed's landing files into its raw table and record rejected files in the quarantine table.

    The first load creates the table with the feed's schema, and later loads validate files against it.
    The load timestamp is ``run_time`` if given, otherwise each file's arrival time. Rows are appended
    by default, so reloading the same files creates duplicates. With ``replace_days``, the load
    overwrites the batch day partitions it has rows for, which makes it idempotent.
    """
    table = (
        warehouse.taken_over(feed.raw_table) if replace_days else warehouse.bronze(feed)
    )
    feed = warehouse.as_stored(feed)
    with unpacked(landing.files(feed), feed, quoting) as parsed_df:
        parsed_df = with_load_timestamp(parsed_df, run_time) if run_time else parsed_df
        raw_df = raw_rows(parsed_df).drop(*LINEAGE_COLUMNS)
        if warehouse.foreign_raw(feed) is not None:
            insert_into(table.name, raw_df)
        else:
            raw_df = (table.replace_parts if replace_days else table.append)(
                raw_df
            ).read()
        quarantine = warehouse.refused_files(feed)
        rejected_df = refused_files(parsed_df)
        *counts, _ = run_concurrently(
            table.spark,
            raw_df.count,
            lambda: count_rejection_reasons(rejected_df),
            lambda: quarantine.append(rejected_df),
        )
    report = IngestReport(table.name, *counts)
    log.info("%s", report)
    return report


def infer_columns(landing: LandingSource, feed: Feed, max_columns: int = 1000) -> Feed:
    """Return the feed extended with all extra columns in its landing files, for use in an initial load.

    Extra columns pass through to the master and fact tables, even if their names contain special characters.
    Files that use any of the :data:`RESERVED_NAMES` are still rejected. So are later files with a value that
    does not match its inferred type, which prevents silent data loss. Finding more than ``max_columns``
    extra columns raises an error, since it usually means that some files have no header row.
    """
    column_name = F.col("column_name")
    extra_columns_df = delivered_columns(landing.files(feed), feed).filter(
        ~column_name.isin(*feed.columns, *RESERVED_NAMES)
    )
    column_types = extra_columns_df.orderBy(column_name).take(max_columns + 1)
    if len(column_types) > max_columns:
        raise ValueError(
            f"over {max_columns} unknown headers; do some {feed.name} files lack a header row?"
        )
    return feed.with_columns(dict(column_types))


def insert_into(name: str, rows: DataFrame) -> None:
    """Append rows to an externally created catalog table, matching its column order."""
    columns = rows.sparkSession.table(name).columns
    if missing_columns := sorted(set(rows.columns).difference(columns)):
        raise SchemaMismatchError(f"{name} lacks the columns {missing_columns}")
    rows.select(*map(quoted, columns)).write.insertInto(name)


def count_rejection_reasons(rejected_df: DataFrame) -> dict[str, int]:
    """Count rejected files per reason."""
    return dict(rejected_df.groupBy("reason").count().collect())
