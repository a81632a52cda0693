"""Archive obsolete rows to limit the growth of the raw tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, LINEAGE_COLUMNS, Feed
from tallyhouse.functions.days import batch_day
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.latest import version_struct
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.masters import drop_null_keys
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

MOVE = "archive_move"
LAST_MOVED = "last_moved_folders"
# Identify a row by its file path, relative to the table's data folder, and its index in that file.
ROW_LOCATION_EXPRS = {
    "table_file": "substring_index(_metadata.file_path, '/', -3)",
    "table_row": "_metadata.row_index",
}


def archive_before(warehouse: Warehouse, cutoff: date) -> None:
    """Archive raw rows loaded before ``cutoff``, keeping one copy of each record's latest version.

    Superseded rows, duplicates and rows with a null key are moved unchanged, so current order lines, customers and
    products are unaffected. Later partitions are not touched. Jobs that read history, such as those that build dated
    versions, no longer see the archived rows, and a batch day that superseded any of them cannot be rolled back.
    """
    tasks = []
    for feed in FEEDS:
        warehouse.taken_over(feed.raw_table)
        for raw, archive in feed.archive_tables.items():
            if (table := warehouse.table(raw)).exists:
                tasks.append(
                    partial(
                        _move_to_archive, table, warehouse.table(archive), feed, cutoff
                    )
                )
    run_concurrently(warehouse.spark, *tasks)


def count_raw_and_archived_rows(warehouse: Warehouse) -> DataFrame:
    """Count raw rows (``kept_rows``) and ``archived_rows`` per ``source`` and ``batch_day``."""
    tagged_dfs = (
        table.read().select(
            F.lit(feed.name).alias("source"),
            batch_day().alias("batch_day"),
            F.lit(is_raw).alias("kept"),
        )
        for feed in FEEDS
        for table_names in feed.archive_tables.items()
        for name, is_raw in zip(table_names, (True, False))
        if (table := warehouse.table(name)).exists
    )
    grouped = reduce(DataFrame.union, tagged_dfs).groupBy("source", "batch_day")
    return grouped.agg(
        F.count_if("kept").alias("kept_rows"),
        F.count_if(~F.col("kept")).alias("archived_rows"),
    )


def _move_to_archive(raw: Table, archive: Table, feed: Feed, cutoff: date) -> None:
    """Move obsolete rows, publishing the archive first to avoid data loss. Both tables checkpoint the move number."""
    last_completed_move = raw.marks.get(MOVE, 0)
    if archive.marks.get(MOVE, 0) > last_completed_move:
        # Roll back the previous move, which was interrupted before its rows were removed from the raw table.
        archive.publish(
            archive.contents.without(archive.marks[LAST_MOVED]),
            {MOVE: last_completed_move},
        )

    eligible = raw.contents.within(
        [day for day in raw.contents.parts if day < cutoff.isoformat()]
    )
    if not eligible.folders:
        if not archive.exists:
            archive.append(eligible.read())
        return

    def with_row_location(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(expr) for name, expr in ROW_LOCATION_EXPRS.items()}
        )

    version = version_struct(
        [name for name, _ in eligible.columns if name not in LINEAGE_COLUMNS], feed.key
    )
    latest_df = (
        drop_null_keys(with_row_location(eligible.read()), feed)
        .groupBy(*feed.key)
        .agg(F.max_by(F.struct(*ROW_LOCATION_EXPRS), version).alias("at"))
    )
    recent_keys = (
        raw.contents.outside(eligible.parts).read().select(*feed.key).distinct()
    )
    with materialized(
        lookup(latest_df, recent_keys, feed.key, "left_anti", null_safe=True).select(
            "at.*"
        )
    ) as locations_df:
        current_locations = KeySet(locations_df, list(ROW_LOCATION_EXPRS))
        archived = archive.stage(
            current_locations.outside(with_row_location(eligible.read())).drop(
                *ROW_LOCATION_EXPRS
            )
        )
        if not archived.folders:
            if not archive.exists:
                archive.publish(archived)
            return
        retained = raw.stage(
            current_locations.among(
                with_row_location(eligible.within(archived.parts).read())
            ).drop(*ROW_LOCATION_EXPRS)
        )
    archive.publish(
        archive.contents + archived,
        {MOVE: last_completed_move + 1, LAST_MOVED: archived.folders},
    )
    raw.publish(
        raw.contents.outside(archived.parts) + retained, {MOVE: last_completed_move + 1}
    )
