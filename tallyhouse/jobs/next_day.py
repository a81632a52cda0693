"""Daily incremental load of an existing warehouse, from new landing files to the four profit tables.

A run first stages its input under its run number. Each later step is either idempotent or checkpoints that number
with its rows, and the run is marked complete last. Rerunning therefore resumes an interrupted run, even if the
landing files have since been removed. Files that arrived in the meantime may be deferred to the following run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, LINEAGE_COLUMNS, ORDERS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions import quoted
from tallyhouse.functions.days import batch_day, whole_seconds
from tallyhouse.jobs.bronze import insert_into, count_rejection_reasons
from tallyhouse.jobs.current import (
    MASTERS,
    enrich_latest_lines,
    ensure_tables,
    upsert_current_records,
    rebuild_profit_tables,
)
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.ingest import ACCEPTED, raw_rows, refused_files, unpacked
from tallyhouse.plans.masters import drop_null_keys, get_null_key_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import LandingSource
from tallyhouse.storage.scratch import materialize, materialized
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import ORDER_LINES, SEEN_FILES, Warehouse

log = logging.getLogger(__name__)

DAILY_RUN_KEY = "daily_run"


@dataclass(frozen=True)
class FeedReport:
    """Load summary for one feed. ``refused_files`` counts rejected files per reason; the quarantine lists them."""

    table: str
    loaded_rows: int
    null_key_rows: int
    refused_files: dict[str, int]


def run_next_day(landing: LandingSource, warehouse: Warehouse) -> list[FeedReport]:
    """Ingest unprocessed files and update the master, order line and profit tables.

    Each customer, product and line in the batch is upserted with its latest version across all raw rows. Other
    lines keep their existing attributes. A rejected file is retried only after it changes. If there are no new
    files, the run modifies no tables and returns an empty list.
    """
    spark = warehouse.spark
    seen_files_table = warehouse.table(SEEN_FILES)
    ensure_tables(warehouse)
    run = seen_files_table.marks.get(DAILY_RUN_KEY, 0) + 1
    staged_dfs = run_concurrently(
        spark,
        *(partial(_stage_new_files, landing, warehouse, feed, run) for feed in FEEDS),
    )
    loads = {feed: load for feed, load in zip(FEEDS, staged_dfs) if load is not None}
    if not loads:
        return []
    reports = run_concurrently(
        spark,
        *(
            partial(_append_feed, warehouse, feed, load, run)
            for feed, load in loads.items()
        ),
    )

    def upsert_master(feed: Feed) -> None:
        table_name, plan = MASTERS[feed]
        upsert_current_records(
            warehouse,
            table_name,
            feed,
            plan(_read_latest_candidates(warehouse, feed, loads[feed])),
        )

    run_concurrently(
        spark, *(partial(upsert_master, feed) for feed in MASTERS if feed in loads)
    )
    if ORDERS in loads:
        with materialized(
            _read_latest_candidates(warehouse, ORDERS, loads[ORDERS])
        ) as candidates_df:
            upsert_current_records(
                warehouse,
                ORDER_LINES,
                ORDERS,
                enrich_latest_lines(candidates_df, warehouse),
            )
    rebuild_profit_tables(
        warehouse, _keys(ORDERS, loads[ORDERS]) if ORDERS in loads else None
    )
    file_status_dfs = (
        load.select("location", "status", LOAD_TIMESTAMP_COLUMN).distinct()
        for load in loads.values()
    )
    seen_files_table.append(
        reduce(DataFrame.union, file_status_dfs), {DAILY_RUN_KEY: run}
    )
    seen_files_table.compact()
    return reports


def _stage_new_files(
    landing: LandingSource, warehouse: Warehouse, feed: Feed, run: int
) -> DataFrame | None:
    """Parse and stage a feed's new files once per run. Return the staged data, or None if there are no new files."""
    staging_table = warehouse.bronze(feed).companion("intake")
    if staging_table.marks.get(DAILY_RUN_KEY) == run:
        return staging_table.read()
    location = F.concat(F.lit(landing.path_prefix), "file_path")
    with materialized(
        _filter_new_files(
            landing.listing(feed).withColumn("location", location), warehouse
        )
    ) as new_listing:
        file_count, min_landed_micros = new_listing.agg(
            F.count("*"), F.unix_micros(F.min("landed_at"))
        ).first()
        if not file_count:
            return None
        # Spark applies this filter before opening files, so files from earlier days are not reread.
        recent_files = landing.files(
            feed, landed_from=F.timestamp_micros(F.lit(min_landed_micros).cast("long"))
        )
        new_files = lookup(
            recent_files, new_listing.select("file_path"), "file_path", "left_semi"
        )
        with unpacked(new_files, warehouse.as_stored(feed)) as parsed_df:
            staging_table.replace(
                parsed_df.withColumn("location", location), {DAILY_RUN_KEY: run}
            )
    return staging_table.read()


def _filter_new_files(listing: DataFrame, warehouse: Warehouse) -> DataFrame:
    seen_files_table = warehouse.table(SEEN_FILES)
    if not seen_files_table.exists:
        return listing
    is_processed = (F.col("status") == ACCEPTED) | F.col(
        LOAD_TIMESTAMP_COLUMN
    ).eqNullSafe(whole_seconds("landed_at"))
    return lookup(
        listing, seen_files_table.read(), "location", "left_anti", where=is_processed
    )


def _append_feed(
    warehouse: Warehouse, feed: Feed, load: DataFrame, run: int
) -> FeedReport:
    table = warehouse.bronze(feed)
    raw_df = raw_rows(load).drop(*LINEAGE_COLUMNS)
    if warehouse.foreign_raw(feed) is None:
        _append_idempotent(table, raw_df, run)
    else:
        _insert_missing_rows(table, raw_df, run)
    _append_idempotent(warehouse.refused_files(feed), refused_files(load), run)
    report = FeedReport(
        table.name,
        raw_df.count(),
        get_null_key_rows(raw_df, feed).count(),
        count_rejection_reasons(refused_files(load)),
    )
    log.info("%s", report)
    return report


def _append_idempotent(table: Table, df: DataFrame, run: int) -> None:
    if table.marks.get(DAILY_RUN_KEY) != run:
        table.append(df, {DAILY_RUN_KEY: run})


def _insert_missing_rows(table: Table, df: DataFrame, run: int) -> None:
    """Append any rows not yet written to an externally created table, which cannot store a checkpoint.

    Existing rows in the batch's timestamp range (usually none) are snapshotted first, so identical rows from
    an earlier load are not mistaken for rows from this one.
    """
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(LOAD_TIMESTAMP_COLUMN)),
        F.unix_micros(F.max(LOAD_TIMESTAMP_COLUMN)),
    ).first()
    if min_micros is None:
        return
    table.spark.catalog.refreshTable(table.name)
    in_batch_range = F.col(LOAD_TIMESTAMP_COLUMN).between(
        F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
    )
    existing_df = table.spark.table(table.name).filter(in_batch_range)
    snapshot_table = table.companion("before_intake")
    if snapshot_table.marks.get(DAILY_RUN_KEY) != run:
        snapshot_table.replace(existing_df, {DAILY_RUN_KEY: run})
        insert_into(table.name, df)
    else:
        expected_df = snapshot_table.read().union(
            df.select(
                *(F.col(quoted(name)).cast(dtype) for name, dtype in existing_df.dtypes)
            )
        )
        insert_into(table.name, materialize(expected_df.exceptAll(existing_df)))


def _keys(feed: Feed, load: DataFrame) -> DataFrame:
    return drop_null_keys(raw_rows(load), feed).select(*feed.key).distinct()


def _read_latest_candidates(
    warehouse: Warehouse, feed: Feed, load: DataFrame
) -> DataFrame:
    """Read raw rows that could be the latest version of a loaded key, skipping days before the batch's first day."""
    (first_day,) = raw_rows(load).agg(F.min(batch_day())).first()
    recent_df = warehouse.raw_between(feed, first_day, None).filter(
        F.lit(first_day is not None)
    )
    return KeySet(_keys(feed, load), feed.key, null_safe=True).among(recent_df)
