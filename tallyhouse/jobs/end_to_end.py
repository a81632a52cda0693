"""Run the full pipeline, from landing files to the profit tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.jobs.bronze import IngestReport, ingest
from tallyhouse.jobs.gold import refresh_marts
from tallyhouse.jobs.silver import LoadReport, full_load
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import LandingSource
from tallyhouse.storage.warehouse import Warehouse


def landing_to_gold(
    landing: LandingSource,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> list[IngestReport | LoadReport]:
    """Ingest the three feeds, rebuild the master and fact tables, and refresh the four profit tables.

    Each layer reads the previous layer's stored tables, so a failed run can be resumed from any layer.
    Rejected files are reported without failing the run. The fact table is fully rebuilt, so its totals
    overwrite those of earlier runs, and rerunning on the same files produces the same profit tables.
    Pass ``feeds`` with extra columns to include those columns in a new warehouse.
    """
    ingest_reports = run_concurrently(
        warehouse.spark, *(partial(ingest, landing, warehouse, feed) for feed in feeds)
    )
    load_reports = full_load(warehouse, warehouse, run_time)
    refresh_marts(warehouse, replace=True)
    return [*ingest_reports, *load_reports]
