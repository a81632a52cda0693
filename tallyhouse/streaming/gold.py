"""The stream that keeps profit totals up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.incremental import refresh_category_totals
from tallyhouse.sources.arrivals import StreamSource
from tallyhouse.storage.warehouse import PROFIT_BY_YEAR_CATEGORY, Warehouse
from tallyhouse.streaming.runner import start


def maintain_category_profit(
    raw_orders: StreamSource,
    catalog: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain profit per year and category, retracting each line that a later row corrects.

    Replaying a micro-batch is idempotent: it changes no lines and therefore no totals.
    """

    def process_batch(batch: DataFrame, _batch_id: str) -> None:
        refresh_category_totals(batch, catalog, warehouse)

    return start(
        raw_orders, warehouse.table(PROFIT_BY_YEAR_CATEGORY), process_batch, interval
    )
