"""Validate raw order rows and quarantine the invalid ones for review."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.audits.raw_rows import with_failed_rules
from tallyhouse.session import run_concurrently
from tallyhouse.storage.warehouse import FAILED_ORDER_ROWS, PASSED_ORDER_ROWS, Warehouse

log = logging.getLogger(__name__)


def quarantine_orders(raw_orders: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Write valid rows and invalid rows (with failure reasons) to separate tables; return row counts per reason.

    ``raw_orders`` must contain complete batch days. Those partitions are overwritten in both tables, and
    others are preserved. The raw rows are scanned once per table, which is cheaper than caching them all.
    """
    validated_df = with_failed_rules(raw_orders)
    failed_table = warehouse.table(FAILED_ORDER_ROWS)
    passed_table = warehouse.table(PASSED_ORDER_ROWS)
    staged_failed, staged_passed = run_concurrently(
        warehouse.spark,
        lambda: failed_table.stage(validated_df.filter("reasons <> ''")),
        lambda: passed_table.stage(validated_df.filter("reasons = ''").drop("reasons")),
    )
    batch_days = staged_failed.parts | staged_passed.parts
    failed_table.publish(failed_table.contents.outside(batch_days) + staged_failed)
    passed_table.publish(passed_table.contents.outside(batch_days) + staged_passed)

    reasons_df = staged_failed.read().select(
        F.explode(F.split("reasons", ",")).alias("reason")
    )
    counts = dict(reasons_df.groupBy("reason").count().collect())
    log.info("quarantined order rows per reason: %s", counts)
    return counts
