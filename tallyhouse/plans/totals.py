"""Maintain profit totals incrementally from changed order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS
from tallyhouse.functions.money import from_cents, null_to_zero, to_cents
from tallyhouse.operators.latest import version_struct

SUM_COLUMNS = ("line_count", "priced_lines", "cents", "outsized_lines", "outsized")


def find_changed_lines(
    raw_orders: DataFrame, prior_changes: DataFrame | None
) -> DataFrame:
    """Return inserted or updated lines with their new version (``winner``) and previous version (``replaced``).

    ``prior_changes`` holds earlier results of this function for the same lines.
    """
    version = version_struct(raw_orders.columns, ORDERS.key)
    candidates = raw_orders.select(
        "row_id", version.alias("winner"), F.lit(False).alias("is_counted")
    )
    if prior_changes is not None:
        candidates = candidates.union(
            prior_changes.select("row_id", "winner", F.lit(True))
        )
    latest_versions = candidates.groupBy("row_id").agg(
        F.max("winner").alias("winner"),
        F.expr("max(winner) FILTER (WHERE is_counted) AS replaced"),
    )
    return latest_versions.filter("NOT winner <=> replaced")


def to_signed_changelog(changes: DataFrame) -> DataFrame:
    """Unpivot changed lines into raw rows with a ``sign``: 1 for the new version, -1 for the replaced version."""
    changelog = changes.selectExpr(
        "row_id", "stack(2, 1, winner, -1, replaced) AS (sign, version)"
    )
    return changelog.filter(F.isnotnull("version")).select(
        "row_id", "version.*", "sign"
    )


def counted_versions(ledger: DataFrame) -> DataFrame:
    """Return the row with the latest ``revision`` per line from accumulated :func:`find_changed_lines` results."""
    return (
        ledger.groupBy("row_id")
        .agg(F.max_by(F.struct("*"), "revision").alias("last"))
        .select("last.*")
    )


def aggregate_deltas(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :data:`SUM_COLUMNS` deltas per key from parsed lines with a ``sign`` of 1 (added) or -1 (retracted).

    Cents are summed as decimals so that retracting an extreme value leaves no rounding error.
    Amounts over 26 digits would overflow the decimal, so they are summed and counted separately.
    """
    sign = F.col("sign")
    cents = (to_cents("profit") * F.col("sign")).try_cast("decimal(28,0)")
    is_overflow = F.isnotnull("profit") & cents.isNull()
    deltas = (
        sign,
        F.when(F.isnotnull("profit"), sign),
        cents,
        F.when(is_overflow, sign),
    )
    sums = (
        null_to_zero(F.sum(delta))
        for delta in (*deltas, F.when(is_overflow, F.col("profit") * sign))
    )
    return changelog.groupBy(*keys).agg(
        *(total.alias(name) for name, total in zip(SUM_COLUMNS, sums))
    )


def apply_deltas(
    stored_totals: DataFrame | None, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the output of :func:`aggregate_deltas` to the same groups' stored totals, dropping groups that become empty.

    The result includes ``profit``, this update's ``profit_change`` and the sums needed for the next update.
    """
    combined = deltas.withColumn("profit_change", _profit())
    if stored_totals is not None:
        combined = combined.unionByName(
            stored_totals.select(*keys, *SUM_COLUMNS), allowMissingColumns=True
        )
    totals = combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in (*SUM_COLUMNS, "profit_change"))
    )
    totals = totals.withColumn(
        "outsized",
        F.when(F.col("outsized_lines") > 0, F.col("outsized")).otherwise(0.0),
    )
    return totals.filter("line_count > 0").withColumn(
        "profit", F.when(F.col("priced_lines") > 0, _profit())
    )


def _profit() -> Column:
    return from_cents(F.col("cents").cast("double")) + F.col("outsized")
