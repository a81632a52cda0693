"""Skew-tolerant joins from a large DataFrame to a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import quoted


def lookup(
    rows: DataFrame,
    descriptions: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``descriptions`` on same-named keys; the columns of ``rows`` come first.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti', and ``where`` is an additional join condition.

    Lookup tables such as customers grow with the data, so there is no broadcast hint. Spark broadcasts
    them while they are under its size threshold. Above it, both sides are shuffled and adaptive query
    execution (AQE) splits skewed partitions across tasks. AQE skips that optimization when the join
    shares its shuffle with an adjacent operator, such as the aggregation that built the lookup table.
    Joining on computed copies of the keys forces dedicated shuffles. If ``rows`` has only a few rows
    per key, prefer a plain join, which can reuse existing shuffles.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = {key: f"looked_up_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    conditions = [
        F.expr(f"{_column_copy_sql(key)} {operator} {_column_copy_sql(alias)}")
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(descriptions.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def is_broadcastable(descriptions: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast join threshold. Does not trigger a job."""
    estimated_bytes = (
        descriptions._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        estimated_bytes <= descriptions.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _column_copy_sql(column: str) -> str:
    return f"CASE WHEN {quoted(column)} IS NOT NULL THEN {quoted(column)} END"
