"""Batch upserts into a target table: matched rows are fully replaced, new rows are inserted, nothing is deleted.

A key containing a null matches nothing unless ``null_safe`` is set. The merges are built from left
and anti joins, because Spark can broadcast their small side or split their skewed partitions, and can
do neither for a full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import quoted
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.lookup import lookup


def count_rows_per_key(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch's row count per key as ``new_rows``."""
    return batch.groupBy(*keys).agg(F.count("*").alias("new_rows"))


def get_unmatched_rows(target: DataFrame, batch_keys: KeySet) -> DataFrame:
    """Return the target rows whose key is not in the batch. Only the batch's keys are joined."""
    return batch_keys.outside(target)


def overwrite_matches(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Replace each target row with its matching update, if any. ``updates`` must be unique per key."""
    row_struct = F.struct(*map(quoted, target.columns))
    joined = lookup(
        target,
        updates.select(*keys, row_struct.alias("update")),
        keys,
        null_safe=null_safe,
    )
    return joined.select(F.coalesce("update", row_struct).alias("row")).select("row.*")


def with_merge_actions(
    batch: DataFrame, target: DataFrame, unmatched: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``batch`` and ``unmatched`` with an ``action`` column.

    Batch rows are 'updated' if their key is in ``target`` and 'inserted' otherwise; ``unmatched`` rows are 'kept'.
    """
    upserted = KeySet(target, keys).flagged(batch, "action")
    upserted = upserted.withColumn(
        "action", F.when(F.col("action"), "updated").otherwise("inserted")
    )
    return upserted.unionByName(unmatched.withColumn("action", F.lit("kept")))
