"""Deduplication to the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import LOAD_TIMESTAMP_COLUMN
from tallyhouse.functions import quoted
from tallyhouse.operators.key_sets import KeySet


def version_struct(columns: Sequence[str], keys: Sequence[str]) -> Column:
    """Return a struct of the non-key columns that sorts by load timestamp.

    Ties are broken by the remaining columns, in table order and with nulls first. This makes
    deduplication deterministic regardless of the order in which the rows are read.
    """
    sort_columns = [
        LOAD_TIMESTAMP_COLUMN,
        *(name for name in columns if name != LOAD_TIMESTAMP_COLUMN),
    ]
    return F.struct(*(quoted(name) for name in sort_columns if name not in keys))


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, treating null as a regular key value.

    This uses an aggregation rather than a window: partial aggregation leaves one row per key in each task
    before the shuffle, so a key with many versions or duplicates does not cause skew.
    """
    latest = df.groupBy(*keys).agg(
        F.max(version_struct(df.columns, keys)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*map(quoted, df.columns))


def latest_per_key_low_shuffle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`latest_per_key`, but shuffle only rows with duplicate keys where possible.

    Intended for large, wide inputs that are cheap to rescan.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("versions"))
    duplicate_keys = KeySet(counts.filter("versions > 1"), keys, null_safe=True)
    if not duplicate_keys.in_place:
        return latest_per_key(df, keys)
    return duplicate_keys.outside(df).unionByName(
        latest_per_key(duplicate_keys.among(df), keys)
    )


def filter_newer_records(
    df: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row of ``df`` for each key, unless ``target`` has an identical or newer row for it."""
    # The flag is the last column, so it only breaks ties between otherwise identical rows.
    existing = target.select(*map(quoted, df.columns), F.lit(True))
    candidates = df.withColumn("is_stored", F.lit(False)).union(existing)
    return latest_per_key(candidates, keys).filter("NOT is_stored").drop("is_stored")
