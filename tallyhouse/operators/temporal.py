"""Type 2 slowly changing dimensions (SCD2) and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import LOAD_TIMESTAMP_COLUMN
from tallyhouse.operators.lanes import JoinFn
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import with_global_rank


def build_scd2_versions(
    daily: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Collapse one row per key and ``batch_day`` into SCD2 versions that start when an attribute changes.

    Adds ``version_number``, ``valid_from`` and the exclusive ``valid_to``, which is null for the current
    version. The windows hold at most one row per calendar day, however often a key was loaded.
    """
    by_day = Window.partitionBy(*keys).orderBy("batch_day")
    values = F.struct(*attributes)
    changes = daily.withColumn(
        "unchanged", values.eqNullSafe(F.lag(values).over(by_day))
    ).filter("NOT unchanged")
    return changes.select(
        *keys,
        *attributes,
        F.row_number().over(by_day).alias("version_number"),
        F.col("batch_day").alias("valid_from"),
        F.lead("batch_day").over(by_day).alias("valid_to"),
    )


def join_scd2_on_batch_day(
    df: DataFrame, versions: DataFrame, key: str, join: JoinFn = lookup
) -> DataFrame:
    """Add the attributes of the :func:`build_scd2_versions` row that is valid on each row's ``batch_day``."""
    is_effective = F.expr(
        "valid_from <= batch_day AND (valid_to IS NULL OR batch_day < valid_to)"
    )
    return join(df, versions, key, where=is_effective).drop(
        "version_number", "valid_from", "valid_to"
    )


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    stamp_alias: str,
    stamp: str = LOAD_TIMESTAMP_COLUMN,
) -> DataFrame:
    """For each distinct key and timestamp in ``df``, return the latest ``history`` record as of that time, if any.

    ``history`` has one row per key and timestamp; its timestamp is returned as ``stamp_alias``. The result
    can be equi-joined back to ``df``. ``stamp`` names the timestamp column, which may be of any orderable type.

    A range join would compare each row with its key's entire history, and a window over the key would
    send a hot key's rows to one task. Instead, history records and lookup timestamps are sorted together and
    range-partitioned, and the running count of history records identifies the latest one at each timestamp.
    """
    attributes = [name for name in history.columns if name not in (key, stamp)]
    events = history.select(
        key,
        stamp,
        F.struct(F.col(stamp).alias(stamp_alias), *attributes).alias("known"),
    )
    lookup_times = df.filter(F.isnotnull(key)).select(key, stamp).distinct()
    timeline = lookup_times.unionByName(events, allowMissingColumns=True)
    timeline = timeline.withColumn("deliveries", F.isnotnull("known").cast("int"))
    ranked = with_global_rank(
        timeline, [F.col(key), F.col(stamp), F.desc("deliveries")], "deliveries"
    )

    join_keys = [key, "running_deliveries"]
    versions = ranked.filter("deliveries = 1").select(*join_keys, "known")
    probes = ranked.filter("deliveries = 0").drop("known")
    return lookup(probes, versions, join_keys, "inner").select(key, stamp, "known.*")
