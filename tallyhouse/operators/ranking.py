"""Exact ranks, running totals and quantiles, without sorting a whole table or a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.literals import number_array
from tallyhouse.storage.scratch import materialize

BAND_WIDTH = 4096


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], *sum_columns: str
) -> DataFrame:
    """Add a 1-based global row number, ``place``, and a ``running_<column>`` total for each non-null sum column.

    The rows are range-partitioned and ranked within each partition, then offset by the totals of the
    preceding partitions. The partitions are materialized because their bounds come from sampling and
    could change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
    aggregates = {
        "place": F.count("*"),
        **{f"running_{column}": F.sum(column) for column in sum_columns},
    }
    totals_df = partitioned.groupBy("slice").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    # One row per shuffle partition, which bounds the collect.
    totals = {row["slice"]: row for row in totals_df.collect()}

    def get_partition_offset(name: str) -> Column:
        subtotals = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        return number_array(
            accumulate(subtotals, initial=0), dict(totals_df.dtypes)[name]
        )[F.col("slice")]

    window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = (
        (get_partition_offset(name) + agg.over(window)).alias(name)
        for name, agg in aggregates.items()
    )
    return partitioned.select(*df.columns, *running_totals)


def reaches_percentile(
    cumulative_count: Column, total_count: Column, percent: int
) -> Column:
    """Return true from position ceiling(total_count * percent / 100) onward. Integer arithmetic keeps this exact."""
    return cumulative_count * 100 >= total_count * percent


def exact_percentiles(
    df: DataFrame, key: str, column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles of a non-null integer column per non-null key, with one column per named percentile.

    The percentile p of n values is the one at position ceiling(n * p / 100). Spark's built-in exact
    percentile keeps a group's values in one buffer. Here the values are counted in bins first, and only
    the bins that contain a target position are expanded. A window therefore holds one row per bin of a
    key, or at most :data:`BAND_WIDTH` rows of one bin.
    """
    binned = df.withColumn("band", F.floor(F.col(column) / BAND_WIDTH))
    key_window = Window.partitionBy(key)
    bins = binned.groupBy(key, "band").agg(F.count("*").alias("band_rows"))
    bins = bins.withColumns(
        {
            "all_rows": F.sum("band_rows").over(key_window),
            "before": F.sum("band_rows").over(key_window.orderBy("band"))
            - F.col("band_rows"),
        }
    )
    offset = F.col("before")
    total_count = F.col("all_rows")
    contains_percentile = [
        ~reaches_percentile(offset, total_count, percent)
        & reaches_percentile(offset + F.col("band_rows"), total_count, percent)
        for percent in percentiles.values()
    ]
    histogram = binned.groupBy(key, "band", column).agg(F.count("*").alias("rows"))
    candidates = histogram.join(
        bins.filter(F.array_contains(F.array(*contains_percentile), True)),
        [key, "band"],
    )

    ranked = candidates.withColumn(
        "so_far",
        offset + F.sum("rows").over(Window.partitionBy(key, "band").orderBy(column)),
    )
    return ranked.groupBy(key).agg(
        *(
            F.min(
                F.when(
                    reaches_percentile(F.col("so_far"), total_count, percent),
                    F.col(column),
                )
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
