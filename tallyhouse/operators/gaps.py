"""Gap detection in integer sequences without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_global_rank

BLOCK_BITS = 14


def find_gaps(df: DataFrame, column: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return each range of integers missing between a column's values, from ``first_missing`` to ``last_missing``.

    Values are partitioned into blocks, so a window holds at most ``2**block_bits`` distinct values. Gaps
    that cross a block boundary are found by comparing each non-empty block with the next one.
    """
    numbers = df.select(
        F.col(column).alias("number"), F.shiftright(column, block_bits).alias("block")
    ).dropna()
    next_number = F.lead("number").over(Window.partitionBy("block").orderBy("number"))
    within_block = numbers.distinct().select(
        F.col("number").alias("before"), next_number.alias("after")
    )

    bounds = numbers.groupBy("block").agg(
        F.min("number").alias("least"), F.max("number").alias("greatest")
    )
    blocks = with_global_rank(bounds, [F.asc("block")])
    ends = blocks.selectExpr("place", "greatest AS before")
    next_starts = blocks.selectExpr("place - 1 AS place", "least AS after")
    adjacent = within_block.unionByName(ends.join(next_starts, "place").drop("place"))
    return adjacent.filter("before < after - 1").selectExpr(
        "before + 1 AS first_missing", "after - 1 AS last_missing"
    )
