"""Bloom filter for selective joins, to avoid shuffling wide rows that will not match."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
MAX_BITS = 2**28


def bloom_filter_condition(keys: DataFrame) -> Column:
    """Build a Bloom filter predicate from the materialized ``keys``, applied to columns with the same names.

    The bitmap is capped at :data:`MAX_BITS` (32 MB), which bounds the collect and the broadcast. There are no false
    negatives. The false positive rate is about 3% and rises towards 100% beyond 8 million keys, so the join is
    still required.
    """
    key_count = keys.count()
    if key_count > MAX_BITS:
        return F.lit(True)
    bitmap = np.zeros(min(key_count * BITS_PER_KEY, MAX_BITS) // 64 + 1, np.int64)
    position = F.pmod(F.xxhash64(*keys.columns), F.lit(64 * len(bitmap)))
    positions_by_word = keys.select(position.alias("position")).groupBy(
        F.shiftright("position", 6).alias("word")
    )
    words = positions_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(position % 64))) AS bits")
    ).toArrow()
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    broadcast_bitmap = keys.sparkSession.sparkContext.broadcast(bitmap)

    def is_set(positions: pa.Array) -> pa.Array:
        bit_indices = positions.to_numpy()
        return pa.array(
            (broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        )

    return F.arrow_udf(is_set, "boolean")(position)
