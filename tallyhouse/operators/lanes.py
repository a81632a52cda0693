"""Multiple lookup joins on a large, wide DataFrame that is shuffled only once."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import is_broadcastable, lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.table import BUCKET_COLUMN, NUM_BUCKETS

# Below this row count, the bucketing overhead outweighs the shuffles it saves.
MIN_ROWS = 500_000
ROWS_PER_LANE = 500_000
SPLITS_PER_BUCKET = 4
RUN_BITS = 10
LANES_PER_BITMAP = 1024
BITMAP, WORDS, PLACE, WORD, BIT = (
    f"asked_{name}" for name in ("bitmap", "words", "place", "word", "bit")
)

JoinFn = Callable[..., DataFrame]
EnrichFn = Callable[[DataFrame, JoinFn], DataFrame]


class BucketPartitioner:
    """Assigns ``candidates`` to buckets, co-locating rows of the same table partition (``part``).

    Joining two dimension tables that are too large to broadcast, then repartitioning by ``part``, shuffles
    the rows three times. Here they are shuffled into buckets once, and only each bucket's distinct join keys
    and their dimension rows are shuffled for the joins. A hot key is looked up once per bucket, and a large
    table partition is split into ID ranges, so neither overloads a single task. A dimension table under the
    broadcast threshold is broadcast as is, without gathering its join keys.
    """

    def __init__(self, candidates: DataFrame, id_column: str, part: Column):
        self._candidates = candidates
        self._id_column = id_column
        self._part = part
        self._rows = candidates.count()

    @property
    def are_needed(self) -> bool:
        return self._rows > MIN_ROWS

    def described(self, df: DataFrame, enrich: EnrichFn) -> DataFrame:
        """Return ``enrich(df, join)`` clustered by ``part``. ``df`` holds at most one of the candidates per ID.

        ``join(df, dim_df, key, where=None)`` is equivalent to a left :func:`lookup`.
        """
        spark = df.sparkSession
        if not self.are_needed:
            enriched = enrich(df, lookup)
            return (
                enriched
                if get_shuffle_partitions(spark) <= NUM_BUCKETS
                else enriched.repartition(self._part)
            )

        width = max(
            math.ceil(self._rows / ROWS_PER_LANE), spark.sparkContext.defaultParallelism
        )
        bucket = self._lane(width)

        def join(
            bucketed_df: DataFrame,
            dim_df: DataFrame,
            key: str,
            where: Column | None = None,
        ) -> DataFrame:
            if is_broadcastable(dim_df):
                return lookup(bucketed_df, F.broadcast(dim_df), key, where=where)
            key_bitmaps = _packed(
                self._candidates.select(bucket.alias(BUCKET_COLUMN), key), key, width
            )
            bucketed_dim = _explode_bucket_bitmap(
                key_bitmaps.join(dim_df, key)
            ).repartitionById(width, BUCKET_COLUMN)
            aliases = {name: f"looked_up_{name}" for name in (BUCKET_COLUMN, key)}
            conditions = [
                F.col(name) == F.col(alias) for name, alias in aliases.items()
            ]
            if where is not None:
                conditions.append(where)
            bucketed_dim = bucketed_dim.withColumnsRenamed(aliases).hint("shuffle_hash")
            return bucketed_df.join(bucketed_dim, conditions, "left").drop(
                *aliases.values()
            )

        enriched = enrich(
            df.withColumn(BUCKET_COLUMN, bucket).repartitionById(width, BUCKET_COLUMN),
            join,
        )
        # Rows with adjacent IDs have similar values, so sorting by ID improves file compression.
        return enriched.drop(BUCKET_COLUMN).sortWithinPartitions(self._id_column)

    def _lane(self, width: int) -> Column:
        (max_partition_rows,) = (
            self._candidates.groupBy(self._part).count().agg(F.max("count")).first()
        )
        num_splits = math.ceil(
            max_partition_rows * width * SPLITS_PER_BUCKET / self._rows
        )
        id_range = F.shiftright(F.col(self._id_column).try_cast("bigint"), RUN_BITS)
        return F.pmod(
            F.hash(self._part, F.pmod(F.hash(id_range), F.lit(num_splits))),
            F.lit(width),
        )


def _packed(bucket_keys: DataFrame, key: str, width: int) -> DataFrame:
    """Pack the buckets that contain each key into bitmaps, so the key is not shuffled once per bucket."""
    bitmap_id = (
        F.expr(f"int({BUCKET_COLUMN} div {LANES_PER_BITMAP})")
        if width > LANES_PER_BITMAP
        else F.lit(0)
    )
    offset = f"({BUCKET_COLUMN} % {LANES_PER_BITMAP})"
    indices = range(math.ceil(min(width, LANES_PER_BITMAP) / 64))
    words = (
        F.expr(f"bit_or(if({offset} div 64 = {i}, shiftleft(1L, {offset} % 64), 0L))")
        for i in indices
    )
    return (
        bucket_keys.withColumn(BITMAP, bitmap_id)
        .groupBy(key, BITMAP)
        .agg(F.array(*words).alias(WORDS))
    )


def _explode_bucket_bitmap(packed: DataFrame) -> DataFrame:
    """Replicate each row once per bucket set in its bitmap."""
    words = packed.select("*", F.posexplode(WORDS).alias(PLACE, WORD)).filter(
        F.col(WORD) != 0
    )
    bits = words.withColumn(BIT, F.expr("explode(sequence(0, 63))")).filter(
        F.getbit(WORD, BIT) == 1
    )
    bucket = F.col(BITMAP) * LANES_PER_BITMAP + F.col(PLACE) * 64 + F.col(BIT)
    return bits.withColumn(BUCKET_COLUMN, bucket).drop(BITMAP, WORDS, PLACE, WORD, BIT)
