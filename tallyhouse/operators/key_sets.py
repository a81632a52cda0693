"""Membership tests against large key sets that avoid shuffling large, wide DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions import quoted
from tallyhouse.operators.lookup import lookup
from tallyhouse.storage.scratch import materialize

BLOCK_BITS = 10
# About 50 MB of bitmaps, representing up to 268 million IDs.
MAX_BLOCKS = 2**18
BLOOM_FILTER_BITS = 2**24
BLOCK = "key_set_block"
WORDS = "key_set_words"
SLOT = "key_set_slot"
FOUND = "key_set_found"


class KeySet:
    """The set of ``keys`` in ``members``, which may contain duplicates. Nulls match only if ``null_safe`` is set.

    A few million keys are too many for Spark to broadcast, so a join on them shuffles every row. If the
    last key column is an integer, adjacent keys are packed into bitmaps that are broadcast instead, which
    avoids the shuffle (see ``in_place``). Other key types, and integers that need more than
    :data:`MAX_BLOCKS` bitmaps, fall back to a regular join. Both strategies are exact.
    """

    def __init__(
        self, members: DataFrame, keys: Sequence[str], *, null_safe: bool = False
    ):
        self._members = members.select(*keys)
        self._keys = list(keys)
        self._null_safe = null_safe
        self._bitmaps = self._packed()

    @property
    def in_place(self) -> bool:
        return self._bitmaps is not None

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        if self.in_place:
            return self.flagged(df, FOUND).filter(FOUND).drop(FOUND)
        return lookup(
            df, self._members, self._keys, "left_semi", null_safe=self._null_safe
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        if self.in_place:
            return self.flagged(df, FOUND).filter(~F.col(FOUND)).drop(FOUND)
        return lookup(
            df, self._members, self._keys, "left_anti", null_safe=self._null_safe
        )

    def flagged(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key is in the set."""
        if not self.in_place:
            distinct_keys = self._members.distinct().withColumn(name, F.lit(True))
            return lookup(
                df, distinct_keys, self._keys, null_safe=self._null_safe
            ).fillna(False, name)
        block, word_index, mask = self._position()
        join_keys = [*self._keys[:-1], BLOCK]
        joined = lookup(
            df.withColumn(BLOCK, block),
            F.broadcast(self._bitmaps),
            join_keys,
            null_safe=self._null_safe,
        )
        is_member = F.coalesce(
            F.get(WORDS, word_index).bitwiseAND(mask) != 0, F.lit(False)
        )
        return joined.withColumn(name, is_member).drop(BLOCK, WORDS)

    def _packed(self) -> DataFrame | None:
        threshold = self._members.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        if threshold.startswith("-") or not isinstance(
            self._members.schema[-1].dataType, IntegralType
        ):
            return None
        block, word_index, mask = self._position()
        bits = self._members.select(
            *self._keys[:-1],
            block.alias(BLOCK),
            word_index.alias(WORDS),
            mask.alias(FOUND),
        )
        words_sql = ", ".join(
            f"bit_or(if({WORDS} = {i}, {FOUND}, 0L))"
            for i in range(2**BLOCK_BITS // 64)
        )
        bitmaps = materialize(
            bits.groupBy(*self._keys[:-1], BLOCK).agg(
                F.expr(f"array({words_sql})").alias(WORDS)
            )
        )
        return bitmaps if bitmaps.count() <= MAX_BLOCKS else None

    def _position(self) -> tuple[Column, Column, Column]:
        """Return the last key column's block ID, 64-bit word index and bitmask. Null gets its own block."""
        key_sql = f"bigint({quoted(self._keys[-1])})"
        offset = f"int(coalesce({key_sql}, 0) & {2**BLOCK_BITS - 1})"
        block = F.expr(f"shiftright({key_sql}, {BLOCK_BITS})")
        return (
            block,
            F.expr(f"shiftright({offset}, 6)"),
            F.expr(f"shiftleft(1L, {offset} & 63)"),
        )


class BloomFilter:
    """A Bloom filter of a few megabytes over a single-column DataFrame of any type, including nulls.

    It can return false positives but no false negatives, so it can pre-filter the input of an exact
    join but cannot replace the join.
    """

    def __init__(self, values: DataFrame):
        self._slots = KeySet(
            values.select(_hash_slot(quoted(values.columns[0]))), [SLOT]
        )

    def flagged(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is false only if ``column`` is definitely not in the set."""
        if not self._slots.in_place:
            return df.withColumn(name, F.lit(True))
        return self._slots.flagged(df.withColumn(SLOT, _hash_slot(column)), name).drop(
            SLOT
        )

    def passing(self, df: DataFrame, column: str) -> DataFrame:
        return self.flagged(df, column, FOUND).filter(FOUND).drop(FOUND)

    def ruled_out(self, df: DataFrame, column: str) -> DataFrame:
        return self.flagged(df, column, FOUND).filter(~F.col(FOUND)).drop(FOUND)


def _hash_slot(column: str) -> Column:
    # Cast to string so that a number hashes to the same slot regardless of its type's width.
    return F.pmod(
        F.xxhash64(F.col(column).cast("string")), F.lit(BLOOM_FILTER_BITS)
    ).alias(SLOT)
