"""Market basket analysis: frequent pairs and itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

TILE_SIZE = 64


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all item pairs that co-occur in at least ``min_baskets`` baskets, with exact counts.

    ``basket_items`` has non-null ``basket`` and ``item`` columns. The result has ``item_a`` < ``item_b``, the
    number of ``baskets`` containing both, and ``lift``, the ratio of that count to the one expected by chance.

    Enumerating the pairs of a huge basket is quadratic, and nearly all of those pairs never recur.
    However, a frequent pair must also co-occur outside each item's ``min_baskets - 1`` largest baskets.
    Those baskets are therefore deferred if they exceed ``tile_size`` items, and later checked only for
    candidate pairs found elsewhere. The remaining large baskets use a tiled self-join across many tasks.

    Most pairs co-occur only once, so each item carries a bitmask, ``mark``, with a hashed bit per large
    basket in its lower half and per deferred basket in its upper half. An infrequent pair is pruned right
    after counting, before any further join, if its bitmasks show that no deferred basket contains both items.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_sizes = materialize(sizes.filter(F.col("size") > tile_size))
    small_baskets = lookup(basket_items, large_sizes, "basket", "left_anti")
    large_baskets = lookup(basket_items, large_sizes, "basket", "inner")

    # Spark applies the rank limit in each task before this window's shuffle, so a hot item does not cause skew.
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred = large_baskets.withColumn(
        "rank", F.row_number().over(largest_first)
    ).filter(F.col("rank") < min_baskets)
    bitmask = F.bit_or(_basket_bitmask(F.col("basket")))
    deferred_by_item = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("held"), bitmask.alias("held_bits")
    )
    items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("own"))
        .join(deferred_by_item, "item", "left")
        .join(
            large_baskets.groupBy("item").agg(bitmask.alias("large_bits")),
            "item",
            "left",
        )
        .withColumn("held", F.coalesce("held", F.array()))
        .filter(F.col("own") >= min_baskets)
        .selectExpr(
            "item",
            "own",
            "held",
            "shiftleft(coalesce(held_bits, 0), 32) | coalesce(large_bits, 0) AS mark",
        )
    )
    small_baskets = lookup(
        small_baskets, items.filter("mark <> 0").select("item", "mark"), "item"
    ).fillna(0, "mark")
    non_deferred = lookup(
        large_baskets,
        items,
        "item",
        "inner",
        where=~F.array_contains("held", F.col("basket")),
    )

    cooccurrences = _pairs_in_small_baskets(small_baskets).unionByName(
        _pairs_by_tiled_join(non_deferred, tile_size)
    )
    pair_counts = cooccurrences.groupBy("item_a", "mark_a", "item_b", "mark_b").agg(
        F.count("*").alias("seen")
    )
    may_share_deferred = (
        F.expr(
            "(shiftrightunsigned(mark_a, 32) & mark_b) | (shiftrightunsigned(mark_b, 32) & mark_a)"
        )
        != 0
    )
    pair_counts = pair_counts.filter(
        (F.col("seen") >= min_baskets) | may_share_deferred
    )
    for side in "ab":
        item_stats = items.drop("mark").toDF(
            f"item_{side}", f"own_{side}", f"held_{side}"
        )
        pair_counts = lookup(pair_counts, item_stats, f"item_{side}", "inner")
    pairs = _add_deferred_basket_counts(pair_counts, large_baskets, min_baskets).filter(
        F.col("baskets") >= min_baskets
    )

    num_baskets = sizes.agg(F.count("size")).scalar()
    lift = (
        F.col("baskets").cast("double")
        * num_baskets
        / (F.col("own_a").cast("double") * F.col("own_b"))
    )
    return pairs.select("item_a", "item_b", "baskets", lift.alias("lift"))


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: Fraction, min_baskets: int
) -> DataFrame:
    """Return frequent sets of ``items`` with their ``baskets`` count, for low-cardinality items such as labels."""
    baskets = materialize(
        basket_items.groupBy("basket")
        .agg(F.collect_set("item").alias("items"))
        .drop("basket")
    )
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(num_baskets * min_support))
    if min_count > num_baskets:
        return baskets.limit(0).withColumn("baskets", F.lit(0).cast("bigint"))
    # FP-growth takes a support fraction and rounds the count up; subtracting 0.5 keeps the threshold exact.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / num_baskets).fit(
        baskets
    )
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").alias("baskets")
    )


def _basket_bitmask(basket: Column) -> Column:
    """Hash a basket to a single bit in the lower 32 bits of ``mark``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(basket), F.lit(32))
    )


def _pairs_in_small_baskets(basket_items: DataFrame) -> DataFrame:
    left = basket_items.selectExpr("basket", "item AS item_a", "mark AS mark_a")
    right = basket_items.selectExpr("basket", "item AS item_b", "mark AS mark_b")
    return (
        left.join(right.hint("merge"), "basket")
        .filter("item_a < item_b")
        .drop("basket")
    )


def _pairs_by_tiled_join(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Hash items into tiles and self-join on tile pairs, with about ``tile_size`` rows per join key on each side."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    tiled = basket_items.select(
        "basket",
        "item",
        "mark",
        F.pmod(F.xxhash64("item"), num_tiles),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)),
    )
    join_keys = ["basket", "tile_a", "tile_b"]
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    left = tiled.toDF("basket", "item_a", "mark_a", "tile_a", "tile_b").repartition(
        num_partitions, *join_keys
    )
    right = tiled.toDF("basket", "item_b", "mark_b", "tile_b", "tile_a").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("item_a < item_b")
        .drop(*join_keys)
    )


def _add_deferred_basket_counts(
    pair_counts: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Add to each pair's count the deferred baskets of either item that also contain the other."""
    shared_bits = F.expr("mark_a & mark_b")
    candidate_baskets = F.filter(
        F.array_union("held_a", "held_b"),
        lambda basket: _basket_bitmask(basket).bitwiseAND(shared_bits) != 0,
    )
    candidate_pairs = pair_counts.withColumn("held", candidate_baskets)
    probes = (
        candidate_pairs.filter(F.col("seen") + F.size("held") >= min_baskets)
        .withColumn("basket", F.explode_outer("held"))
        .withColumn(
            "item", F.expr("if(array_contains(held_a, basket), item_b, item_a)")
        )
    )
    joined = lookup(probes, large_baskets, ["basket", "item"])
    return joined.groupBy("item_a", "item_b", "own_a", "own_b").agg(
        (F.max("seen") + F.count("size")).alias("baskets")
    )
