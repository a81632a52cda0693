"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

TILE_SIZE = 512


def find_fuzzy_matches(records: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return record pairs in the same ``block`` whose ``text`` is equal or differs by one insertion or substitution.

    ``records`` has a unique ``id`` and non-null ASCII ``text``. The result has ``id_a`` < ``id_b``,
    ``block`` and ``distance``. Strings are deduplicated into distinct spellings before matching and joined
    back to their records at the end, so the cost scales with input and output size rather than block size.
    """
    records = materialize(records)
    spellings = materialize(
        records.groupBy("block", "text").agg(
            F.min("id").alias("spelling"), F.count("*").alias("members")
        )
    )
    exact_matches = spellings.filter("members > 1").selectExpr(
        "spelling AS spelling_a",
        "spelling AS spelling_b",
        "members AS members_a",
        "block",
        "0 AS distance",
    )
    matches = exact_matches.unionByName(_find_one_edit_pairs(spellings))

    # Salt the records of a common spelling into tiles to spread pair generation across tasks.
    members = lookup(records, spellings, ["block", "text"], "inner")
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / tile_size))
    left = members.select(
        F.col("spelling").alias("spelling_a"),
        salt.alias("tile"),
        F.col("id").alias("one"),
    )
    right = members.selectExpr("spelling AS spelling_b", "id AS other")
    salted = matches.withColumn(
        "tile",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("members_a") / tile_size) - 1)),
    )
    num_partitions = get_shuffle_partitions(records.sparkSession)
    with_right_ids = lookup(salted, right, "spelling_b", "inner").repartition(
        num_partitions, "spelling_a", "tile"
    )
    pairs = with_right_ids.join(left, ["spelling_a", "tile"]).filter(
        "distance = 1 OR one < other"
    )
    return pairs.selectExpr(
        "least(one, other) AS id_a", "greatest(one, other) AS id_b", "block", "distance"
    )


def _find_one_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return the pairs of distinct spellings at edit distance 1.

    Two such strings share a prefix and a suffix around one position, where each has one character or none.
    Each string therefore gets a (prefix, suffix) join key for every character and insertion point. Strings
    with the same key differ only at that position, which limits a key to one string per alphabet character.

    Each character is hashed with its offset from the start, and again with its offset from the end. A key
    is built from two cumulative XORs, so the cost per character is independent of string length.
    """
    with_length = spellings.repartition("spelling").withColumns(
        {"block": F.xxhash64("block"), "size": F.length("text")}
    )
    # Append an empty string so that the insertion point at the end gets a row.
    char_array = F.array_append(F.split("text", ""), "")
    chars = with_length.select(
        "spelling", "block", "size", F.posexplode(char_array).alias("place", "letter")
    )
    forward_hash = F.xxhash64("place", "letter")
    reverse_hash = F.xxhash64(F.col("place") - F.col("size") - 1, "letter")
    spelling_window = Window.partitionBy("spelling")
    prefix_hash = (
        F.bit_xor(forward_hash)
        .over(spelling_window.orderBy("place"))
        .bitwiseXOR(forward_hash)
    )
    suffix_hash = F.bit_xor(reverse_hash).over(spelling_window.orderBy(F.desc("place")))
    hashed = chars.withColumns({"before": prefix_hash, "rest": suffix_hash})
    next_suffix_hash = F.when(
        F.col("letter") != "", F.col("rest").bitwiseXOR(reverse_hash)
    )
    edit_positions = hashed.withColumn(
        "after", F.explode(F.array_compact(F.array("rest", next_suffix_hash)))
    )
    keys = edit_positions.select(
        "spelling", "place", F.xxhash64("block", "before", "after").alias("around")
    )
    right_keys = keys.withColumnRenamed("spelling", "spelling_b").hint("merge")
    candidates = keys.withColumnRenamed("spelling", "spelling_a").join(
        right_keys, ["around", "place"]
    )
    pairs = candidates.filter("spelling_a < spelling_b").groupBy(
        "spelling_a", "spelling_b"
    )
    pairs = pairs.agg(F.min("place").alias("place"))

    # Compare the actual strings to rule out hash collisions. Spark's levenshtein would take quadratic time.
    left = spellings.selectExpr(
        "spelling AS spelling_a", "text AS a", "members AS members_a", "block"
    )
    right = spellings.selectExpr("spelling AS spelling_b", "text AS b")
    text_pairs = lookup(
        lookup(pairs, left, "spelling_a", "inner"), right, "spelling_b", "inner"
    )
    verified = text_pairs.filter(
        "left(a, place) = left(b, place) AND "
        "substr(a, place + 1 + int(length(a) >= length(b))) = substr(b, place + 1 + int(length(b) >= length(a)))"
    )
    return verified.select(
        "spelling_a", "spelling_b", "members_a", "block", F.lit(1).alias("distance")
    )
