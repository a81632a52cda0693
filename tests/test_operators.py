"""Tests that compare the generic operators with brute-force results, using many small partitions."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import LOAD_TIMESTAMP_COLUMN
from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.gaps import find_gaps
from tallyhouse.operators.near_matches import find_fuzzy_matches
from tallyhouse.operators.ranking import exact_percentiles, with_global_rank
from tallyhouse.operators.temporal import lookup_as_of
from tests.builders import march_timestamp
from tests.comparing import rows, settings


@pytest.fixture(autouse=True)
def many_tasks(spark):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def draw():
    return random.Random(5)


def create_df(spark, records, *columns):
    return spark.createDataFrame(
        pa.table(dict(zip(columns, map(list, zip(*records)))))
    ).repartition(4)


def test_connected_components_with_long_chains_hubs_and_random_edges(spark, draw):
    nodes = [f"n{i:04d}" for i in range(3000)]
    ordered_chain = nodes[:500]
    shuffled_chain = draw.sample(nodes[500:1500], 1000)
    spokes = nodes[1500:2000]
    remaining_nodes = nodes[2000:]
    edges = [
        *zip(ordered_chain, ordered_chain[1:]),
        *zip(shuffled_chain, shuffled_chain[1:]),
    ]
    edges += [(spokes[-1], spoke) for spoke in spokes] + [
        tuple(draw.choices(remaining_nodes, k=2)) for _ in range(600)
    ]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert (
        rows(
            find_connected_components(
                create_df(spark, edges + edges[:50], "one", "other")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "min_baskets, tile_size", [(1, 4), (2, 4), (3, 4), (3, 1), (4, 9), (3, 100)]
)
def test_frequent_pairs(spark, draw, min_baskets, tile_size):
    baskets = [
        sorted(draw.sample(range(40), size))
        for size in [40, 30, 30, 12, 12, 9, 5, 5, *[1, 2, 3, 4] * 25]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, count, count * len(baskets) / (item_counts[a] * item_counts[b]))
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_df(spark, basket_items + basket_items[::7], "basket", "item"),
        min_baskets,
        tile_size,
    )
    assert rows(pairs_df) == rows(expected)


def test_frequent_pairs_avoids_pair_explosion_for_two_large_baskets(spark):
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    basket_items_df = large_baskets_df.union(
        create_df(spark, [(2, 5), (2, 9)], "basket", "item")
    )
    assert rows(find_frequent_pairs(basket_items_df, 3)) == [(5, 9, 3, 1.0)]


def test_fuzzy_matches(spark, draw):
    def edit_distance(left, right):
        if not left or not right:
            return len(left + right)
        if left[0] == right[0]:
            return edit_distance(left[1:], right[1:])
        return 1 + min(
            edit_distance(left[1:], right),
            edit_distance(left, right[1:]),
            edit_distance(left[1:], right[1:]),
        )

    records = [
        (i, draw.choice("xy"), "".join(draw.choices("aab", k=draw.randint(1, 5))))
        for i in range(200)
    ]
    expected = [
        (a, b, block, edit_distance(text, other_text))
        for (a, block, text), (b, other_block, other_text) in combinations(records, 2)
        if block == other_block and edit_distance(text, other_text) <= 1
    ]
    assert rows(
        find_fuzzy_matches(
            create_df(spark, records, "id", "block", "text"), tile_size=3
        )
    ) == rows(expected)


def test_exact_percentiles(spark, draw):
    values = {
        "wide": [draw.randint(-50_000, 50_000) for _ in range(999)],
        "tied": [4096] * 30 + [4095] * 10,
    }
    values |= {
        f"few{size}": [draw.randint(-5000, 5000) for _ in range(size)]
        for size in range(1, 9)
    }
    percentiles = {"least": 1, "lower": 25, "upper": 75, "greatest": 100}
    expected = [
        (
            key,
            *(
                sorted(group)[math.ceil(len(group) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, group in values.items()
    ]
    records = [(key, value) for key, group in values.items() for value in group]
    assert rows(
        exact_percentiles(
            create_df(spark, records, "key", "value"), "key", "value", percentiles
        )
    ) == rows(expected)


def test_global_rank_across_partitions_with_ties(spark, draw):
    amounts = [draw.choice([7, 7, 7, draw.randint(-99, 99)]) for _ in range(500)]
    records = sorted(enumerate(amounts), key=lambda row: -row[1])
    running_totals = accumulate(amount for _, amount in records)
    expected = [
        (*record, rank, total)
        for rank, (record, total) in enumerate(zip(records, running_totals), start=1)
    ]
    ranked_df = with_global_rank(
        create_df(spark, records, "id", "amount"),
        [F.desc("amount"), F.asc("id")],
        "amount",
    )
    assert rows(ranked_df) == rows(expected)


def test_finds_gaps_within_and_across_blocks(spark, draw):
    ids = [*draw.choices(range(-150, 150), k=200), -(2**63), 2**63 - 1]
    expected = [
        (prev_id + 1, next_id - 1)
        for prev_id, next_id in pairwise(sorted(ids))
        if next_id - prev_id > 1
    ]
    records = [(row_id,) for row_id in [*ids, None]]
    assert (
        rows(find_gaps(create_df(spark, records, "id"), "id", block_bits=2)) == expected
    )


def test_as_of_lookup(spark, draw):
    def sample_key_timestamps(count):
        return {
            (
                draw.choice("aaabcd"),
                march_timestamp(draw.randint(1, 20), draw.choice([0, 9, 23])),
            )
            for _ in range(count)
        }

    lookups = sample_key_timestamps(300)
    versions_by_key = defaultdict(list)
    history = [
        (key, timestamp, f"{key} {timestamp}")
        for key, timestamp in sorted(sample_key_timestamps(25))
    ]
    for key, timestamp, value in history:
        versions_by_key[key].append((timestamp, value))
    expected = [
        (key, timestamp, *max(candidates))
        for key, timestamp in lookups
        if (
            candidates := [
                version for version in versions_by_key[key] if version[0] <= timestamp
            ]
        )
    ]
    lookups_df = create_df(
        spark,
        [*lookups, *lookups, (None, march_timestamp(20))],
        "key",
        LOAD_TIMESTAMP_COLUMN,
    )
    actual_df = lookup_as_of(
        lookups_df,
        create_df(spark, history, "key", LOAD_TIMESTAMP_COLUMN, "value"),
        "key",
        "known_since",
    )
    assert rows(actual_df) == rows(expected)


def test_fuzzy_matching_handles_long_strings_in_near_linear_time(spark):
    text = "".join(random.Random(0).choices("abc", k=300_000))
    texts = [text, text[:1000] + text[1001:], text[:-5] + "z" + text[-4:], text[::-1]]
    df = spark.createDataFrame(
        pa.table({"id": range(4), "block": ["one"] * 4, "text": texts})
    )
    assert rows(find_fuzzy_matches(df)) == [(0, 1, "one", 1), (0, 2, "one", 1)]
