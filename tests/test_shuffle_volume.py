"""Tests that jobs shuffle each order line only about once when dimensions and batches are too large to broadcast."""

import json
import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS
from tallyhouse.operators import lanes
from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.plans import marts
from tallyhouse.queries import statements
from tallyhouse.queries.index import all_queries
from tests.builders import (
    march_timestamp,
    make_customer,
    make_order,
    product,
    write_dataset,
)
from tests.comparing import assert_same_rows, rows, settings, run_reference_sql
from tests.stages import finished_stages

LINES, WIDTH = 1000, 6000
NARROW_LINES, KEYS = 20_000, 500
NO_BROADCAST_CONF = {
    "spark.sql.shuffle.partitions": "17",
    "spark.sql.autoBroadcastJoinThreshold": "1",
}
# Shuffle write limit per query, as a multiple of the total text size of all order lines.
ALLOWED_SHUFFLES = {
    "withdraw_batch_day": 2,
    "backfill_with_restart": 2,
    "reenrich_late_dimensions": 2,
    "upsert_order_lines": 1.5,
    "daily_run_on_history": 1.5,
    "gold_customer_rerun_merge": 2.5,
    "erase_inactive_customers": 1.6,
    "stream_enriched_orders": 1.5,
    "archive_raw_history": 1,
    "gold_profit_by_customer": 1.5,
    "report_profit_by_customer": 1.5,
    "profit_table_drift": 1.6,
    "enrich_order_lines": 1.5,
    "silver_enriched_orders_full_load": 1.5,
}


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(lanes, "MIN_ROWS", 50)
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="module")
def wide_shop(tmp_path_factory):
    """Build a dataset of synthetic order lines whose random, incompressible ship mode dominates shuffle size."""
    rng = random.Random(1)

    def make_wide_order(i, day):
        ids = {
            "customer_id": f"C{i % 41}" if i % 97 else None,
            "product_id": f"P{i % 43}",
        }
        order_date = "1/2/2021" if i % 41 == 3 else "1/2/2024"
        return make_order(
            i * 200,
            march_timestamp(day),
            ship_mode=rng.randbytes(WIDTH // 2).hex(),
            order_date=order_date,
            **ids,
        )

    orders = [make_wide_order(i, 17 if i % 4 else 18) for i in range(LINES)]
    orders += [make_wide_order(i, 18) for i in range(0, LINES, 31)]
    customers = [make_customer(f"C{i}", march_timestamp(17)) for i in range(1, 40)]
    customers += [make_customer("C0"), make_customer("C1", country="Changed")]
    products = [product(f"P{i}", march_timestamp(17)) for i in range(1, 42)]
    products += [
        product("P0"),
        product("P1", category="Changed"),
        product("P2", state="West"),
    ]
    landing_json = json.dumps(
        [
            {"Row ID": i * 200, "Customer ID": "C2", "Profit": 5}
            for i in range(0, 1200, 50)
        ]
    )
    return write_dataset(
        tmp_path_factory.mktemp("wide"),
        orders,
        customers,
        products,
        {ORDERS: [landing_json]},
    )


@pytest.mark.parametrize("name", ALLOWED_SHUFFLES)
def test_shuffle_volume_is_within_limit(spark, wide_shop, name):
    with finished_stages(spark) as stages:
        result = all_queries()[name](spark, wide_shop).toArrow()
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages) / (LINES * WIDTH)
        < ALLOWED_SHUFFLES[name]
    )
    if name in statements.names():
        assert_same_rows(result, run_reference_sql(wide_shop, name))


def test_single_occurrence_pairs_are_shuffled_once(spark):
    # Baskets are straight lines through a prime-sized grid: every item is in many baskets, but any two share at most one.
    size = 31
    baskets = [
        [x * size + (a * x + b) % size for x in range(size)]
        for a in range(6)
        for b in range(size)
    ]
    basket_items = [
        {"basket": basket_id, "item": item}
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    with finished_stages(spark) as stages:
        assert not find_frequent_pairs(
            spark.createDataFrame(pa.Table.from_pylist(basket_items)), 3
        ).collect()
    num_pairs = sum(len(list(combinations(basket, 2))) for basket in baskets)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * num_pairs


def test_bucketed_enrichment_matches_reference_sql_on_edge_cases(spark, odd_shop):
    name = "silver_enriched_orders_full_load"
    assert_same_rows(
        all_queries()[name](spark, odd_shop), run_reference_sql(odd_shop, name)
    )


def count_lookup_shuffle_rows(spark):
    """Run and verify a lookup whose join keys recur in every bucket.

    Return the number of shuffled rows, excluding the order lines, and the number of non-empty buckets.
    """
    lines_df = spark.range(0, NARROW_LINES, 1, 1).selectExpr(
        "id", f"nullif(id % {KEYS}, 0) AS key"
    )
    labels_df = spark.range(KEYS - 1).selectExpr("id AS key", "id * 2 AS label")
    with finished_stages(spark) as stages:
        partitioner = lanes.BucketPartitioner(lines_df, "id", F.expr(f"id div {KEYS}"))
        enriched_df = partitioner.described(
            lines_df,
            lambda df, join: join(df, labels_df, "key", where=F.col("label") != 14),
        )
        result = rows(enriched_df.select("id", "label", F.spark_partition_id()))
    expected = [
        None if row_id % KEYS in (0, 7, KEYS - 1) else row_id % KEYS * 2
        for row_id in range(NARROW_LINES)
    ]
    assert [(row_id, label) for row_id, label, _ in result] == list(enumerate(expected))
    num_buckets = len({partition_id for *_, partition_id in result})
    return (
        sum(stage.shuffleWriteRecords() for stage in stages) - NARROW_LINES,
        num_buckets,
    )


def test_bucketed_lookup_skips_key_shuffle_for_broadcast_dimension(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        shuffled_rows, _ = count_lookup_shuffle_rows(spark)
    assert shuffled_rows < KEYS / 5


@pytest.mark.parametrize("shares_per_core", [1, 2])
def test_customer_profit_coalesces_input_into_bounded_partitions(
    spark, monkeypatch, shares_per_core
):
    num_cores = spark.sparkContext.defaultParallelism
    partitions_per_core = 10
    if shares_per_core > 1:
        monkeypatch.setattr(
            marts, "LINES_PER_TASK", KEYS * partitions_per_core // shares_per_core
        )
    num_partitions = num_cores * partitions_per_core
    columns = (
        f"string(id % {KEYS}) AS customer_id",
        "'Mira Volt' AS customer_name",
        "0.25D AS profit",
    )
    with finished_stages(spark) as stages:
        totals = rows(
            marts.customer_profit(
                spark.range(0, KEYS * num_partitions, 1, num_partitions).selectExpr(
                    *columns
                )
            )
        )
    assert totals == rows(
        [(str(i), "Mira Volt", num_partitions / 4) for i in range(KEYS)]
    )
    assert (
        max(stage.shuffleWriteRecords() for stage in stages)
        == KEYS * num_cores * shares_per_core
    )


def test_lookup_keys_are_deduplicated_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(lanes, "ROWS_PER_LANE", NARROW_LINES // 80)
    shuffled_rows, num_buckets = count_lookup_shuffle_rows(spark)
    key_rows = KEYS
    dimension_rows = KEYS
    matched_rows = min(KEYS * num_buckets, NARROW_LINES)
    assert (
        num_buckets > 2
        and shuffled_rows < key_rows + dimension_rows + matched_rows + KEYS / 5
    )


def test_lookup_handles_buckets_spanning_multiple_bitmaps(spark, monkeypatch):
    monkeypatch.setattr(lanes, "ROWS_PER_LANE", NARROW_LINES // 160)
    monkeypatch.setattr(lanes, "LANES_PER_BITMAP", 70)
    _, num_buckets = count_lookup_shuffle_rows(spark)
    assert num_buckets > 20
