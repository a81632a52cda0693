"""Tests for cluster scalability: scan pruning, partial aggregation, and data skew handling."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDERS, LOAD_TIMESTAMP_COLUMN
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import lookup
from tallyhouse.queries import analytics, audits, silver
from tallyhouse.sources.dataset import Dataset
from tallyhouse.storage.warehouse import ORDER_LINES
from tests.comparing import rows, settings
from tests.plans import assert_scalable_plan, get_physical_plan

# Scale down the size thresholds so that a few megabytes behave like terabytes on a cluster.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


def largest_task_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "hot_key, how",
    [("7", "left"), ("NULL", "left"), ("7", "inner"), ("-1", "left_anti")],
)
def test_lookup_distributes_skewed_key_across_tasks(spark, hot_key, how):
    lines_df = spark.range(0, 150_000, 1, 16).selectExpr(
        "xxhash64(id) AS id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    dimension_df = spark.range(50_000).groupBy(F.col("id").alias("key")).count()
    assert largest_task_share(lookup(lines_df, dimension_df, "key", how)) < 0.1


def test_latest_per_key_partially_aggregates_before_single_shuffle(spark, shop):
    plan = get_physical_plan(
        latest_per_key(Dataset(spark, shop).raw(ORDERS), ORDERS.key)
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_dimensions_above_threshold_are_not_broadcast(spark, shop):
    assert "Broadcast" not in get_physical_plan(silver.enrich_order_lines(spark, shop))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, shop):
    daily_plan = get_physical_plan(Dataset(spark, shop).raw(ORDERS, date(2024, 3, 18)))
    assert (
        f"GreaterThanOrEqual({LOAD_TIMESTAMP_COLUMN}" in daily_plan
        and f"LessThan({LOAD_TIMESTAMP_COLUMN}" in daily_plan
    )
    assert "struct<customer_id:string,phone:string>" in get_physical_plan(
        silver.clean_phone_numbers(spark, shop)
    )
    pruned_schema = (
        f"struct<row_id:bigint,order_id:string,{LOAD_TIMESTAMP_COLUMN}:timestamp>"
    )
    assert pruned_schema in get_physical_plan(
        audits.merge_conflicts_by_order(spark, shop)
    )
    assert f"ship_mode:string,{LOAD_TIMESTAMP_COLUMN}:timestamp>" in get_physical_plan(
        analytics.shipping_delay_stats(spark, shop)
    )
    assert f"product_id:string,{LOAD_TIMESTAMP_COLUMN}:timestamp>" in get_physical_plan(
        analytics.approx_distinct_customers(spark, shop)
    )


def test_daily_read_scans_only_its_date_partition(spark, shop, warehouse):
    warehouse.bronze(ORDERS).append(Dataset(spark, shop).raw(ORDERS))
    files = warehouse.raw(ORDERS, date(2024, 3, 18)).inputFiles()
    assert files and all("=2024-03-18/" in file for file in files)


def test_partitioned_write_is_parallel_and_limits_file_count(spark, warehouse):
    num_tasks, num_partitions = 40, 4
    lines_df = spark.range(0, 20_000, 1, num_tasks).selectExpr(
        f"shiftleft(id % {num_partitions}, 16) + id AS row_id"
    )
    warehouse.table(ORDER_LINES).replace(lines_df)
    stored_df = warehouse.table(ORDER_LINES).read()
    assert num_partitions < len(stored_df.inputFiles()) < num_tasks * num_partitions / 2
    assert stored_df.count() == 20_000


@pytest.mark.parametrize(
    "query",
    [analytics.customer_profit_concentration, analytics.profit_by_resolved_customer],
)
def test_multi_step_query_recovers_from_lost_shuffle_output(spark, shop, query):
    result_df = query(spark, shop)
    spark_env = spark._jsc.sc().env()
    expected = rows(result_df.collect())
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(result_df.collect()) == expected


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(0, 10, 1, 2)
    for unscalable_df in (
        df.join(df.toDF("other")),
        df.select(F.rank().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            assert_scalable_plan(get_physical_plan(unscalable_df))
