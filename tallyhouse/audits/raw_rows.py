"""Data quality audits for the raw tables: rejected, duplicate, conflicting and malformed rows, and key skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions.days import batch_day, start_of_hour
from tallyhouse.functions.money import null_to_zero
from tallyhouse.functions.parsing import is_malformed_amount, is_malformed_date
from tallyhouse.session import get_shuffle_partitions

JOIN_KEYS = ("customer_id", "product_id", "order_id")
SKETCH_MERGE_GROUPS = 512
RUNS_PER_TASK = 1_000_000


def count_lines_per_day(raw_orders: DataFrame) -> DataFrame:
    """Return the row count, null id count, exact distinct id count and latest load timestamp per batch day.

    A plain distinct count holds every id in task memory. Instead, each run of 64 consecutive ids is packed
    into one bitmap. The number of runs is estimated eagerly, so the input should be a stored table. If there
    are too many runs for the session's shuffle partitions, as with sparse ids, the data is repartitioned.
    """
    run_id = F.shiftright("row_id", 6)
    bit_mask = F.expr("shiftleft(1L, int(row_id & 63))")
    id_bits = raw_orders.select(
        batch_day().alias("batch_day"),
        run_id.alias("run"),
        bit_mask.alias("bit"),
        LOAD_TIMESTAMP_COLUMN,
    )
    (estimated_runs,) = id_bits.agg(
        F.approx_count_distinct(F.xxhash64("batch_day", "run"))
    ).first()
    if (
        num_partitions := math.ceil(estimated_runs / RUNS_PER_TASK)
    ) > get_shuffle_partitions(raw_orders.sparkSession):
        id_bits = id_bits.repartition(num_partitions, "batch_day", "run")
    per_run = id_bits.groupBy("batch_day", "run").agg(
        F.count("*").alias("rows"),
        F.bit_or("bit").alias("word"),
        F.max(LOAD_TIMESTAMP_COLUMN).alias(LOAD_TIMESTAMP_COLUMN),
    )
    return per_run.groupBy("batch_day").agg(
        F.sum("rows").alias("row_count"),
        F.expr("sum(if(run IS NULL, rows, 0))").alias("null_id_rows"),
        null_to_zero(F.sum(F.bit_count("word"))).alias("line_count"),
        F.max(LOAD_TIMESTAMP_COLUMN).alias("last_stamp"),
    )


def batch_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count the input, rejected, duplicate, superseded and retained rows per batch day."""
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    per_key = distinct_rows.groupBy(batch_day().alias("batch_day"), *feed.key).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("versions")
    )
    has_id = F.isnotnull(feed.id_column)
    return per_key.groupBy("batch_day").agg(
        F.sum("rows").alias("input_rows"),
        null_to_zero(F.sum(F.when(~has_id, F.col("rows")))).alias("null_key_rows"),
        null_to_zero(F.sum(F.when(has_id, F.expr("rows - versions")))).alias(
            "repeated_rows"
        ),
        null_to_zero(F.sum(F.when(has_id, F.expr("versions - 1")))).alias(
            "superseded_rows"
        ),
        F.count_if(has_id).alias("kept_rows"),
    )


def conflicting_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the keys that have conflicting values within a batch day.

    ``latest_variants`` above 1 means several variants share the latest load timestamp, so the tie-breaker applies.
    """
    variants = (
        raw.filter(F.isnotnull(feed.id_column))
        .groupBy(batch_day().alias("batch_day"), *feed.columns)
        .agg(
            F.count("*").alias("rows"), F.max(LOAD_TIMESTAMP_COLUMN).alias("last_seen")
        )
    )
    per_timestamp = variants.groupBy("batch_day", *feed.key, "last_seen").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("seen")
    )
    per_key = per_timestamp.groupBy("batch_day", *feed.key).agg(
        F.sum("rows").alias("row_count"),
        F.sum("seen").alias("variants"),
        F.max_by("seen", "last_seen").alias("latest_variants"),
    )
    state = F.col("state") if "state" in feed.key else F.lit(None)
    return per_key.filter("variants > 1").select(
        "batch_day",
        F.col(feed.id_column).cast("string").alias("key_id"),
        state.cast("string").alias("state"),
        "row_count",
        "variants",
        "latest_variants",
    )


def column_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Profile each string column per batch day: null, blank, padded and distinct counts, and maximum length."""
    string_columns = [
        name for name, data_type in feed.types.items() if data_type == "string"
    ]
    unpivoted = raw.withColumn("batch_day", batch_day()).unpivot(
        "batch_day", string_columns, "column_name", "value"
    )
    value_counts = unpivoted.groupBy("batch_day", "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    conditions = {
        "null_count": "value IS NULL",
        "blank_count": "trim(value) = ''",
        "padded_count": "trim(value) NOT IN ('', value)",
    }
    return value_counts.groupBy("batch_day", "column_name").agg(
        F.sum("rows").alias("row_count"),
        *(
            F.expr(f"sum(if({condition}, rows, 0))").alias(name)
            for name, condition in conditions.items()
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def with_failed_rules(raw_orders: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the validation rules a row fails, empty for valid rows."""
    rules = {
        "null_row_id": F.isnull("row_id"),
        "bad_order_date": is_malformed_date("order_date"),
        "bad_ship_date": is_malformed_date("ship_date"),
        "bad_profit": is_malformed_amount("profit"),
    }
    return raw_orders.withColumn(
        "reasons",
        F.concat_ws(",", *(F.when(failed, name) for name, failed in rules.items())),
    )


def compute_hourly_quality(raw_orders: DataFrame) -> DataFrame:
    """Count total and invalid order rows per UTC hour of the load timestamp. Also supports streaming input."""
    return raw_orders.groupBy(start_of_hour().alias("window_start")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("row_id")).alias("null_id_rows"),
        F.count_if(
            is_malformed_date("order_date") | is_malformed_date("ship_date")
        ).alias("bad_date_rows"),
        F.count_if(is_malformed_amount("profit")).alias("bad_profit_rows"),
    )


def find_skewed_join_keys(raw_orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the customer, product and order ids that account for at least ``min_share`` of a batch day's order rows.

    Frequent-item sketches shuffle a few hundred kilobytes per task instead of every distinct id.
    Their error is below 3.5 / sketch_size of the row count, and the size keeps that under a quarter of
    ``min_share``. Filtering at three quarters of ``min_share`` therefore returns every id that reaches it and
    none below half of it. Sketches are merged in two stages so that no task receives all of a day's sketches.
    """
    top_k = int(2 / min_share)
    sketch_size = int(32 / min_share)
    bucketed = raw_orders.withColumns(
        {
            "batch_day": batch_day(),
            "merger": F.spark_partition_id() % SKETCH_MERGE_GROUPS,
        }
    )
    sketches = (
        F.expr(f"approx_top_k_accumulate({name}, {sketch_size})").alias(name)
        for name in JOIN_KEYS
    )
    partial_sketches = bucketed.groupBy("batch_day", "merger").agg(
        F.count("*").alias("rows"), *sketches
    )
    top_k_exprs = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {sketch_size}), {top_k})"
        ).alias(name)
        for name in JOIN_KEYS
    )
    per_day = partial_sketches.groupBy("batch_day").agg(
        F.sum("rows").alias("day_rows"), *top_k_exprs
    )
    per_column = per_day.unpivot(
        ["batch_day", "day_rows"], list(JOIN_KEYS), "column_name", "top"
    )
    key_estimates = per_column.select(
        "*", F.inline("top").alias("key_value", "row_estimate")
    )
    hot_keys = key_estimates.filter(
        F.col("row_estimate") >= F.col("day_rows") * (0.75 * min_share)
    )
    return hot_keys.select(
        "batch_day", "column_name", "key_value", "day_rows", "row_estimate"
    )
