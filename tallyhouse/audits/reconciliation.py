"""Profit reconciliation across layers, across batch days, and against recomputed totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.audits.joins import count_states_per_product
from tallyhouse.feeds import ORDERS
from tallyhouse.functions.days import batch_day
from tallyhouse.functions.money import from_cents, null_to_zero, to_cents
from tallyhouse.plans.lines import current_lines, parse_order_columns
from tallyhouse.plans.masters import get_daily_records


def compute_stage_totals(raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Compute row counts and profit per order year at each stage from the raw table to the fact table.

    Each row is weighted by the number of times it would appear in a stage, which avoids materializing
    the raw duplicates and the join fan-out.
    """
    distinct_rows = parse_order_columns(
        raw_orders.groupBy(*raw_orders.columns).agg(F.count("*").alias("copies"))
    )
    raw_totals = _aggregate_by_year(
        distinct_rows.withColumn("has_id", F.isnotnull("row_id").cast("bigint")),
        "copies",
        "has_id",
    )
    per_product = _aggregate_by_year(current_lines(raw_orders), "product_id")
    line_totals = per_product.join(
        count_states_per_product(raw_products), "product_id", "left"
    )
    raw_stages = _aggregate_weighted_totals(
        raw_totals, {"raw": "copies", "keyed": "copies * has_id", "distinct": "has_id"}
    )
    return raw_stages.unionByName(
        _aggregate_weighted_totals(
            line_totals, {"latest": "1", "joined": "coalesce(state_count, 1)"}
        )
    )


def compute_restatements(raw_orders: DataFrame) -> DataFrame:
    """Compute each order year's line count and profit as of each batch day, with a breakdown of the change.

    Each daily version of a line is added to its year and the previous version is retracted, so the
    history is read once rather than once per day.
    """
    versions = parse_order_columns(get_daily_records(raw_orders, ORDERS)).select(
        "row_id",
        "batch_day",
        F.struct(
            F.year("order_date").alias("year"),
            null_to_zero(to_cents("profit")).alias("cents"),
        ).alias("added"),
    )
    previous_version = F.lag("added").over(
        Window.partitionBy("row_id").orderBy("batch_day")
    )
    deltas = versions.withColumn("replaced", previous_version).selectExpr(
        "batch_day",
        "replaced IS NULL AS is_new",
        "stack(2, 1, added, -1, replaced) AS (sign, line)",
    )
    daily_changes = (
        deltas.filter(F.isnotnull("line"))
        .groupBy("batch_day", F.col("line.year").alias("year"))
        .agg(
            F.sum("sign").alias("lines"),
            F.expr("sum(if(is_new, line.cents, 0)) AS new_cents"),
            F.expr("sum(if(is_new, 0, sign * line.cents)) AS corrected_cents"),
        )
    )

    year_window = Window.partitionBy("year").orderBy("batch_day")
    running_totals = daily_changes.withColumns(
        {
            "line_count": F.sum("lines").over(year_window),
            "cents": F.expr("sum(new_cents + corrected_cents)").over(year_window),
            "next_change": F.lead("batch_day").over(year_window),
        }
    )

    # Forward-fill each year's totals over days without changes. The array stays small: one entry per calendar day.
    batch_days = (
        raw_orders.select(batch_day().alias("day"))
        .distinct()
        .agg(F.collect_list("day"))
        .scalar()
    )
    effective_days = F.expr(
        "filter(days, day -> day >= batch_day AND (next_change IS NULL OR day < next_change))"
    )
    daily_totals = running_totals.withColumn("days", batch_days).withColumn(
        "day", F.explode(effective_days)
    )
    return daily_totals.filter(
        "line_count > 0 OR (day = batch_day AND lines < 0)"
    ).select(
        F.col("day").alias("batch_day"),
        "year",
        "line_count",
        from_cents("cents").alias("profit"),
        from_cents(F.expr("if(day = batch_day, new_cents, 0)")).alias("from_new_lines"),
        from_cents(F.expr("if(day = batch_day, corrected_cents, 0)")).alias(
            "from_corrections"
        ),
    )


def detect_mart_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the groups where stored and recomputed profit marts differ. Both inputs are unions tagged by ``mart``.

    A group is 'stale' if it no longer has any lines, 'missing' if it is not stored, 'repeated' if it is
    stored in multiple rows, and 'misstated' otherwise. Groups with one row and the correct profit are excluded.
    """
    sides = (
        totals.select(
            "mart",
            "group_key",
            F.lit(1).alias(f"{side}_rows"),
            to_cents("profit").alias(f"{side}_cents"),
        )
        for side, totals in (("stored", stored), ("true", recomputed))
    )
    measures = ("stored_rows", "stored_cents", "true_rows", "true_cents")
    combined = DataFrame.unionByName(*sides, allowMissingColumns=True)
    groups = combined.groupBy("mart", "group_key").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    finding = (
        F.when(F.isnull("true_rows"), "stale")
        .when(F.isnull("stored_rows"), "missing")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(~F.equal_null("stored_cents", "true_cents"), "misstated")
    )
    return groups.filter(finding.isNotNull()).select(
        "mart",
        "group_key",
        finding.alias("finding"),
        from_cents("stored_cents").alias("stored_profit"),
        from_cents("true_cents").alias("true_profit"),
        from_cents(null_to_zero("stored_cents") - null_to_zero("true_cents")).alias(
            "difference"
        ),
    )


def _aggregate_by_year(lines: DataFrame, *group_columns: str) -> DataFrame:
    return lines.groupBy(F.year("order_date").alias("year"), *group_columns).agg(
        F.count("*").alias("rows"),
        F.count("profit").alias("priced"),
        F.sum(to_cents("profit")).alias("cents"),
    )


def _aggregate_weighted_totals(totals: DataFrame, weights: dict[str, str]) -> DataFrame:
    weight_columns = [F.expr(weight).alias(stage) for stage, weight in weights.items()]
    unpivoted = totals.unpivot(
        ["year", "rows", "priced", "cents"], weight_columns, "stage", "weight"
    ).filter("weight > 0")
    return unpivoted.groupBy("stage", "year").agg(
        F.expr("sum(rows * weight) AS row_count"),
        F.expr("sum((rows - priced) * weight) AS null_profit_rows"),
        from_cents(F.expr("sum(cents * weight)")).alias("profit"),
    )
