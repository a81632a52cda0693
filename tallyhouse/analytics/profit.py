"""Profit aggregations by period, product category and country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import fill_null_label
from tallyhouse.functions.days import month_number, month_start
from tallyhouse.functions.money import (
    from_cents,
    null_to_zero,
    sum_cents,
    sum_money,
    to_cents,
)
from tallyhouse.plans.lines import with_category_labels, with_year

DEFAULT_PERCENTILES = (1, 25, 50, 75, 99)


def rollup(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate lines, orders and profit by year, category and sub-category, with all subtotals and the grand total.

    ``depth`` is the number of active grouping columns, which distinguishes a subtotal from a null year.
    """
    group_cols = ["year", "category", "sub_category"]
    totals = (
        _with_year_and_labels(lines, catalog)
        .rollup(*group_cols)
        .agg(
            _rollup_depth(group_cols),
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            sum_money("profit").alias("profit"),
        )
    )
    return totals.select("depth", *group_cols, "line_count", "order_count", "profit")


def estimate_distinct_counts(
    lines: DataFrame, catalog: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers and orders per year and category, with yearly and overall totals.

    HyperLogLog sketches are built at the finest grain and merged for the totals, so the ids
    are never shuffled. The default precision gives a standard error of 0.8%.
    """
    group_cols = ["year", "category"]
    id_cols = {"customer_estimate": "customer_id", "order_estimate": "order_id"}
    # Prefix every id because the sketch ignores empty strings, which are valid ids here.
    sketches = (
        F.hll_sketch_agg(F.concat(F.lit("#"), id_col), precision_bits).alias(id_col)
        for id_col in id_cols.values()
    )
    group_sketches = (
        _with_year_and_labels(lines, catalog)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("lines"), *sketches)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(id_col)).alias(name)
        for name, id_col in id_cols.items()
    )
    totals = group_sketches.rollup(*group_cols).agg(
        _rollup_depth(group_cols), F.sum("lines").alias("line_count"), *estimates
    )
    return totals.select("depth", *group_cols, "line_count", *id_cols)


def estimate_profit_percentiles(
    lines: DataFrame,
    catalog: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Estimate line profit percentiles per sub-category using mergeable sketches with a rank error of 0.01%."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        with_category_labels(lines, catalog)
        .groupBy("sub_category")
        .agg(
            F.count("profit").alias("line_count"),
            F.percentile_approx("profit", quantiles, 10_000).alias("profits"),
        )
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "profits")
    )
    exploded = estimates.select(
        "sub_category",
        "line_count",
        percentile_entries.alias("percent_point", "profit_estimate"),
    )
    return exploded.select(
        "sub_category", "percent_point", "line_count", "profit_estimate"
    )


def compute_country_trend(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer count, profit and year-over-year profit change per country and order year."""
    customer_totals = lines.groupBy(
        F.year("order_date").alias("year"), "customer_id"
    ).agg(sum_cents("profit").alias("cents"))
    enriched = customer_totals.filter(F.isnotnull("year")).join(
        customers.select("customer_id", "country"), "customer_id", "left"
    )
    yearly_totals = enriched.groupBy(
        fill_null_label("country").alias("country"), "year"
    ).agg(F.count("customer_id").alias("customer_count"), F.sum("cents").alias("cents"))
    prior_year_cents = F.sum("cents").over(
        Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    )
    return yearly_totals.select(
        "country",
        "year",
        "customer_count",
        from_cents("cents").alias("profit"),
        from_cents(prior_year_cents).alias("previous_profit"),
        from_cents(F.col("cents") - prior_year_cents).alias("profit_change"),
    )


def compute_yearly_profit_bridge(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year profit change into four additive effects.

    For a product sold in both years, ``volume_effect`` is the change in units times the prior year's unit profit,
    and ``margin_effect`` is the remainder. Other products fall under ``new_products`` or ``dropped_products``.
    Only lines with an order date, a profit and a positive quantity are included.
    """
    units = F.when(
        (F.col("quantity") > 0) & F.isnotnull("profit"),
        F.col("quantity").cast("double"),
    )
    yearly_sales = lines.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.sum(units).alias("units"),
        sum_cents(F.when(F.col("quantity") > 0, F.col("profit"))).alias("cents"),
    )
    stacked = yearly_sales.filter("year IS NOT NULL AND units > 0").selectExpr(
        "product_id",
        "stack(2, year, units, cents, 0d, 0d, year + 1, 0d, 0d, units, cents) "
        "AS (year, units, cents, units_before, cents_before)",
    )
    measures = ("units", "cents", "units_before", "cents_before")
    yoy_sales = stacked.groupBy("product_id", "year").agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    sold_in_both_years = F.expr("units > 0 AND units_before > 0")
    volume_effect = F.expr("rint(cents_before * (units - units_before) / units_before)")
    amounts = {
        "previous_profit": F.col("cents_before"),
        "volume_effect": F.when(sold_in_both_years, volume_effect),
        "margin_effect": F.when(
            sold_in_both_years, F.expr("cents - cents_before") - volume_effect
        ),
        "new_products": F.when(F.col("units_before") == 0, F.col("cents")),
        "dropped_products": F.when(F.col("units") == 0, -F.col("cents_before")),
        "profit": F.col("cents"),
    }
    bridge = (
        with_category_labels(yoy_sales, catalog)
        .groupBy("category", "year")
        .agg(
            *(
                from_cents(null_to_zero(F.sum(cents))).alias(name)
                for name, cents in amounts.items()
            ),
            F.expr("max(units) > 0 AND max(units_before) > 0 AS comparable"),
        )
    )
    return bridge.filter("comparable").drop("comparable")


def aggregate_monthly_cents(
    lines: DataFrame, catalog: DataFrame, label_col: str
) -> DataFrame:
    """Sum profit in ``cents`` by category or sub-category and ``month`` number, omitting months without lines."""
    line_profits = lines.select(
        "product_id",
        month_number("order_date").alias("month"),
        to_cents("profit").alias("cents"),
    )
    grouped = with_category_labels(line_profits, catalog).groupBy(label_col, "month")
    totals = grouped.agg(
        F.sum("cents").alias("cents"), F.count("month").alias("dated_lines")
    )
    # Filter on the count: Spark would push a predicate on month down to the lines and parse each date twice.
    return totals.filter("dated_lines > 0").select(
        label_col, "month", null_to_zero("cents").alias("cents")
    )


def compute_monthly_running_totals(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute gap-filled monthly profit per sub-category, with year-to-date and trailing twelve-month totals."""
    month_window = Window.partitionBy("sub_category").orderBy("month")
    # Fill gaps by expanding each month with lines to include the empty months that follow it.
    span_end = F.coalesce(F.lead("month").over(month_window) - 1, "month")
    spans = aggregate_monthly_cents(lines, catalog, "sub_category").withColumn(
        "months", F.sequence("month", span_end)
    )
    months = spans.select(
        "sub_category", "cents", F.posexplode("months").alias("offset", "month")
    )
    months = months.withColumns(
        {
            "cents": F.expr("if(offset = 0, cents, 0)"),
            "month_start": month_start("month"),
        }
    )
    ytd_window = Window.partitionBy("sub_category", F.year("month_start")).orderBy(
        "month"
    )
    return months.select(
        "sub_category",
        "month_start",
        from_cents("cents").alias("profit"),
        from_cents(F.sum("cents").over(ytd_window)).alias("year_to_date"),
        from_cents(F.sum("cents").over(month_window.rangeBetween(-11, 0))).alias(
            "trailing_year"
        ),
    )


def _with_year_and_labels(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_category_labels(with_year(lines), catalog)


def _rollup_depth(group_cols: Sequence[str]) -> Column:
    return (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth")
