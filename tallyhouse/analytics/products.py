"""Product profitability, outlier detection and market basket analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import NOT_AVAILABLE, fill_null_label
from tallyhouse.functions.money import (
    from_cents,
    null_to_zero,
    sum_cents,
    sum_money,
    to_cents,
)
from tallyhouse.functions.parsing import is_finite
from tallyhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import exact_percentiles
from tallyhouse.plans.lines import with_category_labels
from tallyhouse.storage.scratch import materialize


def find_unprofitable_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return products with negative total profit, including the amount contributed by discounted lines."""
    is_discounted = (F.col("discount") > 0) & is_finite("discount")
    totals = lines.groupBy("product_id").agg(
        F.count("profit").alias("line_count"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        sum_money("profit").alias("profit"),
        null_to_zero(sum_money(F.when(is_discounted, F.col("profit")))).alias(
            "discounted_profit"
        ),
    )
    unprofitable = totals.filter("product_id IS NOT NULL AND profit < 0").join(
        catalog, "product_id", "left"
    )
    return unprofitable.select(
        "product_id",
        "product_name",
        fill_null_label("category").alias("category"),
        *totals.columns[1:],
    )


def compute_discount_margins(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute margin on list value by sub-category and rounded discount percent, to show the break-even discount.

    Only lines with a profit, a quantity, a finite price and a discount between 0 and 1 are included.
    """
    valid_lines = lines.filter(
        F.isnotnull("quantity") & is_finite("price") & F.col("discount").between(0, 1)
    )
    list_cents = F.when(F.isnotnull("profit"), F.col("quantity") * to_cents("price"))
    percent = F.rint(F.col("discount") * 100).cast("int")
    grouped = with_category_labels(valid_lines, catalog).groupBy(
        "sub_category", percent.alias("discount_percent")
    )
    return grouped.agg(
        F.count("profit").alias("line_count"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        from_cents(F.sum(list_cents)).alias("list_value"),
        sum_money("profit").alias("profit"),
        F.try_divide(sum_cents("profit"), F.sum(list_cents)).alias("margin"),
    ).filter("line_count > 0")


def find_outlier_lines(lines: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return lines with profit more than ``iqr_multiplier`` interquartile ranges outside their product's quartiles."""
    line_profits = materialize(
        lines.select("row_id", "product_id", to_cents("profit").alias("cents"))
    ).dropna()
    quartiles = exact_percentiles(
        line_profits, "product_id", "cents", {"lower": 25, "upper": 75}
    )
    is_outlier = (
        F.expr("greatest(lower - cents, cents - upper)")
        > F.expr("upper - lower") * iqr_multiplier
    )
    return lookup(
        line_profits, quartiles, "product_id", "inner", where=is_outlier
    ).select(
        "row_id",
        "product_id",
        from_cents("cents").alias("profit"),
        from_cents("lower").alias("lower_quartile"),
        from_cents("upper").alias("upper_quartile"),
    )


def find_frequent_product_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items = (
        lines.select("order_id", "product_id").dropna().toDF("basket", "item")
    )
    return find_frequent_pairs(basket_items, min_orders).toDF(
        "product_id_a", "product_id_b", "order_count", "lift"
    )


def find_frequent_sub_category_sets(
    lines: DataFrame,
    catalog: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_orders: int = 5,
) -> DataFrame:
    """Return itemsets of known sub-categories, of any size, that meet ``min_support`` and ``min_orders``."""
    categorized = with_category_labels(lines, catalog).filter(
        F.isnotnull("order_id") & (F.col("sub_category") != NOT_AVAILABLE)
    )
    itemsets = find_frequent_itemsets(
        categorized.select("order_id", "sub_category").toDF("basket", "item"),
        min_support,
        min_orders,
    )
    return itemsets.select(
        F.array_join("items", "|").alias("sub_categories"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )
