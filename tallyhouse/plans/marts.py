"""Aggregations for the four profit data marts."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import NOT_AVAILABLE
from tallyhouse.functions.money import from_cents, sum_cents, sum_money
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.plans.lines import PRODUCT_ATTRIBUTES, with_category_labels, with_year

# Limits aggregation state per task to a few hundred megabytes, even if every line has a distinct customer.
LINES_PER_TASK = 4_000_000


@dataclass(frozen=True)
class Mart:
    """A table of profit aggregated by ``key``."""

    name: str
    key: str
    table: str

    @property
    def measure(self) -> str:
        return f"profit_by_{self.name}"


BY_YEAR = Mart("year", "year", "gold.profit_by_year")
BY_CATEGORY = Mart("category", "category", "gold.profit_by_product_category")
BY_SUB_CATEGORY = Mart(
    "sub_category", "sub_category", "gold.profit_by_product_subcategory"
)
BY_CUSTOMER = Mart("customer", "customer_id", "gold.profit_by_customer")
MARTS = (BY_YEAR, BY_CATEGORY, BY_SUB_CATEGORY, BY_CUSTOMER)


def profit_by(mart: Mart, facts: DataFrame) -> DataFrame:
    """Sum the profit of a fact table for one mart.

    Unknown products are labelled 'NA' after aggregation, so their row stays separate from the
    'NA' row for known products with a missing label.
    """
    if mart is BY_CUSTOMER:
        return customer_profit(facts).withColumnRenamed("profit", mart.measure)
    totals = (
        with_year(facts).groupBy(mart.key).agg(sum_money("profit").alias(mart.measure))
    )
    return (
        totals.fillna(NOT_AVAILABLE, mart.key)
        if mart.key in PRODUCT_ATTRIBUTES
        else totals
    )


def customer_profit(facts: DataFrame, *group_columns: str) -> DataFrame:
    """Sum profit by customer and ``group_columns``, keeping the minimum customer name in each group.

    Spark uses a sort-based aggregate for the minimum of a string. Pre-aggregating by name needs
    no sort, so only the much smaller set of subtotals has to be sorted.

    A customer's lines are spread across the table, so partial aggregation over a few files would emit a row
    for nearly every order. The input is therefore coalesced to one partition per core, or more to average at most
    :data:`LINES_PER_TASK` lines each. This triggers an eager count, so ``facts`` should be materialized.
    """
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    coalesced = facts.coalesce(
        max(math.ceil(facts.count() / LINES_PER_TASK), parallelism)
    )
    totals_by_name = coalesced.groupBy(
        *group_columns, "customer_id", "customer_name"
    ).agg(sum_cents("profit").alias("cents"))
    return totals_by_name.groupBy(*group_columns, "customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        from_cents(F.sum("cents")).alias("profit"),
    )


def compute_subtotals(lines: DataFrame) -> DataFrame:
    """Count lines and sum cents by year, by customer and by product in one pass; ``grain`` names the grouping key.

    All four marts derive from these subtotals, so the lines are scanned once and never joined.
    """
    grains = ["year", "customer_id", "product_id"]
    grain = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in grains))
    groups = with_year(lines).groupingSets([[key] for key in grains], *grains)
    return groups.agg(
        grain.alias("grain"),
        F.count("*").alias("line_count"),
        sum_cents("profit").alias("cents"),
    )


def mart_from_subtotals(mart: Mart, totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a mart with ``line_count`` from subtotals, counting each line once and using a single 'NA' group."""
    if mart.key in PRODUCT_ATTRIBUTES:
        groups = with_category_labels(
            totals.filter("grain = 'product_id'"), catalog
        ).groupBy(mart.key)
        totals = groups.agg(
            F.sum("line_count").alias("line_count"), F.sum("cents").alias("cents")
        )
    else:
        totals = totals.filter(F.col("grain") == mart.key)
    return totals.select(
        mart.key, from_cents("cents").alias(mart.measure), "line_count"
    )


def compute_fact_totals(lines: DataFrame, loaded_ids: DataFrame | None) -> DataFrame:
    """Like :func:`compute_subtotals`, but group enriched lines by mart key. ``loaded_lines`` counts those in ``loaded_ids``."""
    if loaded_ids is None:
        lines = lines.withColumn("is_loaded", F.lit(False))
    else:
        lines = KeySet(loaded_ids, ["row_id"]).flagged(lines, "is_loaded")
    keys = [mart.key for mart in MARTS]
    grain = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys))
    # As in customer_profit, group by name to avoid the sort that min(customer_name) would require.
    grouping_sets = [
        [key, "customer_name"] if key == BY_CUSTOMER.key else [key] for key in keys
    ]
    groups = (
        with_year(lines)
        .fillna(NOT_AVAILABLE, PRODUCT_ATTRIBUTES)
        .groupingSets(grouping_sets, *keys, "customer_name")
    )
    return groups.agg(
        grain.alias("grain"),
        F.count("*").alias("line_count"),
        F.count_if("is_loaded").alias("loaded_lines"),
        sum_cents("profit").alias("cents"),
    )


def mart_from_fact_totals(mart: Mart, totals: DataFrame) -> DataFrame:
    """Build a mart from the output of :func:`compute_fact_totals`, keeping the minimum name for each customer."""
    name_aggs = (
        [F.min("customer_name").alias("customer_name")] if mart is BY_CUSTOMER else []
    )
    count_aggs = (
        F.sum(column).alias(column) for column in ("line_count", "loaded_lines")
    )
    groups = totals.filter(F.col("grain") == mart.key).groupBy(mart.key)
    return groups.agg(
        *name_aggs, from_cents(F.sum("cents")).alias(mart.measure), *count_aggs
    )


def union_marts(get_mart_df: Callable[[Mart], DataFrame]) -> DataFrame:
    """Union all four marts using the common columns ``mart``, ``group_key`` and ``profit``."""

    def to_common_schema(mart: Mart) -> DataFrame:
        common_columns = {
            "mart": F.lit(mart.name),
            "group_key": F.col(mart.key).cast("string"),
            "profit": F.col(mart.measure),
        }
        return (
            get_mart_df(mart).withColumns(common_columns).drop(mart.key, mart.measure)
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(to_common_schema, MARTS),
    )
