"""The four standard profit reports, each sorted with nulls first."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.cleaning import fill_null_label
from tallyhouse.functions.money import sum_money
from tallyhouse.plans.lines import with_year
from tallyhouse.plans.marts import customer_profit


def by_year(mart: DataFrame) -> DataFrame:
    return mart.select("year", "profit_by_year").orderBy("year")


def by_customer(mart: DataFrame) -> DataFrame:
    return mart.select("customer_id", "customer_name", "profit_by_customer").orderBy(
        "customer_id"
    )


def by_year_and_category(facts: DataFrame) -> DataFrame:
    """Sum profit by year and category. Unknown and uncategorized products appear as separate 'NA' rows."""
    totals = (
        with_year(facts)
        .groupBy("year", "category")
        .agg(sum_money("profit").alias("profit"))
    )
    report = totals.select(
        "year", fill_null_label("category").alias("product_category"), "profit"
    )
    return report.orderBy("year", "product_category")


def by_year_and_customer(facts: DataFrame) -> DataFrame:
    return customer_profit(with_year(facts), "year").orderBy("year", "customer_id")
