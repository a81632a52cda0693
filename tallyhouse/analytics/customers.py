"""Customer profitability: rankings, profit concentration and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.days import month_number, month_start
from tallyhouse.functions.money import from_cents, sum_cents
from tallyhouse.operators.ranking import with_global_rank


def get_top_customers_per_year(
    lines: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most profitable customers for each order year.

    Spark applies the rank limit within each task before the window shuffle, which avoids a full sort of each year.
    """
    totals = lines.groupBy(F.year("order_date").alias("year"), "customer_id").agg(
        sum_cents("profit").alias("cents")
    )
    profit_rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("cents"), "customer_id")
    )
    top_customers = (
        totals.dropna().withColumn("place", profit_rank).filter(F.col("place") <= top_n)
    )
    enriched = top_customers.join(
        customers.select("customer_id", "customer_name"), "customer_id", "left"
    )
    return enriched.select(
        "year",
        "place",
        "customer_id",
        "customer_name",
        from_cents("cents").alias("profit"),
    )


def compute_profit_concentration(lines: DataFrame) -> DataFrame:
    """Rank all customers by profit, with the running total and its share of total positive customer profit."""
    totals = (
        lines.groupBy("customer_id").agg(sum_cents("profit").alias("cents")).dropna()
    )
    ranked = with_global_rank(totals, [F.desc("cents"), F.asc("customer_id")], "cents")
    total_positive_cents = ranked.filter("cents > 0").agg(F.sum("cents")).scalar()
    return ranked.select(
        "customer_id",
        from_cents("cents").alias("profit"),
        "place",
        from_cents("running_cents").alias("running_profit"),
        (F.col("running_cents") / total_positive_cents).alias("running_share"),
    )


def compute_monthly_cohorts(lines: DataFrame) -> DataFrame:
    """Aggregate active customers and profit by cohort (month of first order) and months since that order."""
    activity = (
        lines.groupBy("customer_id", month_number("order_date").alias("month"))
        .agg(sum_cents("profit").alias("cents"))
        .dropna(subset=["customer_id", "month"])
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_totals = activity.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), F.sum("cents").alias("cents")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_totals.select(
        month_start("cohort").alias("cohort_month"),
        F.expr("month - cohort AS months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        from_cents("cents").alias("profit"),
    )
