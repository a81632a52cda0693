"""Analytical queries on profit, customers, orders and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import identities, orders, products, profit
from tallyhouse.analytics.customers import (
    compute_monthly_cohorts,
    compute_profit_concentration,
    get_top_customers_per_year,
)
from tallyhouse.feeds import CUSTOMERS
from tallyhouse.jobs.identities import store_identities
from tallyhouse.queries.inputs import catalog, customers, open_history, lines, raw
from tallyhouse.storage.warehouse import CUSTOMER_IDENTITIES, Warehouse


def profit_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up profit by year, category and sub-category, with all subtotals for drill-down."""
    return profit.rollup(lines(spark, folder), catalog(spark, folder))


def profit_by_country_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return profit per customer country and order year, with the year-over-year change."""
    return profit.compute_country_trend(lines(spark, folder), customers(spark, folder))


def profit_bridge_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each category's yearly profit change into volume, margin, new products and dropped products."""
    return profit.compute_yearly_profit_bridge(
        lines(spark, folder), catalog(spark, folder)
    )


def monthly_running_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled monthly profit per sub-category, with year-to-date and trailing twelve-month totals."""
    return profit.compute_monthly_running_totals(
        lines(spark, folder), catalog(spark, folder)
    )


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer and order counts per year and category, with totals."""
    return profit.estimate_distinct_counts(
        lines(spark, folder, "product_id"), catalog(spark, folder)
    )


def approx_profit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of line profit in each sub-category."""
    return profit.estimate_profit_percentiles(
        lines(spark, folder), catalog(spark, folder)
    )


def top_customers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most profitable customers of each order year."""
    return get_top_customers_per_year(lines(spark, folder), customers(spark, folder))


def customer_profit_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by profit, with running totals for Pareto analysis."""
    return compute_profit_concentration(lines(spark, folder))


def customer_cohort_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return activity and profit for customer cohorts defined by first order month."""
    return compute_monthly_cohorts(lines(spark, folder))


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of customers in the same city whose names are identical or one edit apart."""
    return identities.find_similar_names(raw(spark, folder, CUSTOMERS))


def resolve_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Run identity resolution and return the stored mapping from customer id to master id."""
    warehouse = Warehouse.temporary(spark)
    store_identities(open_history(spark, folder), warehouse)
    return warehouse.table(CUSTOMER_IDENTITIES).read()


def merged_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build one golden record per person from the latest valid value of each attribute across their ids."""
    return identities.build_golden_records(
        customers(spark, folder),
        identities.find_duplicate_ids(raw(spark, folder, CUSTOMERS)),
    )


def profit_by_resolved_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return profit per person after merging customer ids that share a phone number or email."""
    return identities.aggregate_profit_by_person(
        lines(spark, folder),
        identities.find_duplicate_ids(raw(spark, folder, CUSTOMERS)),
    )


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order, flagging orders whose lines have conflicting customers or dates."""
    return orders.summarize_orders(lines(spark, folder))


def shipping_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize days from order to shipment per order year and shipping mode."""
    return orders.summarize_shipping_delays(lines(spark, folder, "ship_mode"))


def loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with negative total profit and show how discounts contribute to the loss."""
    return products.find_unprofitable_products(
        lines(spark, folder), catalog(spark, folder)
    )


def profit_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return profit and margin per sub-category and discount, showing where discounts become unprofitable."""
    return products.compute_discount_margins(
        lines(spark, folder), catalog(spark, folder)
    )


def profit_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines whose profit is an outlier for their product."""
    return products.find_outlier_lines(lines(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return products.find_frequent_product_pairs(
        lines(spark, folder, "product_id", in_place=True)
    )


def frequent_sub_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent sub-category itemsets that occur in at least 0.1% of orders and at least five orders."""
    return products.find_frequent_sub_category_sets(
        lines(spark, folder, "product_id"), catalog(spark, folder)
    )
