"""Queries that run the ML models. Evaluation metrics on held-out rows are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.forecast import forecast_profit
from tallyhouse.models.line_profit import estimate_profit
from tallyhouse.models.segments import cluster_customers
from tallyhouse.models.sub_categories import predict_sub_categories
from tallyhouse.queries.inputs import catalog, lines


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and profit."""
    return cluster_customers(lines(spark, folder))


def predict_missing_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the sub-category of each named product from its name."""
    return predict_sub_categories(catalog(spark, folder)).rows


def predict_missing_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the profit of each priced order line from its quantity, price, discount and sub-category."""
    return estimate_profit(lines(spark, folder), catalog(spark, folder)).rows


def forecast_monthly_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast profit per category for the next twelve months, with a backtest on the last twelve."""
    return forecast_profit(lines(spark, folder), catalog(spark, folder)).rows
