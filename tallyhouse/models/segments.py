"""Customer segmentation by recency, frequency and profit."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import null_to_zero, sum_money
from tallyhouse.storage.scratch import materialize

FEATURE_COLUMNS = ("recency_days", "order_count", "profit")


def cluster_customers(
    order_lines: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's recency, order count and profit, with a k-means ``segment`` based on them.

    The features are heavy-tailed, so they get a signed log transform and are standardized before clustering.
    Otherwise a single catch-all account would dominate the distances.
    """
    customers = materialize(
        order_lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("order_count"),
            null_to_zero(sum_money("profit")).alias("profit"),
        )
    )
    (last_day,) = customers.agg(F.max(F.unix_date("last_order"))).first()
    recency = F.lit(last_day).cast("int") - F.unix_date("last_order")
    features_df = customers.withColumn("recency_days", recency).select(
        "customer_id", *FEATURE_COLUMNS
    )

    scaled_cols = _standardize_features(
        features_df, [F.signum(name) * F.log1p(F.abs(name)) for name in FEATURE_COLUMNS]
    )
    if not scaled_cols:
        return features_df.withColumn("segment", F.lit(0))
    vectors_df = features_df.withColumn("point", array_to_vector(F.array(*scaled_cols)))
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=60,
        tol=0.01,
    )
    return k_means.fit(vectors_df).transform(vectors_df).drop("point")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features carry no information and are dropped."""
    stats = df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    )
    return [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(features, stats.first())
        if has_variance
    ]
