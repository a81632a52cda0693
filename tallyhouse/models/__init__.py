"""Imputation and forecasting models for the profit tables. Each is fitted in Spark without sampling."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
MISSING = "missing"
FUTURE = "future"


@dataclass(frozen=True)
class Predictions:
    """A model's predicted rows and its evaluation ``scores`` on the held-out test set."""

    rows: DataFrame
    scores: dict[str, float | None]


def row_use(target: str, is_holdout: Column) -> Column:
    """Label each row 'missing' if the target is null, 'test' if it is held out, and 'train' otherwise."""
    return F.when(F.isnull(target), MISSING).when(is_holdout, TEST).otherwise(TRAIN)


def evaluate_predictions(
    model_name: str, predictions: DataFrame, **metrics: Column
) -> Predictions:
    """Compute aggregate ``metrics`` on the test rows and log them."""
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    scores = (
        predictions.filter(F.col("row_use") == TEST)
        .agg(F.count("*").alias("test_rows"), *metric_columns)
        .first()
        .asDict()
    )
    log.info("%s: %s", model_name, scores)
    return Predictions(predictions, scores)
