"""Impute profit for order lines where it is missing or unparseable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import is_finite
from tallyhouse.models import TRAIN, Predictions, row_use, evaluate_predictions
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.lines import with_category_labels
from tallyhouse.storage.scratch import materialize

MIN_TRAINING_LINES = 20


def estimate_profit(lines: DataFrame, catalog: DataFrame) -> Predictions:
    """Predict the profit of every line with a quantity, price and discount. Every fifth id is held out.

    Profit is list value times margin, where margin decreases linearly with discount. The regression is
    fitted per sub-category, falling back to a global fit for sub-categories with too few training rows.
    The scores compare its mean absolute error with a baseline that always predicts the median.
    """
    valid_lines = lines.filter(
        F.isnotnull("quantity") & is_finite("price") & is_finite("discount")
    )
    examples = materialize(
        with_category_labels(valid_lines, catalog).select(
            "row_id",
            row_use("profit", F.col("row_id") % 5 == 0).alias("row_use"),
            "profit",
            "sub_category",
            "discount",
            F.expr("quantity * price AS list_value"),
        )
    )
    training = examples.filter(F.col("row_use") == TRAIN).withColumn(
        "margin", F.try_divide("profit", "list_value")
    )
    median, quartiles = training.agg(
        F.percentile_approx("profit", 0.5, 1000),
        F.percentile_approx("margin", [0.25, 0.75], 1000),
    ).first()
    fallback = F.lit(median).cast("double")

    fits = materialize(_fit_margin_regressions(training, *(quartiles or (0, 0))))
    sub_category_fits = fits.filter(F.col("lines") >= MIN_TRAINING_LINES).select(
        "sub_category", "fit"
    )
    global_fit = fits.filter(F.isnull("sub_category")).select("fit").scalar()
    fitted = lookup(examples, sub_category_fits, "sub_category").withColumn(
        "fit", F.coalesce("fit", global_fit)
    )
    estimate = F.expr("list_value * (fit.intercept + fit.slope * discount)")
    predicted = F.when(is_finite(estimate), estimate).otherwise(fallback)
    return evaluate_predictions(
        "line profit model",
        fitted.select(
            "row_id", "row_use", "profit", predicted.alias("predicted_profit")
        ),
        mean_error=F.avg(F.abs(F.col("profit") - F.col("predicted_profit"))),
        mean_error_of_median=F.avg(F.abs(F.col("profit") - fallback)),
    )


def _fit_margin_regressions(
    training: DataFrame, lower_quartile: float, upper_quartile: float
) -> DataFrame:
    """Fit least-squares regressions of margin on discount per sub-category and globally (null ``sub_category``).

    Outlier margins far outside the interquartile range, such as from profits entered ten times too large, are excluded.
    """
    tolerance = 3 * (upper_quartile - lower_quartile)
    inliers = training.filter(
        F.col("margin").between(
            min(lower_quartile - tolerance, -1), max(upper_quartile + tolerance, 1)
        )
    )
    fit = F.struct(
        F.coalesce(F.regr_intercept("margin", "discount"), F.avg("margin")).alias(
            "intercept"
        ),
        F.coalesce(F.regr_slope("margin", "discount"), F.lit(0)).alias("slope"),
    )
    return inliers.rollup("sub_category").agg(
        fit.alias("fit"), F.count("*").alias("lines")
    )
