"""Forecast monthly profit per category."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.profit import aggregate_monthly_cents
from tallyhouse.functions.days import month_start
from tallyhouse.functions.money import from_cents, null_to_zero
from tallyhouse.models import FUTURE, TEST, Predictions, evaluate_predictions
from tallyhouse.storage.scratch import materialize

MONTHS_PER_YEAR = 12
# Sample weights decay exponentially: a month this old has half the weight of the latest month.
HALF_LIFE_MONTHS = 5 * MONTHS_PER_YEAR
SEASONAL_HARMONICS = 2
WEIGHTS_SCHEMA = pa.schema(
    [("target", pa.int32()), ("month", pa.int32()), ("weight", pa.float64())]
)


def forecast_profit(lines: DataFrame, catalog: DataFrame) -> Predictions:
    """Forecast each category's next twelve months, and backtest the method on the last twelve.

    Profit is modelled as a linear trend with multiplicative seasonality. Individual categories are
    noisy, so seasonality is estimated from shop-wide totals and each trend is averaged with shop-wide
    growth. Each forecast is therefore a weighted sum of the category's monthly history, with the same
    weights for all categories. The scores compare it with a seasonal naive (prior-year) baseline.
    """
    monthly = materialize(aggregate_monthly_cents(lines, catalog, "category"))
    # Only one total per calendar month is collected to the driver, and 24 weights per month are broadcast.
    shop_totals = dict(monthly.groupBy("month").sum("cents").collect())
    last_month = max(shop_totals, default=0)
    weights = pa.Table.from_pylist(
        [
            *_compute_forecast_weights(shop_totals, last_month - MONTHS_PER_YEAR),
            *_compute_forecast_weights(shop_totals, last_month),
        ],
        WEIGHTS_SCHEMA,
    )

    weighted = monthly.join(
        F.broadcast(lines.sparkSession.createDataFrame(weights)), "month"
    )
    forecasts = weighted.selectExpr("category", "target", "cents * weight AS forecast")
    actuals = monthly.withColumn(
        "target",
        F.explode(
            F.sequence(
                F.lit(last_month - MONTHS_PER_YEAR + 1),
                F.lit(last_month + MONTHS_PER_YEAR),
            )
        ),
    )
    target_totals = (
        forecasts.unionByName(actuals, allowMissingColumns=True)
        .groupBy("category", "target")
        .agg(
            null_to_zero(F.sum("forecast")).alias("forecast"),
            F.expr("sum(if(month = target, cents, 0)) AS actual"),
            F.expr(
                f"sum(if(month = target - {MONTHS_PER_YEAR}, cents, 0)) AS year_before"
            ),
        )
    )
    is_past = F.col("target") <= last_month
    predictions = target_totals.select(
        "category",
        month_start("target").alias("month_start"),
        F.when(is_past, TEST).otherwise(FUTURE).alias("row_use"),
        F.when(is_past, from_cents("actual")).alias("profit"),
        from_cents(F.rint("forecast")).alias("predicted_profit"),
        from_cents("year_before").alias("year_before"),
    )
    backtest = evaluate_predictions(
        "profit forecast",
        predictions,
        total_error=F.expr("sum(abs(profit - predicted_profit))"),
        total_error_of_year_before=F.expr("sum(abs(profit - year_before))"),
    )
    return Predictions(predictions.drop("year_before"), backtest.scores)


def _compute_forecast_weights(shop_totals: dict[int, float], origin: int) -> list[dict]:
    """Compute the weight of each month up to ``origin`` in the forecast for each of the next twelve months."""
    # Months without order lines count as zero profit, but after a full year of them the shop is treated as closed.
    past_months = np.unique(
        [
            month + offset
            for month in shop_totals
            for offset in range(MONTHS_PER_YEAR + 1)
            if month + offset <= origin
        ]
    )
    if not len(past_months):
        return []
    months = np.concatenate(
        [past_months, np.arange(origin + 1, origin + MONTHS_PER_YEAR + 1)]
    )
    totals = np.array([shop_totals.get(month, 0.0) for month in past_months])
    sqrt_weights = np.sqrt(0.5 ** ((past_months[-1] - past_months) / HALF_LIFE_MONTHS))

    def solve_wls(basis: np.ndarray) -> np.ndarray:
        """Return the matrix that maps historical values to their weighted least-squares coefficients."""
        return (
            np.linalg.pinv(basis[: len(past_months)] * sqrt_weights[:, None])
            * sqrt_weights
        )

    intercept = np.ones((len(months), 1))
    if (
        np.sum(past_months > past_months[-1] - 2 * MONTHS_PER_YEAR)
        < 2 * MONTHS_PER_YEAR
    ):
        # Too little history to separate trend from seasonality, so forecast the mean.
        bases = [intercept]
    else:
        trend = np.column_stack([intercept, (months - origin) / MONTHS_PER_YEAR])
        angles = np.outer(months, np.arange(1, SEASONAL_HARMONICS + 1)) * (
            2 * np.pi / MONTHS_PER_YEAR
        )
        fourier_terms = np.column_stack([np.sin(angles), np.cos(angles)])
        seasonality = (
            fourier_terms
            @ (solve_wls(np.column_stack([fourier_terms, trend])) @ totals)[
                : fourier_terms.shape[1]
            ]
        )
        (mean,) = solve_wls(intercept) @ totals
        # Apply seasonality only if its amplitude is below the magnitude of the mean profit.
        category_basis = (
            trend * (1 + seasonality[:, None] / mean)
            if np.abs(seasonality).max() < abs(mean)
            else trend
        )
        bases = [
            category_basis,
            (category_basis @ (solve_wls(category_basis) @ totals))[:, None],
        ]
    forecast_weights = np.mean(
        [basis[len(past_months) :] @ solve_wls(basis) for basis in bases], axis=0
    )
    return [
        {"target": target, "month": month, "weight": weight}
        for target, row in zip(months[len(past_months) :], forecast_weights)
        for month, weight in zip(past_months, row)
    ]
