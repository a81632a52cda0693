"""Tests that compare model output with brute-force results and evaluate predictions on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import mean, median

import numpy as np
import pytest

from tallyhouse.models.forecast import forecast_profit
from tallyhouse.models.line_profit import estimate_profit
from tallyhouse.models.sub_categories import predict_sub_categories
from tallyhouse.queries import inputs, models
from tests.builders import make_order, product, write_dataset
from tests.comparing import rows, run_reference_sql


def get_expected_order_lines(folder):
    return run_reference_sql(folder, "enrich_order_lines").to_pylist()


def total(lines):
    return (
        sum(round(line["profit"] * 100) for line in lines if line["profit"] is not None)
        / 100
    )


def test_segmentation_returns_features_for_every_customer(spark, any_shop):
    lines_by_customer = defaultdict(list)
    for line in get_expected_order_lines(any_shop):
        if line["customer_id"] is not None and line["order_date"]:
            lines_by_customer[line["customer_id"]].append(line)
    last_order_dates = {
        key: max(line["order_date"] for line in lines)
        for key, lines in lines_by_customer.items()
    }
    expected = [
        (
            key,
            (max(last_order_dates.values()) - last_order_dates[key]).days,
            len({line["order_id"] for line in lines} - {None}),
            total(lines),
        )
        for key, lines in lines_by_customer.items()
    ]
    actual = rows(models.segment_customers(spark, any_shop))
    assert [row[:4] for row in actual] == rows(expected)
    assert {row[4] for row in actual} <= set(range(5))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, size):
    segments_pdf = models.segment_customers(spark, str(data_root / size)).toPandas()
    features = segments_pdf[["recency_days", "order_count", "profit"]].to_numpy(float)
    segments = segments_pdf["segment"].to_numpy()
    points = np.sign(features) * np.log1p(np.abs(features))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize(
    "profits, segments", [(["5"], 1), (["5", "5", "5"], 1), (["5", "5", "900"], 2)]
)
def test_customers_with_identical_features_share_a_segment(
    spark, tmp_path, profits, segments
):
    orders = [
        make_order(i, customer_id=f"C{i}", profit=profit)
        for i, profit in enumerate(profits)
    ]
    segments_df = (
        models.segment_customers(spark, write_dataset(tmp_path, orders))
        .select("profit", "segment")
        .distinct()
    )
    assert (
        segments_df.count()
        == segments_df.select("segment").distinct().count()
        == segments
    )


@pytest.mark.parametrize("size, least_accuracy", [("sf0.01", 0.5), ("sf0.1", 0.75)])
def test_sub_category_accuracy_on_held_out_products(
    spark, data_root, size, least_accuracy
):
    predictions = predict_sub_categories(inputs.catalog(spark, str(data_root / size)))
    is_correct = [
        label == predicted
        for _, split, label, predicted in rows(predictions.rows)
        if split == "test"
    ]
    assert mean(is_correct) >= least_accuracy
    assert predictions.scores == {
        "test_rows": len(is_correct),
        "accuracy": pytest.approx(mean(is_correct)),
    }


def test_sub_category_model_is_fit_on_training_split_only(spark, tmp_path):
    cases = {
        "P1": ("Oak Bench", "Seating", "train", "Seating"),
        "P2": ("Pine Bench", "Seating", "train", "Seating"),
        "P3": ("Oak Frame", "Frames", "train", "Frames"),
        "P4": ("OAK FRAME", "NA", "missing", "Frames"),
        "P5": ("oak frame", "Held out", "test", "Frames"),
        "P6": ("42", None, "missing", "Seating"),
    }
    products = [
        product(key, product_name=name, sub_category=label)
        for key, (name, label, _, _) in cases.items()
    ]
    folder = write_dataset(
        tmp_path / "mixed", products=[*products, product("P7", product_name=None)]
    )
    expected = [
        (key, split, None if label == "NA" else label, predicted)
        for key, (_, label, split, predicted) in cases.items()
    ]
    assert rows(models.predict_missing_sub_category(spark, folder)) == expected
    test_only_folder = write_dataset(tmp_path / "untrained", products=[product("P10")])
    assert rows(models.predict_missing_sub_category(spark, test_only_folder)) == [
        ("P10", "test", "Pots", None)
    ]


def test_profit_is_estimated_for_every_priced_line(spark, any_shop):
    def get_split(line):
        return (
            "missing"
            if line["profit"] is None
            else "train" if line["row_id"] % 5 else "test"
        )

    expected = [
        (line["row_id"], get_split(line), line["profit"])
        for line in get_expected_order_lines(any_shop)
        if all(
            line[name] is not None and math.isfinite(line[name])
            for name in ("quantity", "price", "discount")
        )
    ]
    actual = rows(models.predict_missing_profit(spark, any_shop))
    assert [row[:3] for row in actual] == rows(expected)
    assert all(math.isfinite(row[3]) for row in actual)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_profit_model_beats_median_baseline_on_held_out_lines(spark, data_root, size):
    folder = str(data_root / size)
    predictions = estimate_profit(
        inputs.lines(spark, folder), inputs.catalog(spark, folder)
    )
    scored_rows = predictions.rows.collect()
    median_profit = median(row.profit for row in scored_rows if row.row_use == "train")
    mae = mean(
        abs(row.profit - row.predicted_profit)
        for row in scored_rows
        if row.row_use == "test"
    )
    assert mae <= 0.6 * mean(
        abs(row.profit - median_profit) for row in scored_rows if row.row_use == "test"
    )
    assert predictions.scores["mean_error"] == pytest.approx(mae)


@pytest.mark.parametrize("training, predicted", [([], None), ([1, 2], 4.0)])
def test_profit_model_is_fit_on_training_split_only(
    spark, tmp_path, training, predicted
):
    pricing = {"quantity": 2, "price": 10.0, "discount": 0.0}
    orders = [
        make_order(5, profit="9", **pricing),
        *(make_order(row_id, profit="4", **pricing) for row_id in training),
    ]
    predictions_df = models.predict_missing_profit(
        spark, write_dataset(tmp_path, orders)
    )
    assert {row.predicted_profit for row in predictions_df.collect()} == {predicted}


def test_forecast_covers_two_years_per_category(spark, any_shop):
    monthly_lines = defaultdict(list)
    for line in get_expected_order_lines(any_shop):
        if order_date := line["order_date"]:
            monthly_lines[
                "NA" if line["category"] is None else line["category"],
                order_date.year * 12 + order_date.month - 1,
            ].append(line)
    last_month = max((month for _, month in monthly_lines), default=0)
    expected = []
    for category in {category for category, _ in monthly_lines}:
        for month in range(last_month - 11, last_month + 13):
            split_and_profit = (
                ("test", total(monthly_lines.get((category, month), [])))
                if month <= last_month
                else ("future", None)
            )
            expected.append(
                (category, date(month // 12, month % 12 + 1, 1), *split_and_profit)
            )
    actual = rows(models.forecast_monthly_profit(spark, any_shop))
    assert [row[:4] for row in actual] == rows(expected)
    assert all(math.isfinite(row[4]) for row in actual)


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    monthly_profit = Counter()
    for line in (
        run_reference_sql(folder, "enrich_order_lines")
        .select(["category", "order_date", "profit"])
        .to_pylist()
    ):
        if line["order_date"]:
            monthly_profit[
                line["category"] or "NA", line["order_date"].replace(day=1)
            ] += (line["profit"] or 0)
    predictions = forecast_profit(
        inputs.lines(spark, folder), inputs.catalog(spark, folder)
    )
    test_rows = [row for row in rows(predictions.rows) if row[2] == "test"]
    error = sum(abs(profit - predicted) for *_, profit, predicted in test_rows)
    baseline_error = sum(
        abs(profit - monthly_profit[key, month.replace(year=month.year - 1)])
        for key, month, _, profit, _ in test_rows
    )
    assert error < baseline_error
    assert predictions.scores == pytest.approx(
        {
            "test_rows": len(test_rows),
            "total_error": error,
            "total_error_of_year_before": baseline_error,
        }
    )


def test_backtest_has_no_leakage_from_test_months(spark, tmp_path):
    def run_backtest(last_year_profit):
        months = [(year, month) for year in range(2020, 2024) for month in range(1, 13)]
        orders = [
            make_order(
                i,
                order_date=f"1/{month}/{year}",
                profit=last_year_profit if year == 2023 else str(100 + i),
            )
            for i, (year, month) in enumerate(months)
        ]
        forecast_df = models.forecast_monthly_profit(
            spark, write_dataset(tmp_path / last_year_profit, orders)
        )
        return [
            row.predicted_profit
            for row in forecast_df.where("row_use = 'test'")
            .orderBy("month_start")
            .collect()
        ]

    assert run_backtest("1") == run_backtest("9999") == pytest.approx(range(136, 148))


def test_forecast_is_fit_on_full_history(spark, tmp_path):
    def get_mean_forecast(name, early_profit, *outlier_orders):
        months = [(year, month) for year in range(2016, 2024) for month in range(1, 13)]
        orders = [
            make_order(
                i,
                order_date=f"1/{month}/{year}",
                profit=early_profit if year < 2019 else "100",
            )
            for i, (year, month) in enumerate(months)
        ]
        forecast_df = models.forecast_monthly_profit(
            spark, write_dataset(tmp_path / name, [*orders, *outlier_orders])
        )
        return mean(
            row.predicted_profit
            for row in forecast_df.where("row_use = 'future'").collect()
        )

    assert get_mean_forecast(
        "steady", "100", make_order(-1, order_date="1/1/0023")
    ) == pytest.approx(100)
    assert get_mean_forecast("growing", "1") > 110
