"""Validate sketch estimates and frequent itemsets against exact counts."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.audits.raw_rows import JOIN_KEYS
from tallyhouse.feeds import LOAD_TIMESTAMP_COLUMN
from tallyhouse.queries import analytics, audits
from tests.comparing import rows, run_sql, run_reference_sql


@pytest.fixture(params=["larger_shop", "odd_shop", "empty_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_labelled_lines(folder):
    lines = run_reference_sql(folder, "enrich_order_lines").to_pylist()
    for line in lines:
        line.update(
            {
                column: "NA"
                for column in ("category", "sub_category")
                if line[column] is None
            }
        )
    return lines


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for line in load_labelled_lines(folder):
        year = line["order_date"] and line["order_date"].year
        for key in ((2, year, line["category"]), (1, year, None), (0, None, None)):
            groups[key].append(line)
    actual = analytics.approx_distinct_customers(spark, folder).collect()
    assert rows([row[:4] for row in actual]) == rows(
        [(*key, len(lines)) for key, lines in groups.items()]
    )
    for row in actual:
        for estimate, column in (
            (row.customer_estimate, "customer_id"),
            (row.order_estimate, "order_id"),
        ):
            exact_count = len({line[column] for line in groups[row[:3]]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_percentiles_are_observed_profits_within_rank_tolerance(spark, folder):
    profits = defaultdict(list)
    for line in load_labelled_lines(folder):
        if line["profit"] is not None:
            profits[line["sub_category"]].append(line["profit"])
    actual = rows(analytics.approx_profit_quantiles(spark, folder))
    expected = [
        (label, percentile, len(group))
        for label, group in profits.items()
        for percentile in (1, 25, 50, 75, 99)
    ]
    assert [row[:3] for row in actual] == rows(expected)
    for label, percentile, count, estimate in actual:
        ranks = [
            rank
            for rank, profit in enumerate(sorted(profits[label]), start=1)
            if profit == estimate
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_detects_all_hot_keys_with_counts_within_tolerance(spark, folder):
    daily_counts, exact_counts = Counter(), Counter()
    for row in run_sql(folder, "FROM bronze_orders").to_pylist():
        daily_counts[row[LOAD_TIMESTAMP_COLUMN].date()] += 1
        exact_counts.update(
            (row[LOAD_TIMESTAMP_COLUMN].date(), column, row[column])
            for column in JOIN_KEYS
        )
    actual = rows(audits.approx_hot_join_keys(spark, folder))
    assert {row[:3] for row in actual} >= {
        key
        for key, count in exact_counts.items()
        if count * 100 >= daily_counts[key[0]]
    }
    for day, column, value, total, estimate in actual:
        assert total == daily_counts[day]
        assert (
            abs(estimate - exact_counts[day, column, value]) * 200
            <= total
            <= exact_counts[day, column, value] * 200
        )


def test_frequent_sub_category_sets(spark, folder):
    baskets = defaultdict(set)
    for line in load_labelled_lines(folder):
        if line["order_id"] is not None and line["sub_category"] != "NA":
            baskets[line["order_id"]].add(line["sub_category"])
    counts = Counter()
    for basket in baskets.values():
        counts.update(
            itemset
            for size in range(len(basket))
            for itemset in combinations(sorted(basket), size + 1)
        )
    min_support_count = max(5, math.ceil(Fraction(len(baskets), 1000)))
    expected = [
        ("|".join(itemset), len(itemset), count)
        for itemset, count in counts.items()
        if count >= min_support_count
    ]
    assert rows(analytics.frequent_sub_category_sets(spark, folder)) == rows(expected)
