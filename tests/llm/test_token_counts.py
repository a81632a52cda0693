"""Tests that statistics from the length histogram match those computed directly from the documents."""

import math

from tallyhouse.llm.settings import TRAINING_TOKENIZER
from tallyhouse.llm.token_counts import (
    context_limit_totals,
    length_histogram,
    length_percentiles,
)
from tests.comparing import rows, settings
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    reference_token_ids,
    add_conflicting_columns,
)


def test_context_limit_totals_match_per_document_truncation(spark):
    lengths = sorted(
        len(reference_token_ids(row[1], TRAINING_TOKENIZER))
        for row in make_edge_case_documents()
    )
    n_docs = len(lengths)
    n_tokens = sum(lengths)
    expected = []
    for limit in range(lengths[-1] + 1):
        n_truncated = sum(length > limit for length in lengths)
        retained_tokens = sum(min(length, limit) for length in lengths)
        fit_ratio = (n_docs - n_truncated) / n_docs
        expected.append(
            (
                limit,
                lengths.count(limit),
                n_truncated,
                fit_ratio,
                retained_tokens,
                n_tokens - retained_tokens,
                n_docs,
                n_tokens,
            )
        )

    histogram_df = length_histogram(
        add_conflicting_columns(documents(spark, make_edge_case_documents())),
        TRAINING_TOKENIZER,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = context_limit_totals(histogram_df)
    assert rows(totals_df) == expected
    percents = (1, 50, 90, 100)
    expected_percentiles = tuple(
        lengths[math.ceil(n_docs * percent / 100) - 1] for percent in percents
    )
    assert rows(length_percentiles(totals_df, percents)) == [expected_percentiles]


def test_histograms_can_be_combined(spark):
    histogram_df = length_histogram(
        documents(spark, [(1, "a b"), (2, None)]), TRAINING_TOKENIZER
    )
    assert rows(context_limit_totals(histogram_df.union(histogram_df))) == [
        (0, 2, 2, 0.5, 0, 4, 4, 4),
        (1, 0, 2, 0.5, 2, 2, 4, 4),
        (2, 2, 0, 1.0, 4, 0, 4, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            context_limit_totals(
                length_histogram(documents(spark, []), TRAINING_TOKENIZER)
            )
        )
        == []
    )
