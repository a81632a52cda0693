"""Compute exact token totals, length quantiles and truncation losses from a document length histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tokens import token_count
from tallyhouse.operators.ranking import with_global_rank, reaches_percentile
from tallyhouse.storage.scratch import materialize


def length_histogram(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count documents (``n_docs``) by the token ``length`` of their full ``text``.

    Null or empty text has length 0, duplicate rows are all counted, and other columns are ignored. Each task
    shuffles only its partial histogram. Histograms from multiple corpora can be combined with ``union``.
    """
    lengths = documents.select(token_count("text", tokenizer_file).alias("length"))
    return lengths.groupBy("length").agg(F.count("*").alias("n_docs"))


def context_limit_totals(histogram: DataFrame) -> DataFrame:
    """Return truncation statistics for each ``context_limit`` from 0 to the maximum document length.

    - ``n_docs``: documents of exactly that length; ``longer_docs``: documents that would be truncated.
    - ``quantile``: the fraction of documents that fit without truncation.
    - ``truncated_tokens``: tokens remaining after truncation to the limit; ``lost_tokens``: tokens dropped.
    - ``total_docs`` and ``total_tokens``: corpus totals.

    All are derived from suffix sums of document and token counts by length. Empty input produces empty output.
    """
    histogram = materialize(
        histogram.selectExpr("length", "n_docs", "length * n_docs AS n_tokens")
    )
    n_docs, n_tokens, max_length = histogram.agg(
        F.sum("n_docs"), F.sum("n_tokens"), F.max("length")
    ).first()
    limits = histogram.sparkSession.range(max_length + 1 if n_docs else 0).selectExpr(
        "id", "0L", "0L"
    )
    dense = histogram.union(limits).groupBy("length")
    dense = dense.agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    suffix_sums = with_global_rank(
        dense, [F.col("length").desc()], "n_docs", "n_tokens"
    )

    total_docs = F.lit(n_docs).cast("long")
    total_tokens = F.lit(n_tokens).cast("long")
    longer_docs = F.col("running_n_docs") - F.col("n_docs")
    lost_tokens = F.col("running_n_tokens") - F.col("length") * F.col("running_n_docs")
    return suffix_sums.select(
        F.col("length").alias("context_limit"),
        "n_docs",
        longer_docs.alias("longer_docs"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        (total_tokens - lost_tokens).alias("truncated_tokens"),
        lost_tokens.alias("lost_tokens"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def length_percentiles(
    totals: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute document length percentiles from the output of :func:`context_limit_totals`.

    Returns one row, where each ``p<percent>`` is the smallest limit that fits that percentage of documents.
    """
    docs_within_limit = F.col("total_docs") - F.col("longer_docs")
    return totals.agg(
        *(
            F.min(
                F.when(
                    reaches_percentile(docs_within_limit, F.col("total_docs"), percent),
                    F.col("context_limit"),
                )
            ).alias(f"p{percent}")
            for percent in percents
        )
    )
