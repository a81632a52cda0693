"""Sample a corpus to match mixture weights defined over a hierarchy, such as domain, language and source.

The token budget is allocated top-down. If a node cannot fill its share, the shortfall is redistributed to its
siblings, and only what they cannot cover goes to the siblings of its parent. Each leaf then samples its documents
in a different seeded order per epoch until its budget is exhausted. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import as_column
from tallyhouse.llm.columns import get_unused_column_names, word_count
from tallyhouse.operators.lookup import lookup
from tallyhouse.storage.scratch import materialize, materialized

WILDCARD = "*"
# An epoch's rank hashes are split into 256 buckets by their top byte, then the cutoff bucket is split by the next byte.
_BAND_SHIFTS = (56, 48)


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``weights`` maps a node path, such as ``("web", "de")``, to its weight relative to its siblings. :data:`WILDCARD`
    matches any value, and the path with the fewest wildcards takes precedence. Unmatched nodes use ``default_weight``,
    and a weight of 0 excludes the whole subtree. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of
    the corpus's tokens. Each document is sampled at most ``max_epochs`` times, so the mixture may fall short of the budget.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        numbers = [
            *self.weights.values(),
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
        ]
        if self.max_epochs < 1 or not all(
            isfinite(number) and number >= 0 for number in numbers
        ):
            raise ValueError(
                "weights and budgets must not be negative, and max_epochs must be at least 1"
            )


def mix_documents(
    documents: DataFrame,
    levels: Sequence[Column | str],
    config: MixtureConfig,
    tokens: Column | str | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, with its zero-based ``epoch`` and its ``n_tokens``.

    ``levels`` define a document's path in the hierarchy, with null treated as a regular value. ``tokens`` is its token
    count and defaults to the word count of ``text``. Each leaf takes the prefix of whole documents closest to its
    budget, so it is off by at most half a document. Documents are ordered by a hash of the seed, epoch, ``doc_id`` and
    ``text``; duplicate rows tie and are sampled together. Rows without tokens, such as null or empty texts, are dropped.
    Empty input produces empty output. Existing ``epoch`` and ``n_tokens`` columns are replaced; others pass through.

    To avoid sorting a leaf, its tokens are summed by hash bucket and only the bucket where the budget runs out is
    searched. This yields one cutoff per leaf, so texts are not shuffled as long as the per-leaf plan can be broadcast.
    """
    path_col, tokens_col, hash_col, epochs_col, cutoff_col = get_unused_column_names(
        documents, "path", "size", "identity", "epochs", "cutoff"
    )
    annotated_df = documents.select(
        "*",
        _path(levels).alias(path_col),
        _token_count(tokens).alias(tokens_col),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias(hash_col),
    )
    with materialized(
        annotated_df.select(path_col, tokens_col, hash_col).toDF(
            "path", "tokens", "identity"
        )
    ) as token_counts_df:
        plan_df = materialize(
            _build_sampling_plan(
                token_counts_df.filter("tokens > 0"), len(levels), config
            )
        )

    joined_df = lookup(
        annotated_df.drop("epoch", "n_tokens"),
        plan_df.toDF(path_col, epochs_col, cutoff_col),
        path_col,
        "inner",
    )
    in_partial_epoch = F.coalesce(
        _sampling_rank(hash_col, epochs_col) <= F.col(cutoff_col), F.lit(False)
    )
    num_copies = F.when(
        F.col(tokens_col) > 0, F.col(epochs_col) + in_partial_epoch.cast("int")
    )
    epoch = F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1)))
    mixed_df = joined_df.select(
        "*", epoch.alias("epoch"), F.col(tokens_col).alias("n_tokens")
    )
    return mixed_df.drop(path_col, tokens_col, hash_col, epochs_col, cutoff_col)


def compute_leaf_budgets(
    documents: DataFrame,
    levels: Sequence[Column | str],
    config: MixtureConfig,
    tokens: Column | str | None = None,
) -> DataFrame:
    """Return the ``path``, available ``tokens`` and ``budget`` that :func:`mix_documents` uses per leaf with tokens."""
    token_counts_df = documents.select(
        _path(levels).alias("path"), _token_count(tokens).alias("tokens")
    )
    return _allocate_budgets(token_counts_df.filter("tokens > 0"), len(levels), config)


def _path(levels: Sequence[Column | str]) -> Column:
    return F.array(*(as_column(level).cast("string") for level in levels))


def _token_count(tokens: Column | str | None) -> Column:
    return word_count("text") if tokens is None else as_column(tokens).cast("long")


def _sampling_rank(hash_col: str, epoch_col: str) -> Column:
    return F.xxhash64(hash_col, epoch_col)


def _node_weight(config: MixtureConfig, depth: int) -> Column:
    """Build an expression that resolves the weight of a node at the given depth from its ``path``."""
    weight = F.when(F.lit(False), 0.0)
    for pattern in sorted(
        (path for path in config.weights if len(path) == depth),
        key=lambda path: path.count(WILDCARD),
    ):
        matches = F.lit(True)
        for index, value in enumerate(pattern):
            if value != WILDCARD:
                matches &= F.col("path")[index].eqNullSafe(value)
        weight = weight.when(matches, float(config.weights[pattern]))
    return weight.otherwise(float(config.default_weight))


def _allocate_budgets(
    token_counts_df: DataFrame, num_levels: int, config: MixtureConfig
) -> DataFrame:
    """Aggregate each subtree's token capacity bottom-up, then allocate the budget top-down."""
    leaves_df = materialize(
        token_counts_df.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    )
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            (leaves_df.agg(F.sum("tokens")).first()[0] or 0) * config.corpus_share
        )

    level_dfs, nodes_df = [], leaves_df
    for depth in range(num_levels, 0, -1):
        nodes_df = nodes_df.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": _node_weight(config, depth),
            }
        )
        nodes_df = nodes_df.withColumn(
            "usable", F.when(F.col("weight") > 0, F.col("tokens")).otherwise(0)
        )
        level_dfs.append(
            nodes_df.withColumn("supply", F.col("usable") * config.max_epochs)
        )
        nodes_df = nodes_df.groupBy(F.col("parent").alias("path")).agg(
            F.sum("usable").alias("tokens")
        )

    budgets_df = _split_parent_budget(
        level_dfs.pop().withColumn("family_budget", F.lit(total_budget).cast("long"))
    )
    while level_dfs:
        parent_budgets_df = budgets_df.selectExpr(
            "path AS parent", "budget AS family_budget"
        )
        budgets_df = _split_parent_budget(
            level_dfs.pop().join(parent_budgets_df, "parent")
        )
    return budgets_df


def _split_parent_budget(siblings_df: DataFrame) -> DataFrame:
    """Split each parent's ``family_budget`` among its children by weight, capping each at its ``supply``.

    Ordering by capacity per unit of weight puts the saturated nodes first. They are allocated their full capacity, and
    the others share the remainder. Rounding the running totals makes the integer budgets sum exactly to that remainder.
    """
    capacity = F.col("supply")
    weight = F.col("weight")
    parent_window = Window.partitionBy("parent")
    capacity_per_weight = F.try_divide(capacity, weight)
    ascending_window = parent_window.orderBy(capacity_per_weight, "path").rowsBetween(
        Window.unboundedPreceding, 0
    )
    descending_window = parent_window.orderBy(
        capacity_per_weight.desc(), F.desc("path")
    ).rowsBetween(Window.unboundedPreceding, 0)
    remaining_budget = F.col("family_budget") - (
        F.sum(capacity).over(ascending_window) - capacity
    )
    allocation_df = siblings_df.withColumn(
        "dry",
        (weight == 0)
        | (
            capacity * F.sum(weight).over(descending_window)
            <= remaining_budget * weight
        ),
    )

    unsaturated_budget = F.col("family_budget") - F.sum(
        F.when(F.col("dry"), capacity).otherwise(0)
    ).over(parent_window)
    cumulative_weight = F.sum(F.when(~F.col("dry"), weight).otherwise(0)).over(
        ascending_window
    )
    allocation_df = allocation_df.withColumns(
        {"rest": unsaturated_budget, "sharing": cumulative_weight}
    )
    cumulative_fraction = F.try_divide("sharing", F.max("sharing").over(parent_window))
    allocation_df = allocation_df.withColumn(
        "given", F.round(F.col("rest") * cumulative_fraction).cast("long")
    )
    share = F.col("given") - F.lag("given", 1, 0).over(
        parent_window.orderBy(capacity_per_weight, "path")
    )
    budget = F.when(F.col("dry"), capacity).otherwise(F.least(share, capacity))
    return allocation_df.select("path", "tokens", budget.alias("budget"))


def _build_sampling_plan(
    token_counts_df: DataFrame, num_levels: int, config: MixtureConfig
) -> DataFrame:
    """Return each leaf's ``path``, number of full ``epochs``, and inclusive rank ``cutoff`` for any partial epoch."""
    budgets_df = _allocate_budgets(token_counts_df, num_levels, config).filter(
        "budget > 0"
    )
    leaves_df = materialize(
        budgets_df.selectExpr(
            "path", "int(budget div tokens) AS epochs", "budget % tokens AS rest"
        )
    )
    ranked_df = lookup(
        token_counts_df, leaves_df.filter("rest > 0"), "path", "inner"
    ).withColumn("rank", _sampling_rank("identity", "epochs"))
    ranked_df = ranked_df.selectExpr("path", "rank", "tokens", "rest AS room")

    def sum_preceding_tokens(order_col: str) -> Column:
        return F.sum("tokens").over(
            Window.partitionBy("path").orderBy(order_col)
        ) - F.col("tokens")

    for shift in _BAND_SHIFTS:
        ranked_df = ranked_df.withColumn("band", F.shiftright("rank", shift))
        buckets_df = ranked_df.groupBy("path", "room", "band").agg(
            F.sum("tokens").alias("tokens")
        )
        buckets_df = buckets_df.withColumn(
            "room", F.col("room") - sum_preceding_tokens("band")
        )
        cutoff_buckets_df = materialize(
            buckets_df.filter("room > 0 AND room <= tokens").select(
                "path", "band", "room"
            )
        )
        ranked_df = lookup(
            ranked_df.drop("room"), cutoff_buckets_df, ["path", "band"], "inner"
        )

    candidates_df = ranked_df.groupBy("path", "room", "rank").agg(
        F.sum("tokens").alias("tokens")
    )
    candidates_df = candidates_df.withColumn(
        "taken", 2 * sum_preceding_tokens("rank") + F.col("tokens") <= 2 * F.col("room")
    )
    max_selected_rank = F.max(F.when(F.col("taken"), F.col("rank")))
    fallback_cutoff = F.try_subtract(F.min("rank"), F.lit(1))
    cutoffs_df = candidates_df.groupBy("path").agg(
        F.coalesce(max_selected_rank, fallback_cutoff).alias("cutoff")
    )
    return leaves_df.join(cutoffs_df, "path", "left").select("path", "epochs", "cutoff")
