"""Tests for hierarchical token budget allocation by weight, and for seeded per-leaf sampling across epochs."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    compute_leaf_budgets,
    mix_documents,
)
from tests.comparing import rows, settings
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)

LEVELS = ["lang", "source"]


def collect_leaf_budgets(
    spark, sizes: dict[tuple, int], config: MixtureConfig
) -> dict[tuple, int]:
    level_columns = [f"level_{depth}" for depth in range(len(next(iter(sizes))))]
    schema = ", ".join(f"{name} string" for name in level_columns) + ", size long"
    leaves_df = spark.createDataFrame(
        [(*path, size) for path, size in sizes.items()], schema
    )
    return {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(
            leaves_df, level_columns, config, "size"
        ).collect()
    }


def reference_budgets(leaf_capacities, weights, budget, prefix=()):
    """Allocate the budget recursively by weight, redistributing the excess to siblings when a node reaches capacity."""
    if prefix in leaf_capacities:
        return {prefix: budget}
    capacities = Counter()
    for path, size in leaf_capacities.items():
        if path[: len(prefix)] == prefix:
            capacities[path[: len(prefix) + 1]] += size
    allocations, pending = {}, set(capacities)
    while pending:
        budget_per_weight = Fraction(
            budget - sum(allocations.values()), sum(weights[node] for node in pending)
        )
        saturated = {
            node: capacities[node]
            for node in pending
            if capacities[node] <= budget_per_weight * weights[node]
        }
        allocations |= saturated or {
            node: budget_per_weight * weights[node] for node in pending
        }
        pending -= set(allocations)
    return {
        leaf: share
        for node in allocations
        for leaf, share in reference_budgets(
            leaf_capacities, weights, allocations[node], node
        ).items()
    }


@pytest.mark.parametrize(
    "total, expected",
    [
        (40, [10, 10, 20]),
        (160, [10, 70, 80]),
        (600, [10, 100, 490]),
        (5000, [10, 100, 1000]),
    ],
)
def test_redistributes_unused_budget_to_siblings_before_other_branches(
    spark, total, expected
):
    sizes = {("web", "de"): 10, ("web", "en"): 100, ("books", "en"): 1000}
    assert collect_leaf_budgets(
        spark, sizes, MixtureConfig(total_tokens=total)
    ) == dict(zip(sizes, expected))


def test_budgets_handle_wildcards_null_keys_zero_weights_and_epochs(spark):
    sizes = {
        ("a", "en"): 100,
        ("a", None): 100,
        ("b", "en"): 100,
        ("b", "de"): 5,
        ("c", "de"): 100,
        (None, "en"): 100,
    }
    weights = {(WILDCARD, "en"): 3, ("b", "en"): 0, ("c",): 0, (None,): 0.5}
    actual = collect_leaf_budgets(
        spark, sizes, MixtureConfig(weights, total_tokens=130, max_epochs=2)
    )
    assert actual == dict(zip(sizes, [60, 20, 0, 10, 0, 40]))


def test_budgets_match_reference_on_random_tree(spark):
    rng = random.Random(0)
    sizes = {
        (a, b, c): int(10 ** rng.uniform(0, 13))
        for a in "abc"
        for b in "defg"
        for c in "hijkl"
    }
    weights = {path[:depth]: rng.randint(1, 5) for path in sizes for depth in (1, 2, 3)}
    total = sum(sizes.values()) // 2
    actual = collect_leaf_budgets(
        spark, sizes, MixtureConfig(weights, total_tokens=total, max_epochs=3)
    )
    expected = reference_budgets(
        {path: 3 * size for path, size in sizes.items()}, weights, total
    )
    assert sum(actual.values()) == total
    assert all(abs(actual[path] - expected[path]) <= 3 for path in sizes)


@pytest.mark.parametrize("band_shifts", [mixing._BAND_SHIFTS, (62, 60)])
def test_each_leaf_selects_prefix_closest_to_budget(spark, monkeypatch, band_shifts):
    monkeypatch.setattr(mixing, "_BAND_SHIFTS", band_shifts)
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["small", None]
    regular_rows = [
        (1000 + n, "w " * rng.randint(1, 90), "aa", rng.choice(sources))
        for n in range(600)
    ]
    corpus_df = add_conflicting_columns(
        documents(spark, [*regular_rows, *make_edge_case_documents()])
    )
    config = MixtureConfig({("aa",): 30}, corpus_share=0.4, max_epochs=4, seed=5)

    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    ranks = F.array(
        *(F.xxhash64(doc_hash, F.lit(epoch)) for epoch in range(config.max_epochs))
    )
    candidates = defaultdict(list)
    for doc_id, text, *path, epoch_ranks in corpus_df.select(
        "doc_id", "text", *LEVELS, ranks
    ).collect():
        for epoch, rank in enumerate(epoch_ranks):
            if n_tokens := len((text or "").encode().split()):
                candidates[tuple(path), epoch, rank].append((doc_id, epoch, n_tokens))
    remaining_budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(corpus_df, LEVELS, config).collect()
    }
    expected = []
    for key in sorted(candidates, key=lambda key: key[1:]):
        n_tokens = sum(candidate[2] for candidate in candidates[key])
        expected += candidates[key] if n_tokens <= 2 * remaining_budgets[key[0]] else []
        remaining_budgets[key[0]] -= n_tokens

    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1" if 62 in band_shifts else "10m"},
    ):
        mixed_df = mix_documents(corpus_df, LEVELS, config)
        assert rows(mixed_df.select("doc_id", "epoch", "n_tokens")) == rows(expected)
    assert max(epoch for _, epoch, _ in expected) > 1
    assert rows(mixed_df.select("path", "path_", "tokens").distinct()) == [
        ("path", "path_", "tokens")
    ]


def test_different_seeds_produce_different_samples(spark):
    corpus_df = documents(spark, [(n, "one word") for n in range(100)])
    config = MixtureConfig(corpus_share=0.5)
    first, second = (
        rows(
            mix_documents(corpus_df, LEVELS, replace(config, seed=seed)).select(
                "doc_id"
            )
        )
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 50 and first != second


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert rows(mix_documents(documents(spark, []), LEVELS, MixtureConfig())) == []
    with pytest.raises(ValueError):
        MixtureConfig({("web",): -1})
