"""Tests that MinHash estimates weighted Jaccard similarity without bias and clusters match an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.bag_minhash import (
    ShingleBags,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.comparing import rows, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def plain_bag(text):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_similarity(left, right):
    intersection_size = (
        left & right if len(left) < len(right) else right & left
    ).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def reference_connected_components(records):
    """Return (doc_id, min doc_id in component, component size) for each row, using the all-pairs similarity graph."""
    bags = [plain_bag(row[1]) for row in records]
    components = [{index} for index in range(len(records))]
    for left, right in combinations(range(len(records)), 2):
        if (
            right not in components[left]
            and reference_similarity(bags[left], bags[right]) >= 0.8
        ):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    member_ids = [
        [records[member][0] for member in members if records[member][0] is not None]
        for members in components
    ]
    return rows(
        [
            (row[0], min(ids, default=None), len(members))
            for row, ids, members in zip(records, member_ids, components)
        ]
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"changed{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [2]),
        ([3], [4]),
        ([5, 1, 1], [7, 2, 1]),
        ([1000, 3, 70], [600, 900, 71]),
        ([1] * 500, [1] * 300 + [2] * 200),
        ([10**6], [1_250_000]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    shingles = np.tile(np.arange(len(one), dtype=np.uint64), 2)
    bags = ShingleBags(
        np.array([0, len(one), 2 * len(one)]), shingles, np.array(one + other)
    )
    jaccard = sum(map(min, one, other)) / sum(map(max, one, other))
    estimates = np.array(
        [np.mean(np.equal(*compute_signatures(bags, 128, seed))) for seed in range(300)]
    )
    expected_std = math.sqrt(jaccard * (1 - jaccard) / 128)
    assert abs(estimates.mean() - jaccard) < 4 * expected_std / math.sqrt(
        len(estimates)
    )
    # LSH banding relies on independent signature components, which give exactly this standard deviation.
    assert 0.85 < estimates.std() / expected_std < 1.15


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    batch_signatures = compute_signatures(build_shingle_bags(texts, 5), 64)
    for row in range(len(texts)):
        assert (
            compute_signatures(build_shingle_bags(texts[row : row + 1], 5), 64)
            == batch_signatures[row]
        ).all()


def test_weighted_jaccard_counts_repeated_shingles():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(["a ", "A\n", "b  "], k=size)) for size in range(150)),
    ]
    actual = weighted_jaccard(
        *(build_shingle_bags(pa.array(side), 5) for side in (texts[:-1], texts[1:]))
    )
    assert actual.tolist() == [
        reference_similarity(*pair) for pair in pairwise(map(plain_bag, texts))
    ]


def test_clusters_match_all_pairs_reference_with_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    base_text = generate_text("base", 150)
    passage = generate_text("passage", 100)
    variants = [
        apply_random_edits(base_text, rng.randint(1, 8), rng) for _ in range(250)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, 25)}" for seed in range(150)
    ]
    near_duplicate_texts = [
        apply_random_edits(text, 1, rng)
        for text in variants[:20] + shared_prefix_texts[:20]
    ]
    edit_chain = [generate_text("chain", 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    words = generate_text("threshold", 104).split()
    borderline_texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "la " * 50,
        "la " * 150,
    ]
    texts = (
        variants
        + shared_prefix_texts
        + near_duplicate_texts
        + edit_chain
        + borderline_texts
        + [edit_chain[0].upper()] * 30
    )
    rng.shuffle(texts)

    candidate_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(
            find_duplicate_clusters(documents(spark, enumerate(texts)))
        ) == reference_connected_components(list(enumerate(texts)))
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 10 * len(texts)


def test_finds_similar_pairs_missed_by_pivot_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    originals = [generate_text(seed, 80) for seed in range(12)]
    records = list(
        enumerate(
            originals
            + [
                apply_random_edits(text, 1 + n % 3, rng)
                for n, text in enumerate(originals)
            ]
        )
    )
    monkeypatch.setattr(near_duplicates, "band_keys", lambda *_: F.lit([7]))
    assert rows(
        find_duplicate_clusters(documents(spark, records))
    ) == reference_connected_components(records)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    records = [
        *make_edge_case_documents(),
        (500, apply_random_edits(EDGE_CASE_TEXTS[-1], 100, random.Random(0))),
        (None, generate_text(2) + " more"),
    ]
    corpus_df = add_conflicting_columns(documents(spark, records))
    expected = reference_connected_components(records)
    assert rows(find_duplicate_clusters(corpus_df)) == expected

    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns and set(
        rows(deduplicated_df)
    ) <= set(rows(corpus_df))
    clusters_per_id = Counter()
    for _, cluster_id, size in expected:
        clusters_per_id[cluster_id] += 1 / size
    assert Counter(row[0] for row in rows(deduplicated_df)) == {
        key: round(count) for key, count in clusters_per_id.items()
    }


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert rows(find_duplicate_clusters(documents(spark, []))) == []
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
