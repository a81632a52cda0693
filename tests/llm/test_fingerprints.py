"""Tests that fingerprint decoding (peeling) recovers the exact paragraph diff between two document versions."""

import random

import pyarrow as pa

from tallyhouse.llm.fingerprints import (
    compare_versions,
    compute_fingerprint,
    find_paragraphs_by_digest,
    subtract_fingerprints,
)
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns


def make_numbered_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def create_versions_df(spark, pairs):
    old_texts, new_texts = ([pair[side] for pair in pairs] for side in (0, 1))
    columns = {"number": pa.array(range(len(pairs)), pa.int64())}
    columns |= {
        "old": pa.array(old_texts, pa.string()),
        "new": pa.array(new_texts, pa.string()),
    }
    return add_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def plain_paragraphs(text):
    return list(
        dict.fromkeys(
            filter(
                None,
                (line.strip(" \t\n\x0b\x0c\r") for line in (text or "").split("\n")),
            )
        )
    )


def test_diff_matches_paragraph_set_difference(spark):
    rng = random.Random(0)
    pairs = [
        tuple(
            make_numbered_paragraphs(rng.choices(range(2 * size + 1), k=size))
            for _ in range(2)
        )
        for size in range(300)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        pairs[9],
    ]
    compared_df = create_versions_df(spark, pairs).withColumn(
        "change", compare_versions("old", "new")
    )
    actual_df = compared_df.select(
        "number",
        find_paragraphs_by_digest("old", "change.removed"),
        find_paragraphs_by_digest("new", "change.added"),
        "change.likeness",
    )
    expected = []
    for number, pair in enumerate(pairs):
        old, new = map(plain_paragraphs, pair)
        intersection, union = set(old) & set(new), {*old, *new}
        differences = (
            [paragraph for paragraph in version if paragraph not in intersection]
            for version in (old, new)
        )
        expected.append(
            (number, *differences, len(intersection) / len(union) if union else 1.0)
        )
    assert rows(actual_df) == expected


def test_width_scales_with_diff_size_not_document_length(spark):
    pairs = [
        (
            make_numbered_paragraphs(range(50_000)),
            make_numbered_paragraphs(range(1, 50_001)),
        ),
        (make_numbered_paragraphs(range(200)), ""),
    ]
    change = compare_versions("old", "new")
    (_, small_diff_width), (_, large_diff_width) = rows(
        create_versions_df(spark, pairs).select("number", change["width"])
    )
    assert small_diff_width == 8 and 200 / 3 < large_diff_width <= 256


def test_subtraction_recovers_diff_unless_width_is_too_small_or_mismatched(spark):
    pairs = [
        (make_numbered_paragraphs(range(900)), make_numbered_paragraphs(range(2, 901))),
        (make_numbered_paragraphs(range(60)), None),
        (None, ""),
    ]
    compared_df = create_versions_df(spark, pairs).withColumn(
        "change", compare_versions("old", "new")
    )
    expected = [
        row[1:]
        for row in rows(
            compared_df.select(
                "number", "change.removed", "change.added", "change.likeness"
            )
        )
    ]

    def collect_diffs(old, new):
        diff_df = compared_df.select(
            "number", subtract_fingerprints(old, new).alias("found")
        ).select("number", "found.*")
        return [row[1:] for row in rows(diff_df)]

    decode_failure = (None, None, None)
    assert collect_diffs("change.old_fingerprint", compute_fingerprint("new")) == [
        expected[0],
        decode_failure,
        expected[2],
    ]
    assert (
        collect_diffs(compute_fingerprint("old", 100), compute_fingerprint("new", 100))
        == expected
    )
    assert (
        collect_diffs(compute_fingerprint("old", 100), compute_fingerprint("new"))
        == [decode_failure] * 3
    )


def test_fingerprint_depends_only_on_paragraph_set(spark):
    pairs = [
        ("One\nTwo", " Two\r\n\nOne\nOne"),
        (None, " \n"),
        ("One\nTwo", "One Two"),
        ("One", "one"),
    ]
    fingerprints_match = compute_fingerprint("old") == compute_fingerprint("new")
    assert rows(
        create_versions_df(spark, pairs).select("number", fingerprints_match)
    ) == [(0, True), (1, True), (2, False), (3, False)]
    assert (
        rows(
            create_versions_df(spark, []).select(
                compare_versions("old", "new")["likeness"]
            )
        )
        == []
    )
