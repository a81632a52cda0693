"""Tests that sequence packing respects all limits and preserves every example."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.packing import (
    SequenceLimits,
    build_chat_examples,
    fill_bins,
    pack_examples,
)
from tallyhouse.llm.settings import TRAINING_TOKENIZER
from tests.comparing import rows, settings
from tests.llm.corpora import decoded, reference_token_ids

EXAMPLE_SCHEMA = pa.schema(
    {"id": pa.int64(), "tokens": pa.binary(), "mask": pa.binary(), "pool": pa.string()}
)
LIMITS = SequenceLimits(tokens=100, segments=4, loss_tokens=60)


def make_example(example_id, prompt_length: int, answer_length: int):
    ids = np.random.default_rng(example_id or 0).integers(
        1, 2**32, prompt_length + answer_length, "<u4"
    )
    return (
        example_id,
        ids.tobytes(),
        b"\0" * prompt_length + b"\1" * answer_length,
        "a clashing name",
    )


def collect_packed_sequences(spark, examples, partitions=3, **options):
    examples_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(EXAMPLE_SCHEMA.names, row)) for row in examples], EXAMPLE_SCHEMA
        )
    )
    sequences_df = pack_examples(
        examples_df.repartition(partitions),
        "id",
        "tokens",
        "mask",
        **{"limits": LIMITS, **options},
    )
    return sorted(
        sequences_df.toArrow().to_pylist(), key=lambda sequence: sequence["sequence_id"]
    )


def assert_valid_packing(sequences, examples):
    """Assert that every token is packed exactly once with its loss mask value and no sequence exceeds a limit."""
    actual = Counter()
    for sequence in sequences:
        ids, mask, offset = decoded(sequence["ids"]), sequence["loss_mask"], 0
        for segment in sequence["segments"]:
            assert segment["offset"] == offset and segment["length"] > 0
            for index in range(segment["length"]):
                actual[
                    segment["example_id"],
                    segment["example_tokens"],
                    segment["start"] + index,
                    ids[offset],
                    mask[offset],
                ] += 1
                offset += 1
        assert (
            offset == sequence["n_tokens"] <= LIMITS.tokens
            and len(sequence["segments"]) <= LIMITS.segments
        )
        assert sum(mask) == sequence["n_loss_tokens"] <= LIMITS.loss_tokens
        assert len(ids) == len(mask) == (
            offset if offset.bit_count() == 1 else LIMITS.tokens
        ) and not any(ids[offset:])
    expected = Counter()
    for example_id, tokens, mask, _ in examples:
        ids = decoded(tokens or b"")
        padded_mask = (mask or b"").ljust(len(ids), b"\1")
        expected.update(
            (example_id, len(ids), position, token, padded_mask[position])
            for position, token in enumerate(ids)
        )
    assert actual == expected
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)


def test_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    sizes = [(rng.randrange(1, 40), rng.randrange(1, 40)) for _ in range(900)]
    examples = [
        make_example(example_id, *size) for example_id, size in enumerate(sizes)
    ]
    sequences = collect_packed_sequences(spark, examples, pool_examples=300)
    assert_valid_packing(sequences, examples)
    assert sum(len(sequence["segments"]) for sequence in sequences) == len(examples)
    assert len(sequences) < 1.05 * sum(map(sum, sizes)) / LIMITS.tokens
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            collect_packed_sequences(
                spark, examples[::-1], partitions=5, pool_examples=300
            )
            == sequences
        )


def test_packs_edge_case_examples(spark):
    long_examples = [
        make_example(1, 30_000, 0),
        make_example(2, 0, 1000),
        make_example(3, 130, 70),
        make_example(4, 40, 60),
    ]
    null_or_empty_examples = [
        (5, None, None, None),
        (6, b"", b"", None),
        (None, *make_example(7, 3, 4)[1:]),
    ]
    mismatched_mask_examples = [
        (8, b"\7" * 36, None, None),
        (9, b"\7\0\0\0" * 3, b"\0", None),
        (10, b"\7\0\0\0", b"\0\1\1", None),
    ]
    examples = [
        *long_examples,
        *null_or_empty_examples,
        *mismatched_mask_examples,
        *[make_example(11, 1, 1)] * 50,
    ]
    assert_valid_packing(
        collect_packed_sequences(spark, examples, pool_examples=4), examples
    )
    assert collect_packed_sequences(spark, []) == []


def test_only_assistant_turns_contribute_to_loss(spark):
    # These turns are synthetic.
    turns = [
        (1, 1, "assistant", "Hi there"),
        (1, 0, "user", "Hello"),
        (1, 0, "user", "Hello"),
        (1, 2, None, None),
    ]
    turns_df = spark.createDataFrame(
        [*turns, (1, None, "user", "Lost")], ["conv_id", "turn", "role", "text"]
    )
    prompt_ids, answer_ids, null_turn_ids = (
        reference_token_ids(text, TRAINING_TOKENIZER)
        for text in ("Hello", "Hi there", "Lost")
    )
    examples = rows(
        build_chat_examples(turns_df, TRAINING_TOKENIZER, 9, turns_per_example=2)
    )
    assert [(decoded(ids), list(mask)) for _, ids, mask in examples] == [
        ([9, *null_turn_ids, 9], [0] * (len(null_turn_ids) + 2)),
        ([*prompt_ids, 9, *answer_ids, 9], [0, 0, 1, 1, 1]),
    ]


def test_chunks_all_messages_with_duplicate_or_null_turn_numbers(spark):
    # These turns are synthetic. Each chat is listed in its expected output order.
    answers = [(1, "assistant", f"Answer {number:02d}") for number in range(20)]
    chats = {
        1: [
            (0, "user", "Hello"),
            *answers,
            (1, "user", "Answer 00"),
            (900, "user", "Bye"),
            (None, "user", "More"),
        ],
        2: [(None, "assistant", "No"), (None, "assistant", "Yes")],
        None: [(-1, "user", "Hello"), (0, "user", "Hello")],
    }
    turns = [(conv_id, *turn) for conv_id, chat in chats.items() for turn in chat]
    expected = []
    for conv_id, chat in chats.items():
        encoded = [
            (
                [*reference_token_ids(text, TRAINING_TOKENIZER), 9],
                int(role == "assistant"),
            )
            for _, role, text in chat
        ]
        for start in range(0, len(chat), 3):
            ids, mask = zip(
                *(
                    (token, flag)
                    for tokens, flag in encoded[start : start + 3]
                    for token in tokens
                )
            )
            expected.append((conv_id, ids, mask))
    turns_df = spark.createDataFrame(
        turns[::-1] * 2, ["conv_id", "turn", "role", "text"]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        examples = build_chat_examples(
            turns_df, TRAINING_TOKENIZER, 9, turns_per_example=3
        ).collect()
    assert Counter(
        (conv_id, tuple(decoded(ids)), tuple(mask)) for conv_id, ids, mask in examples
    ) == Counter(expected)
    assert build_chat_examples(turns_df.limit(0), TRAINING_TOKENIZER, 9).isEmpty()


def test_dot_product_heuristic_pairs_complementary_demands():
    demands = np.array([[6, 1], [4, 1], [1, 6], [1, 4], [4, 8], [4, 0]])
    bins = list(fill_bins(demands, np.array([10, 10])))
    assert rows([tuple(demands[items].sum(axis=0).tolist()) for items in bins]) == [
        (1, 4),
        (9, 7),
        (10, 9),
    ]
    assert sorted(bins[0]) == [0, 4]


def test_rejects_invalid_limits_and_oversized_items():
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)
    with pytest.raises(ValueError):
        next(fill_bins(np.array([[11]]), np.array([10])))
