"""Pack examples into training sequences, subject to limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011): the open sequence always takes the segment whose demand vector best aligns with its remaining capacity.
A sequence with spare loss-token capacity therefore favors long responses, and one without favors long prompts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions import as_column
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, token_ids
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import with_global_rank

_MAX_TOKENS_IN_MEMORY = 2**24
_TOKENS_PER_BATCH = 2**20
_SEGMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("example_id", "example_tokens", "start", "length", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("sequence_id", "n_tokens", "n_loss_tokens")]
    + [
        ("ids", pa.binary()),
        ("loss_mask", pa.binary()),
        ("segments", pa.list_(_SEGMENT_TYPE)),
    ]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class _Segment(NamedTuple):
    example_id: int | None
    example_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray


def pack_examples(
    examples: DataFrame,
    example_id: Column | str,
    ids: Column | str,
    loss_mask: Column | str | None = None,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
    seed: int = 0,
    pool_examples: int = 2048,
) -> DataFrame:
    """Pack examples into sequences, assigning every token to exactly one sequence.

    ``ids`` is binary, as returned by :func:`tallyhouse.llm.tokens.token_ids`. ``loss_mask`` has one byte per token,
    where 0 excludes the token from the loss; a null or short mask is padded with ones. An example is split only if
    it exceeds a limit on its own, and then into the longest segments that fit. Returns one row per sequence:

    - ``sequence_id``: unique, but not consecutive.
    - ``n_tokens`` and ``n_loss_tokens``, excluding padding.
    - ``ids`` and ``loss_mask``, padded to ``limits.tokens`` unless ``n_tokens`` is a power of two.
    - ``segments``: each segment's ``example_id``, ``example_tokens``, ``start`` in the example, ``length``
      and ``offset`` in the sequence.

    Null or empty ids produce no segments. Rows with a null ``example_id`` are packed and keep the null, and duplicate
    rows are all packed. Ties between segments are broken by hash. Other columns are ignored, and empty input returns
    an empty DataFrame.

    A seeded hash partitions examples into pools of about ``pool_examples``, each packed independently. This
    bounds time and memory, mixes the sources, and makes the result independent of input partitioning and retries.
    """
    num_pools = max(-(-examples.count() // pool_examples), 1)
    df = examples.select(
        as_column(example_id).cast("long").alias("example_id"),
        as_column(ids).cast("binary").alias("ids"),
        (F.lit(None) if loss_mask is None else as_column(loss_mask))
        .cast("binary")
        .alias("loss_mask"),
    )
    df = df.withColumn("draw", F.xxhash64(F.lit(seed), *df.columns)).withColumn(
        "pool", F.pmod("draw", num_pools)
    )
    partitioned = (
        df.repartition("pool")
        .sortWithinPartitions("pool", "draw", "example_id")
        .drop("draw")
    )
    pack_partition = partial(
        _pack_pools, limits=limits, pad_id=pad_id, max_pieces=4 * pool_examples
    )
    return partitioned.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def build_chat_examples(
    turns: DataFrame,
    tokenizer_file: str,
    end_id: int,
    loss_role: str = "assistant",
    turns_per_example: int = 64,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into examples with ``ids`` and ``loss_mask``.

    Every turn ends with ``end_id`` and contributes to the loss if its role is ``loss_role``. Rows are deduplicated on
    all four columns. Each conversation is ordered by ``turn`` (nulls last), role and text, then split into examples
    of up to ``turns_per_example`` rows. This bounds example size even when many rows share a turn number, and avoids
    collecting a whole conversation in one task.
    """
    unique_turns = turns.select("conv_id", "turn", "role", "text").distinct()
    ranked_turns = with_global_rank(
        unique_turns,
        [F.col("conv_id"), F.asc_nulls_last("turn"), F.col("role"), F.col("text")],
    )
    first_ranks = ranked_turns.groupBy("conv_id").agg(
        F.min("place").alias("first_place")
    )
    with_first_rank = lookup(
        ranked_turns, first_ranks, "conv_id", "inner", null_safe=True
    )
    tokenized_turns = with_first_rank.withColumn(
        "ids", token_ids("text", tokenizer_file, end_id)
    )
    mask_byte = F.when(F.col("role") == loss_role, "\1").otherwise("\0")
    mask = (
        F.repeat(mask_byte, (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("int"))
        .cast("binary")
        .alias("loss_mask")
    )
    turns_by_example = tokenized_turns.groupBy(
        "conv_id", F.floor((F.col("place") - F.col("first_place")) / turns_per_example)
    )
    examples = turns_by_example.agg(
        F.sort_array(F.collect_list(F.struct("place", "ids", mask))).alias("turns")
    )

    def concat_turn_field(name: str) -> Column:
        return F.reduce(
            f"turns.{name}", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias(name)

    return examples.select(
        "conv_id", concat_turn_field("ids"), concat_turn_field("loss_mask")
    )


def fill_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the item indices assigned to each bin, given one row of ``demands`` per item.

    Each dimension is weighted by the number of bins it would need on its own, so the most constrained one dominates.
    Ties are broken by lowest index.
    """
    if (demands > capacity).any():
        raise ValueError("every item must fit an empty bin")
    weighted_demands = (
        demands * (demands.sum(axis=0) / capacity.astype(float) ** 3)
    ).T.copy()
    demands_by_dim = demands.T.copy()
    unassigned = np.ones(len(demands), bool)
    while unassigned.any():
        remaining_capacity, items = capacity.copy(), []
        while (
            fits := unassigned
            & (demands_by_dim <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            best = int(
                np.where(
                    fits,
                    (weighted_demands * remaining_capacity[:, None]).sum(axis=0),
                    -1,
                ).argmax()
            )
            items.append(best)
            unassigned[best] = False
            remaining_capacity -= demands[best]
        yield items


def _pack_pools(
    batches: Iterator[pa.RecordBatch],
    limits: SequenceLimits,
    pad_id: int,
    max_pieces: int,
) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for pool_id, examples in groupby(rows, itemgetter(-1)):
        segments = chain.from_iterable(
            _split_example(*example[:-1], limits) for example in examples
        )
        sequences = enumerate(
            _group_segments(segments, limits, max_pieces), pool_id << 32
        )
        while chunk := list(islice(sequences, _TOKENS_PER_BATCH // limits.tokens + 1)):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence(*sequence, limits, pad_id) for sequence in chunk],
                _SEQUENCE_SCHEMA,
            )


def _split_example(
    example_id: int | None,
    token_bytes: bytes | None,
    mask_bytes: bytes | None,
    limits: SequenceLimits,
) -> Iterator[_Segment]:
    ids = np.frombuffer(token_bytes or b"", TOKEN_ID_DTYPE)
    loss_mask = (
        np.frombuffer((mask_bytes or b"").ljust(len(ids), b"\1"), np.uint8)[: len(ids)]
        != 0
    )
    start = 0
    while start < len(ids):
        window_mask = loss_mask[start : start + limits.tokens]
        exceeds_loss_limit = np.count_nonzero(window_mask) > limits.loss_tokens
        end = start + (
            int(np.flatnonzero(window_mask)[limits.loss_tokens])
            if exceeds_loss_limit
            else len(window_mask)
        )
        yield _Segment(
            example_id,
            len(ids),
            start,
            ids[start:end].copy(),
            loss_mask[start:end].copy(),
        )
        start = end


def _group_segments(
    segments: Iterable[_Segment], limits: SequenceLimits, max_pieces: int
) -> Iterator[list[_Segment]]:
    """Yield the segments of each sequence. A pool that exceeds the memory limit is packed in multiple chunks."""

    def pack_buffer(buffer: list[_Segment]) -> Iterator[list[_Segment]]:
        demands = np.array(
            [
                (len(segment.ids), 1, np.count_nonzero(segment.bears_loss))
                for segment in buffer
            ],
            np.int32,
        )
        capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], np.int32
        )
        return (
            [buffer[index] for index in indices]
            for indices in fill_bins(demands.reshape(-1, 3), capacity)
        )

    buffer, buffered_tokens = [], 0
    for segment in segments:
        if len(segment.ids) == limits.tokens:
            yield [segment]
            continue
        buffer.append(segment)
        buffered_tokens += len(segment.ids)
        if buffered_tokens >= _MAX_TOKENS_IN_MEMORY or len(buffer) >= max_pieces:
            yield from pack_buffer(buffer)
            buffer, buffered_tokens = [], 0
    yield from pack_buffer(buffer)


def _build_sequence(
    sequence_id: int, segments: list[_Segment], limits: SequenceLimits, pad_id: int
) -> dict:
    n_tokens = sum(len(segment.ids) for segment in segments)
    padded_length = n_tokens if n_tokens.bit_count() == 1 else limits.tokens
    ids = np.full(padded_length, pad_id, TOKEN_ID_DTYPE)
    mask = np.zeros(padded_length, bool)
    segment_metadata = []
    offset = 0
    for segment in segments:
        end = offset + len(segment.ids)
        ids[offset:end], mask[offset:end] = segment.ids, segment.bears_loss
        segment_metadata.append(
            (
                segment.example_id,
                segment.example_tokens,
                segment.start,
                len(segment.ids),
                offset,
            )
        )
        offset = end
    values = (
        sequence_id,
        n_tokens,
        np.count_nonzero(mask),
        ids.tobytes(),
        mask.tobytes(),
        segment_metadata,
    )
    return dict(zip(_SEQUENCE_SCHEMA.names, values))
