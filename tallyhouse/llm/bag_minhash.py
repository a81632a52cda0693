"""Bags of word shingles and their BagMinHash signatures (Ertl, "BagMinHash", 2018).

Weights are discrete: a shingle that occurs w times covers levels 1 to w. Each level of each shingle has a rate-1
Poisson process whose points are assigned to random signature components, and each component keeps its earliest
point. Two bags agree on a component exactly when that point comes from a level both cover. The probability of this
is their weighted Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights.

The processes are hierarchical to avoid simulating each level separately. The level ranges 1, 2, 3-4, 5-8 and so on
each run as one process with the combined rate, and each point is assigned to a level by one random bit per halving.
The cost per shingle is thus logarithmic in its weight, and a process stops once it can no longer affect the signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    MAX_CHUNK_ROWS,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
)

# Shingles are hashed to 48 bits, leaving room for the text's row index in the same sort key.
_HASH_BITS = np.uint64(48)
_HASH_MASK = np.uint64(2**48 - 1)
# Chosen so that about 85% of signatures are complete by the initial deadline.
_DEADLINE_SLACK = 1.8


class ShingleBags(NamedTuple):
    """The distinct shingle hashes of each text and their counts, as a ragged array in ascending hash order."""

    offsets: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.weights)[self.offsets])

    def sort_keys(self) -> np.ndarray:
        """Return an ascending composite key for each (text, shingle) pair."""
        return (
            offsets_to_row_indices(self.offsets).view(np.uint64) << _HASH_BITS
        ) | self.shingles

    def occurrences(self) -> np.ndarray:
        """Return a hash for each level of each shingle. The resulting sets have the same overlap as the bags."""
        levels = concat_ranges(
            np.zeros(len(self.weights), np.int64), self.weights
        ).view(np.uint64)
        return splitmix64(splitmix64(np.repeat(self.shingles, self.weights)) + levels)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Count the shingles of ``shingle_size`` words in each non-null text, normalizing case and whitespace.

    A shorter or empty text produces a single shingle.
    """
    if len(texts) > MAX_CHUNK_ROWS:
        raise ValueError(f"at most {MAX_CHUNK_ROWS} texts can be shingled at once")
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.utf8_lower(texts))
    )
    word_counts = pc.list_value_length(word_lists).to_numpy()
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that short texts still fill one shingle.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(shingle_size, dtype=np.uint64)) | np.uint64(1)
    ):
        rolling_hashes += (
            padded_hashes[position : position + len(rolling_hashes)] * multiplier
        )

    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    keys = (
        splitmix64(rolling_hashes[concat_ranges(starts[:-1], shingle_counts)])
        & _HASH_MASK
    )
    keys |= np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _HASH_BITS, shingle_counts
    )
    keys, weights = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint64) << _HASH_BITS
    )
    return ShingleBags(offsets, keys & _HASH_MASK, weights)


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Return the exact row-wise weighted Jaccard similarity of ``left`` and ``right``."""
    left_keys = left.sort_keys()
    right_keys = right.sort_keys()
    match_idx = np.minimum(np.searchsorted(right_keys, left_keys), len(right_keys) - 1)
    min_weights = np.where(
        right_keys[match_idx] == left_keys,
        np.minimum(left.weights, right.weights[match_idx]),
        0,
    )
    intersection = np.diff(lengths_to_offsets(min_weights)[left.offsets])
    return intersection / (left.sizes() + right.sizes() - intersection)


def compute_signatures(
    bags: ShingleBags, n_components: int, seed: int = 0
) -> np.ndarray:
    """Return a signature of ``n_components`` uint64 values for each non-empty bag, independent of the other bags."""
    processes = _start_processes(bags, seed)
    min_times = np.full((len(bags.offsets) - 1, n_components), np.inf)
    deadlines = n_components * (np.log(n_components) + _DEADLINE_SLACK) / bags.sizes()
    while len(processes.bag):
        _draw_points(processes, deadlines, min_times)
        # All points up to the deadline have been drawn, so any component that is already set is final.
        is_incomplete = np.isinf(min_times).any(axis=1)
        processes = processes.only(np.flatnonzero(is_incomplete[processes.bag]))
        deadlines = 1.5 * deadlines
    return min_times.view(np.uint64)


class _PoissonProcesses(NamedTuple):
    """Each process has ``span`` levels (a power of two), of which the first ``owned`` are within the shingle's weight."""

    bag: np.ndarray
    seed: np.ndarray
    span: np.ndarray
    owned: np.ndarray

    def only(self, indices: np.ndarray) -> _PoissonProcesses:
        return _PoissonProcesses(*(values[indices] for values in self))


def _start_processes(bags: ShingleBags, seed: int) -> _PoissonProcesses:
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(n_ranges)), n_ranges)
    range_idx = concat_ranges(np.zeros(len(n_ranges), np.int64), n_ranges)
    range_start = (1 << range_idx) >> 1
    span = np.maximum(range_start, 1)
    salt = splitmix64(np.array([seed], np.int64).view(np.uint64))
    seeds = splitmix64(
        (bags.shingles[shingle_idx] | range_idx.view(np.uint64) << _HASH_BITS) ^ salt
    )
    covered_levels = np.minimum(bags.weights[shingle_idx] - range_start, span)
    return _PoissonProcesses(
        offsets_to_row_indices(bags.offsets)[shingle_idx],
        seeds,
        span.view(np.uint64),
        covered_levels.view(np.uint64),
    )


def _draw_points(
    processes: _PoissonProcesses, deadlines: np.ndarray, min_times: np.ndarray
) -> None:
    """Update ``min_times`` with all points up to each bag's deadline. Point n depends only on the process seed and n."""
    n_components = min_times.shape[1]
    current_times = np.zeros(len(processes.bag))
    n_drawn = 0
    while len(current_times):
        counters = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)
        random_bits = splitmix64(processes.seed + splitmix64(counters)[:, None])
        uniform = ((random_bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        arrival_times = (
            current_times - np.cumsum(np.log(uniform), axis=0) / processes.span
        )
        within_deadline = arrival_times <= deadlines[processes.bag]

        point_idx = np.flatnonzero(within_deadline)
        process_idx = point_idx % len(current_times)
        point_bits = splitmix64(random_bits.ravel()[point_idx])
        level = point_bits & (processes.span[process_idx] - np.uint64(1))
        component_idx = (
            ((point_bits >> np.uint64(32)) * np.uint64(n_components)) >> np.uint64(32)
        ).view(np.int64)
        accepted_times = np.where(
            level < processes.owned[process_idx],
            arrival_times.ravel()[point_idx],
            np.inf,
        )
        np.minimum.at(
            min_times.reshape(-1),
            processes.bag[process_idx] * n_components + component_idx,
            accepted_times,
        )

        active_idx = np.flatnonzero(within_deadline[-1])
        processes = processes.only(active_idx)
        current_times = arrival_times[-1, active_idx]
        n_drawn = n_drawn + len(counters)
