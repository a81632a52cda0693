"""Subword lattices that sum over all segmentations of a word using the forward algorithm."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import offsets_to_row_indices, unpack_bytes


class PieceTrie:
    """A byte trie that finds all occurrences of vocabulary pieces. The vocabulary must include every single byte."""

    def __init__(self, pieces: Sequence[bytes]):
        # Transitions are keyed by ``256 * node + byte``, and transition n leads to node n + 1.
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, piece IDs) for each match length from 1 up. No match extends past ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(256 * nodes + data[starts + length]) + 1
            length += 1
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            yield starts[matched], starts[matched] + length, pieces[matched]
            active = np.flatnonzero((nodes > 0) & (starts + length < limits[starts]))
            starts, nodes = starts[active], nodes[active]


class Lattice:
    """A segmentation lattice for a batch of non-empty words, with a node per byte boundary and an edge per match.

    Every segmentation passes through any boundary that no piece spans, so the sum over segmentations factorizes there.
    The spans between these boundaries are vectorized together, so even long text without whitespace takes few steps.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        offsets, data = unpack_bytes(words)
        word_indices = offsets_to_row_indices(offsets)
        starts, ends, pieces = map(
            np.concatenate, zip(*trie.matches(data, offsets[1:][word_indices]))
        )

        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        boundaries = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        )
        span_indices = offsets_to_row_indices(boundaries)[starts]
        # Edges of equal depth and length depend only on earlier groups and never share a source or a target.
        lengths = ends - starts
        group_keys = (ends - boundaries[span_indices]) * (lengths.max() + 1) + lengths
        order = np.argsort(
            group_keys.astype(np.min_scalar_type(group_keys.max())), kind="stable"
        )
        group_offsets = np.flatnonzero(
            np.diff(group_keys[order], prepend=-1, append=-1)
        )
        self._groups = np.column_stack([group_offsets[:-1], group_offsets[1:]])

        # Offset node IDs by the span index (``_stretch``) so each span has its own start and end nodes.
        self._stretch = span_indices[order]
        self._pieces = pieces[order]
        self._sources, self._targets = (
            starts[order] + self._stretch,
            ends[order] + self._stretch,
        )
        self._firsts = boundaries[:-1] + np.arange(len(boundaries) - 1)
        self._lasts = boundaries[1:] + np.arange(len(boundaries) - 1)
        self._word_of_stretch = word_indices[boundaries[:-1]]
        self._first_stretches = np.searchsorted(boundaries, offsets[:-1])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, per column of ``log_probabilities``."""
        forward = self._sweep(
            log_probabilities, self._firsts, self._sources, self._targets, self._groups
        )
        return np.add.reduceat(forward[self._lasts], self._first_stretches)

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._sweep(
            log_probabilities, self._firsts, self._sources, self._targets, self._groups
        )
        backward = self._sweep(
            log_probabilities,
            self._lasts,
            self._targets,
            self._sources,
            self._groups[::-1],
        )
        edge_log_probs = (
            forward[self._sources]
            + log_probabilities[self._pieces]
            + backward[self._targets]
        )
        edge_posteriors = np.exp(edge_log_probs - forward[self._lasts][self._stretch])
        edge_counts = (
            edge_posteriors * word_counts[self._word_of_stretch][self._stretch]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _sweep(
        self,
        log_weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        groups: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from a start node to each node."""
        log_totals = np.full((self._lasts[-1] + 1, *log_weights.shape[1:]), -np.inf)
        log_totals[start_nodes] = 0
        for start, end in groups:
            incoming = log_totals.take(sources[start:end], axis=0) + log_weights.take(
                self._pieces[start:end], axis=0
            )
            log_totals[targets[start:end]] = np.logaddexp(
                log_totals.take(targets[start:end], axis=0), incoming
            )
        return log_totals
