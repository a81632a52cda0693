"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table, or IBLT (Eppstein et al., "What's the Difference?", 2011). The digest
of each distinct paragraph is added to one cell in each of three rows. Subtracting two tables cancels all shared
paragraphs. A digest can be recovered from a pure cell (one that holds a single digest), and removing it from its other
cells exposes more pure cells ("peeling"). The required table size thus depends on the diff, not on the document size.

Spark hashes the paragraphs, and table construction and peeling are vectorized over each batch. All public functions
return column expressions: they need no shuffle, leave other columns unchanged, and process each row independently,
including duplicates. Empty input produces empty output.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import as_column, evaluate_once
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_lists,
    iter_chunk_slices,
    splitmix64,
    unpack_lists,
)
from tallyhouse.llm.columns import null_to_empty, stripped

IBLT_ROWS = 3
DEFAULT_WIDTH = 8
LINE_BREAK = "\n"
# Each cell holds two sums modulo 2**64: the digest sum, and a packed checksum (high 32 bits) and count (low 32 bits).
_SUM_DTYPE = np.dtype("<u8")
_COUNT_MASK = np.uint64(2**32 - 1)
_CELLS_PER_CHUNK = 2**16
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double"


class _PeelResult(NamedTuple):
    """A mask of fully decoded tables and the digests recovered from them. Signs are +1 for removed, -1 for added."""

    complete: np.ndarray
    tables: np.ndarray
    digests: np.ndarray
    signs: np.ndarray


def split_paragraphs(text: Column | str, separator: str = LINE_BREAK) -> Column:
    """Split a text into distinct, trimmed, non-blank paragraphs. ``separator`` is a regular expression."""
    parts = F.transform(F.split(null_to_empty(text), separator), stripped)
    return F.array_distinct(F.array_remove(parts, ""))


def compute_fingerprint(
    text: Column | str, width: int = DEFAULT_WIDTH, separator: str = LINE_BREAK
) -> Column:
    """Compute a base64-encoded IBLT of ``3 * width`` cells, usually enough to decode ``1.5 * width`` differences.

    The fingerprint covers every paragraph and depends only on the set of paragraphs. Null text is treated as empty.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _serialize(_build_tables(batch[chunk], width))
                for chunk in _iter_table_chunks(len(batch), width)
            )

    return F.arrow_udf(fingerprint_batches, "string")(_hash_paragraphs(text, separator))


def subtract_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints, returning a struct of ``removed`` and ``added`` digests and ``likeness``.

    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty. The result is null if either
    fingerprint is null, their widths differ, or they are too small to decode the diff (use a larger width in that case).
    """

    def subtract_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        pairs = [
            [b64decode(encoded or "") for encoded in pair]
            for pair in zip(old_batch.to_pylist(), new_batch.to_pylist())
        ]
        sizes = np.array(
            [
                len(old_bytes) * (len(old_bytes) == len(new_bytes))
                for old_bytes, new_bytes in pairs
            ]
        )
        complete = np.zeros(len(pairs), bool)
        old_counts = np.zeros(len(pairs), np.int64)
        peel_results = []
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            table_pairs = np.frombuffer(
                b"".join(b"".join(pairs[row]) for row in rows), _SUM_DTYPE
            )
            table_pairs = table_pairs.reshape(len(rows), 2, IBLT_ROWS, -1, 2)
            peeled = _peel(table_pairs[:, 0] - table_pairs[:, 1])
            complete[rows], old_counts[rows] = peeled.complete, (
                table_pairs[:, 0, 0, :, 1] & _COUNT_MASK
            ).sum(axis=1)
            peel_results.append(peeled._replace(tables=rows[peeled.tables]))
        columns = _describe(peel_results, old_counts)
        return pa.StructArray.from_arrays(
            list(columns.values()), list(columns), mask=pa.array(~complete)
        )

    return F.arrow_udf(subtract_batch, _DIFF_SCHEMA)(as_column(old), as_column(new))


def compare_versions(
    old: Column | str,
    new: Column | str,
    width: int = DEFAULT_WIDTH,
    separator: str = LINE_BREAK,
) -> Column:
    """Diff two texts by subtracting their fingerprints, doubling the width until the diff is fully decoded.

    Returns a struct with the fields of :func:`subtract_fingerprints`, the final ``width``, and ``old_fingerprint``
    and ``new_fingerprint`` at the initial width. The result is never null, because null text is treated as empty.
    """

    def compare_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _diff_digest_lists(old_batch[chunk], new_batch[chunk], width)
                for chunk in _iter_table_chunks(len(old_batch), width)
            ]
        )

    result_schema = (
        f"{_DIFF_SCHEMA}, width long, old_fingerprint string, new_fingerprint string"
    )
    return F.arrow_udf(compare_batch, result_schema)(
        _hash_paragraphs(old, separator), _hash_paragraphs(new, separator)
    )


def find_paragraphs_by_digest(
    text: Column | str, digests: Column | str, separator: str = LINE_BREAK
) -> Column:
    """Return the paragraphs of a text that match the given digests, in document order."""

    def select_matches(all_paragraphs: Column) -> Column:
        def make_entry(digest: Column, position: Column) -> Column:
            return F.struct(digest.alias("digest"), position.alias("place"))

        # Sorting puts each requested digest directly before its paragraph, which avoids an all-pairs comparison.
        requested_entries = F.transform(
            as_column(digests), lambda digest: make_entry(digest, F.lit(-1))
        )
        paragraph_entries = F.transform(
            all_paragraphs,
            lambda paragraph, position: make_entry(F.xxhash64(paragraph), position),
        )
        matches = evaluate_once(
            F.sort_array(F.concat(requested_entries, paragraph_entries)),
            lambda merged: F.filter(
                merged,
                lambda entry, i: (entry["place"] >= 0)
                & (entry["digest"] == F.get(merged, i - 1)["digest"]),
            ),
        )
        return F.transform(
            F.sort_array(matches["place"]), lambda position: all_paragraphs[position]
        )

    return evaluate_once(split_paragraphs(text, separator), select_matches)


def _hash_paragraphs(text: Column | str, separator: str) -> Column:
    return F.array_distinct(
        F.transform(
            split_paragraphs(text, separator), lambda paragraph: F.xxhash64(paragraph)
        )
    )


def _iter_table_chunks(num_tables: int, width: int) -> Iterator[slice]:
    return iter_chunk_slices(np.full(num_tables, IBLT_ROWS * width), _CELLS_PER_CHUNK)


def _build_entries(digests: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [digests, (splitmix64(digests) & ~_COUNT_MASK) + np.uint64(1)]
    )


def _add_entries(
    tables: np.ndarray,
    table_indices: np.ndarray,
    digests: np.ndarray,
    entries: np.ndarray,
) -> None:
    """Add each entry to the cells its digest hashes to. The hash is salted with the width, so each retry rehashes."""
    width, sums = tables.shape[2], tables.reshape(-1)
    for row in range(IBLT_ROWS):
        column = (
            splitmix64(digests + np.uint64(IBLT_ROWS * width + row)) % np.uint64(width)
        ).astype(np.int64)
        cell_indices = (table_indices * IBLT_ROWS + row) * width + column
        for sum_index in range(2):
            np.add.at(sums, 2 * cell_indices + sum_index, entries[:, sum_index])


def _build_tables(digest_lists: pa.Array, width: int) -> np.ndarray:
    offsets, digests = unpack_lists(digest_lists)
    tables = np.zeros((len(digest_lists), IBLT_ROWS, width, 2), _SUM_DTYPE)
    digests = digests.view(np.uint64)
    _add_entries(
        tables, offsets_to_row_indices(offsets), digests, _build_entries(digests)
    )
    return tables


def _serialize(tables: np.ndarray) -> pa.Array:
    return pa.array([b64encode(table.tobytes()) for table in tables], pa.string())


def _peel(tables: np.ndarray) -> _PeelResult:
    """Peel diff tables in place until no pure cells remain. Peeling one row per step avoids duplicate digests."""
    recovered, stalled_steps, row = [], 0, 0
    while stalled_steps < IBLT_ROWS:
        counts = tables[:, row, :, 1].astype(np.uint32).view(np.int32)
        table_indices, column = np.nonzero(np.abs(counts) == 1)
        signs, cells = (
            counts[table_indices, column].astype(np.int64),
            tables[table_indices, row, column],
        )
        candidates = cells * signs.view(np.uint64)[:, None]
        pure = np.flatnonzero(
            candidates[:, 1] == _build_entries(candidates[:, 0])[:, 1]
        )
        _add_entries(tables, table_indices[pure], candidates[pure, 0], -cells[pure])
        recovered.append(
            (table_indices[pure], candidates[pure, 0].view(np.int64), signs[pure])
        )
        stalled_steps = 0 if len(pure) else stalled_steps + 1
        row = (row + 1) % IBLT_ROWS
    complete = ~tables.any(axis=(1, 2, 3))
    table_indices, digests, signs = map(np.concatenate, zip(*recovered))
    return _PeelResult(
        complete,
        *(
            values[complete[table_indices]]
            for values in (table_indices, digests, signs)
        ),
    )


def _diff_digest_lists(
    old_digests: pa.Array, new_digests: pa.Array, width: int
) -> pa.Array:
    old_tables = _build_tables(old_digests, width)
    new_tables = _build_tables(new_digests, width)
    fingerprints = {
        "old_fingerprint": _serialize(old_tables),
        "new_fingerprint": _serialize(new_tables),
    }
    pending_rows = np.arange(len(old_digests))
    widths = np.zeros(len(old_digests), np.int64)
    peel_results = []
    while len(pending_rows):
        peeled = _peel(old_tables - new_tables)
        peel_results.append(peeled._replace(tables=pending_rows[peeled.tables]))
        widths[pending_rows] = width
        pending_rows = pending_rows[~peeled.complete]
        width = 2 * width
        old_tables = _build_tables(old_digests.take(pending_rows), width)
        new_tables = _build_tables(new_digests.take(pending_rows), width)
    columns = (
        _describe(peel_results, np.diff(unpack_lists(old_digests)[0]))
        | {"width": pa.array(widths)}
        | fingerprints
    )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _describe(
    peel_results: list[_PeelResult], old_counts: np.ndarray
) -> dict[str, pa.Array]:
    empty_arrays = (np.zeros(0, np.int64),) * 3
    rows, digests, signs = map(
        np.concatenate, zip(empty_arrays, *(peeled[1:] for peeled in peel_results))
    )
    order = np.lexsort((digests, rows))
    digest_lists = {}
    counts = {}
    for name, sign in (("removed", 1), ("added", -1)):
        indices = order[signs[order] == sign]
        counts[name] = np.bincount(rows[indices], minlength=len(old_counts))
        digest_lists[name] = pack_lists(
            lengths_to_offsets(counts[name]), digests[indices]
        )
    intersection = old_counts - counts["removed"]
    union = old_counts + counts["added"]
    return digest_lists | {
        "likeness": pa.array(
            np.divide(intersection, union, out=np.ones(len(union)), where=union > 0)
        )
    }
