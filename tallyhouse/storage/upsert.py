"""Upsert batches into stored tables, rewriting only the folders that contain a matched row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from tallyhouse.functions import quoted
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.upsert import (
    count_rows_per_key,
    overwrite_matches,
    get_unmatched_rows,
    with_merge_actions,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.contents import Snapshot
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.table import CommitMetadata, Table


class AmbiguousMatchError(ValueError):
    """Multiple batch rows match the same target row, so the update is ambiguous."""

    def __init__(self, table: Table, key: Row):
        super().__init__(
            f"several new rows match a stored row of {table.location}, for example on {key.asDict()}"
        )


@dataclass(frozen=True)
class UpsertResult:
    """The result of :func:`upsert_unique`.

    ``batch`` holds the upserted rows, ``met`` the previous contents of the folders with a match, and
    ``kept`` the existing rows that were retained.
    """

    keys: Sequence[str]
    batch: Snapshot
    met: Snapshot
    kept: Snapshot

    def actions(self) -> DataFrame:
        """Return the table's rows with the ``action`` taken on each: 'inserted', 'updated' or 'kept'."""
        return with_merge_actions(
            self.batch.read(), self.met.read(), self.kept.read(), self.keys
        )


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    set_aside: Callable[[DataFrame], None] | None = None,
    marks: CommitMetadata | None = None,
) -> None:
    """Upsert a batch that may contain duplicate keys, creating the table if it does not exist.

    Every target row whose key occurs once in the batch is overwritten with that row. All unmatched batch
    rows are inserted. If an existing key occurs several times in the batch, the upsert fails and the table
    is unchanged. If ``set_aside`` is given, those rows are passed to it instead and the rest are upserted.
    """
    if not table.exists:
        table.replace(rows, marks)
        return
    with materialized(rows) as batch, materialized(
        _with_match_counts(table, batch, keys, null_safe)
    ) as counted_df:
        ambiguous_key = counted_df.filter("new_rows > 1").select(*keys).first()
        if ambiguous_key and set_aside is None:
            raise AmbiguousMatchError(table, ambiguous_key)

        matched = _prune_folders_by_keys(
            table.contents, counted_df.filter("new_rows = 1").select(*keys), null_safe
        )
        target_df = matched.read().select(*map(quoted, batch.columns))
        updated_df = overwrite_matches(
            target_df, counted_df.filter("new_rows = 1"), keys, null_safe=null_safe
        )
        steps = [
            lambda: table.stage(
                updated_df.unionByName(
                    counted_df.filter("new_rows IS NULL").drop("new_rows")
                )
            )
        ]
        if ambiguous_key:
            steps.append(
                lambda: set_aside(counted_df.filter("new_rows > 1").drop("new_rows"))
            )
        staged, *_ = run_concurrently(table.spark, *steps)
    # The table adopts the batch's columns, so extra columns in the retained folders are no longer read.
    retained = replace(
        table.contents.without(matched.folders), columns=tuple(target_df.dtypes)
    )
    table.publish(retained + staged, marks)
    table.compact()


def upsert_unique(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    verify: bool = False,
    gathered: bool = False,
    removing: DataFrame | None = None,
    marks: CommitMetadata | None = None,
) -> UpsertResult:
    """Upsert a batch with unique keys into a table of the same shape, whose partitions derive from the keys.

    The batch is computed once and written directly to its final files. A scan of the existing keys in the
    same partitions finds the folders with a match, and only those are rewritten, excluding the batch's keys.
    Insert-only batches therefore rewrite nothing. Existing rows with a key in ``removing`` are deleted even
    if that key is not in the batch. Set ``verify`` unless the batch was grouped by its keys; the upsert then
    fails if multiple batch rows match one target row. See :meth:`Table.stage` for ``gathered``.
    """
    batch = table.stage(rows, gathered=gathered)
    existing = table.contents if table.exists else batch.within([])
    delete_keys_df = batch.read().select(*keys)
    partitions = batch.parts
    if removing is not None and existing.folders:
        delete_keys_df = delete_keys_df.union(removing.select(*keys))
        partitions = partitions.union(table.parts_of(removing))
    matched = existing.within(partitions)
    if matched.folders:
        delete_keys = KeySet(delete_keys_df, keys, null_safe=null_safe)
        matched = matched.holding(delete_keys.among)
    retained = existing.without(matched.folders)
    if matched.folders:
        target_df = matched.read()
        source_df = batch.read()
        steps = [
            lambda: table.restage(
                matched,
                get_unmatched_rows(target_df, delete_keys),
                in_place=delete_keys.in_place,
            )
        ]
        if verify:
            steps.append(
                lambda: _check_ambiguous_matches(
                    table, target_df, source_df, keys, null_safe
                )
            )
        retained += run_concurrently(table.spark, *steps)[0]
    table.publish(retained + batch, marks)
    table.compact()
    return UpsertResult(keys, batch, matched, retained)


def find_stored_matches(
    table: Table, rows: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the table rows whose key appears in ``rows``. The table's partitions must derive from the keys.

    ``rows`` should be materialized. The table is not shuffled as long as the keys in ``rows`` are few or
    fit in a :class:`KeySet`'s bitmaps.
    """
    candidates_df = table.read(table.parts_of(rows))
    return KeySet(rows.select(*keys).distinct(), keys, null_safe=null_safe).among(
        candidates_df
    )


def _prune_folders_by_keys(
    snapshot: Snapshot, keys: DataFrame, null_safe: bool
) -> Snapshot:
    return snapshot.holding(
        lambda rows: lookup(rows, keys, keys.columns, "left_semi", null_safe=null_safe)
    )


def _with_match_counts(
    table: Table, batch: DataFrame, keys: Sequence[str], null_safe: bool
) -> DataFrame:
    """Add ``new_rows``, the batch's row count per key, or null if the key is not in the table.

    Only the table keys that match the batch are grouped.
    """
    matched_df = lookup(
        table.read().select(*keys),
        count_rows_per_key(batch, keys),
        keys,
        "inner",
        null_safe=null_safe,
    )
    return lookup(batch, matched_df.distinct(), keys, null_safe=null_safe)


def _check_ambiguous_matches(
    table: Table,
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    null_safe: bool,
) -> None:
    # A valid batch has no duplicate keys, in which case the target rows need not be read at all.
    duplicates_df = count_rows_per_key(source_df, keys).filter("new_rows > 1")
    if duplicates_df.isEmpty():
        return
    if key := lookup(
        target_df.select(*keys), duplicates_df, keys, "left_semi", null_safe=null_safe
    ).first():
        raise AmbiguousMatchError(table, key)
