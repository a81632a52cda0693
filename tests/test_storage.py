"""Tests for table storage, upserts and scratch space."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.storage.contents import SchemaMismatchError
from tallyhouse.storage.files import remove_if_owned
from tallyhouse.storage.scratch import (
    IterationCheckpointer,
    materialized,
    scratch_folder,
)
from tallyhouse.storage.table import ConcurrentWriteError, Partitioning, Table
from tallyhouse.storage.upsert import AmbiguousMatchError, upsert, upsert_unique
from tallyhouse.storage.warehouse import ORDER_LINES, Layout, Warehouse
from tests.comparing import read_catalog_table, rows

SCHEMA = pa.schema([("k", pa.int32()), ("s", pa.string()), ("v", pa.int32())])
PARTITION_BY_TENS = Partitioning("coalesce(v, 0) div 10", scattered=True)


def create_df(spark, *records):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in records], SCHEMA)
    )


def uri_to_path(uri):
    return Path(urlparse(uri).path)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(
        spark, str(tmp_path / "a {table}"), "testing.numbers", PARTITION_BY_TENS
    )


def test_writes_update_catalog_and_preserve_reader_snapshots(spark, open_table):
    open_table().append(create_df(spark, (1, "a", 1), (2, "b", 15)))
    snapshot_df = open_table().read()
    open_table().append(create_df(spark, (3, "c", 2)))
    assert rows(read_catalog_table(spark, "testing.numbers")) == [
        (1, "a", 1),
        (2, "b", 15),
        (3, "c", 2),
    ]
    assert rows(open_table().read(["0"])) == [(1, "a", 1), (3, "c", 2)]

    open_table().replace(create_df(spark))
    assert (
        rows(read_catalog_table(spark, "testing.numbers"))
        == rows(open_table().read())
        == []
    )
    assert read_catalog_table(spark, "testing.numbers").dtypes == snapshot_df.dtypes
    assert rows(snapshot_df) == [(1, "a", 1), (2, "b", 15)]


def test_only_affected_partitions_are_rewritten(spark, open_table):
    table = open_table()
    table.append(
        create_df(spark, (1, "a", 1), (2, "b", 15), (3, "c", 25), (4, "d", 35))
    )
    unaffected_files = table.read(["0"]).inputFiles()

    table.replace_parts(create_df(spark, (5, "e", 16)))
    upsert(table, create_df(spark, (3, "moved", 45)), ["k"])
    upsert_unique(table, create_df(spark, (4, "again", 35)), ["k", "v"])

    assert rows(table.read()) == [
        (1, "a", 1),
        (3, "moved", 45),
        (4, "again", 35),
        (5, "e", 16),
    ]
    assert table.read(["0"]).inputFiles() == unaffected_files
    # The last upsert retained none of its partition's existing rows, leaving a write directory with no data.
    (empty_write_dir,) = [
        write_dir.name
        for write_dir in uri_to_path(table.location).glob("data/*")
        if not any(write_dir.glob("table_part=*"))
    ]
    expected_unused = [
        *(f"table_part={partition}" for partition in (1, 2, 3)),
        empty_write_dir,
        *(f"{version:08d}.json" for version in (1, 2, 3)),
    ]
    assert [uri_to_path(path).name for path in table.unused_paths()] == expected_unused


def test_compaction_only_rewrites_partitions_over_folder_limit(spark, open_table):
    table = open_table()
    table.append(create_df(spark, (0, "a", 15)), {"step": 1})
    for i in range(3):
        table.append(create_df(spark, (i, "b", i)))
    rows_before = rows(table.read())
    unaffected_files = table.read(["1"]).inputFiles()
    table.compact(max_folders=2)
    assert open_table().contents.folder_counts() == {"0": 1, "1": 1}
    assert (rows(table.read()), table.read(["1"]).inputFiles(), table.marks) == (
        rows_before,
        unaffected_files,
        {"step": 1},
    )


def test_compaction_skips_large_folder(spark, open_table):
    table = open_table()
    table.append(create_df(spark, *((i, str(i), 1) for i in range(5000))))
    large_folder_files = set(table.read().inputFiles())
    for i in range(2):
        table.append(create_df(spark, (i, "b", 2)))
    table.compact(max_folders=2)
    assert table.contents.folder_counts() == {"0": 2} and large_folder_files < set(
        table.read().inputFiles()
    )


@pytest.mark.parametrize("merge", [upsert, upsert_unique])
def test_upsert_only_rewrites_folders_with_matching_keys(spark, open_table, merge):
    table = open_table()
    table.append(create_df(spark, (1, "a", 1), (2, "b", 2)))
    initial_files = set(table.read().inputFiles())
    merge(table, create_df(spark, (3, "new", 3)), ["v"])
    merge(table, create_df(spark, (3, "corrected", 3)), ["v"])
    assert initial_files < set(table.read().inputFiles())
    assert rows(table.read()) == [(1, "a", 1), (2, "b", 2), (3, "corrected", 3)]


def test_table_retains_original_partitioning(spark, tmp_path):
    Warehouse(spark, str(tmp_path), layout=Layout(line_ids=2)).table(
        ORDER_LINES
    ).replace(spark.range(6).toDF("row_id"))
    table = Warehouse(spark, str(tmp_path)).table(ORDER_LINES)
    upsert_unique(table, spark.range(5, 7).toDF("row_id"), ["row_id"])
    assert table.contents.parts == {"0", "1", "2", "3"} and table.read().count() == 7


def test_catalog_entries_are_external_tables_with_partition_pruning(
    spark, open_table, tmp_path
):
    open_table().replace(create_df(spark, (1, "a", 1), (2, "b", 15)))
    assert spark.catalog.getTable("testing.numbers").tableType == "EXTERNAL"
    assert rows(spark.sql("SELECT k FROM testing.numbers WHERE table_part = '1'")) == [
        (2,)
    ]
    unpartitioned_table = Table(
        spark, str(tmp_path / "it's [100%] {plain}"), "testing.plain"
    )
    for i in range(2):
        unpartitioned_table.append(create_df(spark, (i, "a", 1)))
        assert rows(spark.table("testing.plain")) == rows(unpartitioned_table.read())


def test_dry_run_does_not_modify_existing_catalog_entries(spark, warehouse):
    warehouse.table("gold.totals").replace(spark.range(7, 8))
    temp_table = Warehouse.temporary(spark).table("gold.totals")
    temp_table.replace(spark.range(1000, 1001))
    assert (rows(temp_table.read_registered()), rows(spark.table("gold.totals"))) == (
        [(1000,)],
        [(7,)],
    )


def test_name_collision_does_not_overwrite_unowned_table(spark, warehouse):
    spark.sql("CREATE DATABASE IF NOT EXISTS testing")
    spark.range(7, 8).write.saveAsTable("testing.foreign")
    table = warehouse.table("testing.foreign")
    table.replace(spark.range(1))
    assert (rows(table.read_registered()), rows(spark.table("testing.foreign"))) == (
        [(0,)],
        [(7,)],
    )


def test_only_folders_created_by_current_run_can_be_removed(spark, open_table):
    table = open_table()
    table.stage(create_df(spark, (1, "a", 1)))
    (uri_to_path(table.location) / "data" / "00000001-earlier").mkdir()
    assert sorted(remove_if_owned(spark, path) for path in table.unused_folders()) == [
        False,
        True,
    ]
    assert (
        not remove_if_owned(spark, table.location)
        and (uri_to_path(table.location) / "data" / "00000001-earlier").exists()
    )


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    checkpoint_file = uri_to_path(first_df.inputFiles()[0])
    assert (
        rows(checkpointer.store(first_df.filter("id > 1"))) == [(2,)]
        and not checkpoint_file.exists()
    )


def test_failed_write_leaves_table_unchanged(spark, open_table):
    open_table().replace(create_df(spark, (1, "a", 1)), {"step": 1})
    failing_df = (
        open_table().read().withColumn("s", F.raise_error("stopped").cast("string"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        open_table().replace(failing_df, {"step": 2})
    assert (rows(open_table().read()), open_table().marks) == (
        [(1, "a", 1)],
        {"step": 1},
    )


def test_write_from_stale_version_is_rejected(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(create_df(spark, (1, "a", 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(create_df(spark, (2, "b", 2)))
    assert rows(open_table().read()) == [(1, "a", 1)]


def test_append_rejects_schema_mismatch(spark, open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()
    open_table().append(create_df(spark, (1, "a", 1)))
    with pytest.raises(SchemaMismatchError):
        open_table().append(create_df(spark, (2, "b", 2)).drop("s"))


small_tables = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from(["a", "", None]),
        st.sampled_from([1, 12, 23, None]),
    ),
    max_size=8,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(small_tables, small_tables, st.sampled_from([1, 2]), st.booleans())
@example(
    [(1, "a", 10), (3, "c", 30), (None, "d", 4)],
    [(1, "a", None), (2, "b", 2), (2, "b", 3), (None, "d", 5)],
    1,
    False,
)
@example([(4, "e", 1), (4, "f", 12)], [(4, "g", 9)], 1, False)
@example([(5, "f", 1), (6, "f", 1)], [(5, "f", 2), (5, "f", 3), (6, "g", 1)], 1, False)
@example([(1, None, 1), (1, "", 2)], [(1, None, 3)], 2, True)
def test_upsert_matches_row_by_row_merge(
    spark, target_rows, source_rows, num_key_columns, null_safe
):
    def get_key(row):
        return (
            row[:num_key_columns]
            if null_safe or None not in row[:num_key_columns]
            else object()
        )

    source_key_counts = Counter(map(get_key, source_rows))
    target_keys = set(map(get_key, target_rows))
    updates = {
        get_key(row): row for row in source_rows if source_key_counts[get_key(row)] == 1
    }
    ambiguous_rows = [
        row
        for row in source_rows
        if get_key(row) in target_keys and source_key_counts[get_key(row)] > 1
    ]
    expected = [updates.get(get_key(row), row) for row in target_rows] + [
        row for row in source_rows if get_key(row) not in target_keys
    ]

    table = Table(spark, scratch_folder(spark).uri, None, PARTITION_BY_TENS)
    key_columns = SCHEMA.names[:num_key_columns]
    quarantined_rows = []
    upsert(table, create_df(spark, *target_rows), key_columns)
    if ambiguous_rows:
        with pytest.raises(AmbiguousMatchError):
            upsert(
                table, create_df(spark, *source_rows), key_columns, null_safe=null_safe
            )
        assert rows(table.read()) == rows(target_rows)
    upsert(
        table,
        create_df(spark, *source_rows),
        key_columns,
        null_safe=null_safe,
        set_aside=lambda df: quarantined_rows.extend(rows(df)),
    )
    assert (rows(table.read()), quarantined_rows) == (
        rows(expected),
        rows(ambiguous_rows),
    )


def test_materialized_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with materialized(spark.range(3)) as materialized_df:
        file = uri_to_path(materialized_df.inputFiles()[0])
        assert (
            file.is_relative_to(uri_to_path(checkpoint_dir))
            and materialized_df.count() == 3
        )
    assert not file.exists() and uri_to_path(checkpoint_dir).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session)
