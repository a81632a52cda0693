"""Registers stored tables in the Spark catalog as external Parquet tables, so SQL can query them by name.

A partitioned table gets one catalog partition per folder, so filters on ``table_part`` benefit from partition
pruning. The table comment records ownership. Dropping a registered table or partition does not delete any files.
"""

from __future__ import annotations

import logging
import zlib
from contextlib import AbstractContextManager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.contents import PART, Snapshot
from tallyhouse.storage.files import escape_glob

log = logging.getLogger(__name__)

WRITE_ID_COLUMN = "table_write"
SCRATCH_PREFIX = "scratch_"
_OURS = "Tallyhouse table"
_SCRATCH = "Tallyhouse table (scratch)"
_LOCKS: dict[str, AbstractContextManager] = {}


def is_foreign_table(spark: SparkSession, name: str) -> bool:
    """Return whether the catalog has a table or view with this name that this library did not register."""
    comment = _get_table_comment(spark, name)
    return comment is not None and not comment.startswith(_OURS)


def register(
    name: str, snapshot: Snapshot, *, partitioned: bool, scratch: bool
) -> str | None:
    """Create or update a catalog table that points to the snapshot, and return the registered name.

    A foreign table is never replaced; the snapshot stays unregistered and None is returned. A scratch table whose
    name conflicts with any non-scratch table is registered in a separate scratch database instead.
    """
    spark = snapshot.spark
    with _get_table_lock(name):
        comment = _get_table_comment(spark, name)
        if comment is not None and not comment.startswith(
            _SCRATCH if scratch else _OURS
        ):
            if scratch:
                return register(
                    SCRATCH_PREFIX + name,
                    snapshot,
                    partitioned=partitioned,
                    scratch=True,
                )
            log.warning(
                "%s belongs to somebody else, so %s is not registered",
                name,
                snapshot.root,
            )
            return None
        new_comment = f"{_SCRATCH if scratch else _OURS} {zlib.crc32(snapshot.ddl.encode()):08x} in {snapshot.root}"
        location = _sql_literal(
            snapshot.root if partitioned else _location_glob(snapshot)
        )
        if comment != new_comment:
            partition_clause = (
                f"PARTITIONED BY ({PART} string, {WRITE_ID_COLUMN} string)"
                if partitioned
                else ""
            )
            database = name.rpartition(".")[0] or spark.catalog.currentDatabase()
            spark.sql(
                f"DROP TABLE {name}"
                if comment
                else f"CREATE DATABASE IF NOT EXISTS {database}"
            )
            clauses = f"USING parquet {partition_clause} COMMENT {_sql_literal(new_comment)} LOCATION {location}"
            spark.sql(f"CREATE TABLE {name} ({snapshot.ddl}) {clauses}")
        elif not partitioned:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        if partitioned:
            _sync_partitions(
                name,
                snapshot,
                (
                    _get_registered_folders(spark, name)
                    if comment == new_comment
                    else set()
                ),
            )
        return name


def read_registered(
    name: str, snapshot: Snapshot, *, partitioned: bool, scratch: bool
) -> DataFrame:
    """Register and read a snapshot under the table lock, so no other thread can repoint the table in between."""
    with _get_table_lock(name):
        registered_name = register(
            name, snapshot, partitioned=partitioned, scratch=scratch
        )
        # Read partitioned tables directly: partitions resolve at query time, when the catalog may have a newer version.
        return (
            snapshot.spark.table(registered_name)
            if registered_name and not partitioned
            else snapshot.read()
        )


def rename_to_backup(spark: SparkSession, name: str) -> str:
    """Rename a foreign table or view to free its name, preserving its data, and return the backup name."""
    backup = backup_table_name(name)
    table_type = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    spark.sql(f"ALTER {table_type} {name} RENAME TO {backup}")
    return backup


def backup_table_name(name: str) -> str:
    return f"{name}_before_tallyhouse"


def _get_table_comment(spark: SparkSession, name: str) -> str | None:
    with _get_table_lock(name):
        return (
            spark.catalog.getTable(name).description or ""
            if spark.catalog.tableExists(name)
            else None
        )


def _location_glob(snapshot: Snapshot) -> str:
    """Return the location glob of an unpartitioned table, which may span several folders until it is compacted."""
    folders = snapshot.folders or ("none",)
    return f"{escape_glob(snapshot.root)}/" + (
        "{" + ",".join(folders) + "}" if len(folders) > 1 else folders[0]
    )


def _get_registered_folders(spark: SparkSession, name: str) -> set[str]:
    partitions = (
        spec.split(f"/{WRITE_ID_COLUMN}=")
        for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    )
    return {f"{write_id}/{partition_dir}" for partition_dir, write_id in partitions}


def _sync_partitions(
    name: str, snapshot: Snapshot, registered_folders: set[str]
) -> None:
    def partition_spec(folder: str) -> str:
        write_id, partition_value = folder.split(f"/{PART}=")
        return f"PARTITION ({PART} = '{partition_value}', {WRITE_ID_COLUMN} = '{write_id}')"

    if to_drop := registered_folders.difference(snapshot.folders):
        snapshot.spark.sql(
            f"ALTER TABLE {name} DROP " + ", ".join(map(partition_spec, to_drop))
        )
    if to_add := set(snapshot.folders) - registered_folders:
        specs = (
            f"{partition_spec(folder)} LOCATION {_sql_literal(f'{snapshot.root}/{folder}')}"
            for folder in to_add
        )
        snapshot.spark.sql(f"ALTER TABLE {name} ADD " + " ".join(specs))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_table_lock(name: str) -> AbstractContextManager:
    return _LOCKS.setdefault(name, RLock())
