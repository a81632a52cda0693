"""Parquet tables with atomic commits.

Spark cannot overwrite Parquet files that it is reading, and an interrupted write leaves partial output
behind. Rows are therefore staged in a new folder under ``data/`` and then committed by writing a small
manifest to ``versions/`` that lists the table's folders. Until the manifest exists, readers see the
previous snapshot. No file is ever overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import quoted
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage import catalog
from tallyhouse.storage.contents import PART, Snapshot
from tallyhouse.storage.files import Folder, UniqueFolder

BUCKET_COLUMN = "table_lane"
NUM_BUCKETS = 16
MAX_FOLDERS_PER_PARTITION = 32
MAX_FILES_PER_PARTITION = 2 * NUM_BUCKETS
# A row group is the smallest unit a task can read, and a writer buffers one in memory per open file.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}

CommitMetadata = Mapping[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Another run committed to the table after it was opened."""


@dataclass(frozen=True)
class Partitioning:
    """Defines how a large table is split into partitions that can be read and overwritten independently.

    ``expression`` is SQL that returns a row's partition value as a non-null date or integer. Set ``scattered``
    if each task may hold rows from many partitions, and would therefore write many small files.
    """

    expression: str
    scattered: bool = False

    def arrange(self, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Add the partition column and, if ``scattered``, rebalance rows into a few buckets per partition.

        Spark splits oversized buckets further. The shuffle is skipped if the rows are already clustered
        (``gathered``), or if the job has no more tasks than buckets and so cannot write more files than that.
        """
        df = df.withColumn(PART, F.expr(self.expression))
        if (
            gathered
            or not self.scattered
            or get_shuffle_partitions(df.sparkSession) <= NUM_BUCKETS
        ):
            return df
        bucket = F.pmod(F.hash(quoted(df.columns[0])), F.lit(NUM_BUCKETS))
        return (
            df.withColumn(BUCKET_COLUMN, bucket)
            .hint("rebalance", PART, BUCKET_COLUMN)
            .drop(BUCKET_COLUMN)
        )


class Table:
    """A versioned table, showing the snapshot it was opened at plus any commits made through this object.

    If a ``name`` such as 'silver.customers_master' is given, each commit is registered in the catalog. A
    commit can include ``marks``: small metadata values, such as the last batch applied, that are saved
    atomically with the rows. They let a restarted job determine exactly what it has already processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        partitioning: Partitioning | None = None,
        *,
        scratch: bool = False,
    ):
        self.spark = spark
        self.name = name
        self._scratch = scratch
        self._folder = Folder(spark, location)
        self.location = self._folder.uri

        latest_file = self._folder.last_name("versions/[0-9]*.json")
        manifest = (
            self._saved(int(latest_file.removesuffix(".json"))) if latest_file else {}
        )
        self._version: int = manifest.get("number", 0)
        self.marks: CommitMetadata = manifest.get("marks", {})
        self.contents = self._contents(
            manifest.get("types", {}).items(), manifest.get("folders", [])
        )
        # An existing table keeps its original partitioning, because row lookups depend on it.
        if "parts" in manifest:
            partitioning = manifest["parts"] and Partitioning(*manifest["parts"])
        self._partitioning = partitioning

    @property
    def exists(self) -> bool:
        return self._version > 0

    @property
    def is_partitioned(self) -> bool:
        return self._partitioning is not None

    @property
    def part(self) -> Column:
        """A row's partition value as a string. An unpartitioned table has the single partition ''."""
        return (
            F.expr(self._partitioning.expression).cast("string")
            if self._partitioning
            else F.lit("")
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``: calendar days, or a bounded number of id ranges."""
        return [partition for (partition,) in df.select(self.part).distinct().collect()]

    def gather(self, df: DataFrame) -> DataFrame:
        """Cluster the rows of each table partition into a few tasks."""
        return self._partitioning.arrange(df).drop(PART) if self._partitioning else df

    def companion(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Open an unregistered state table inside this table's folder, for the job that maintains it."""
        return Table(
            self.spark, f"{self.location}/state/{name}", partitioning=partitioning
        )

    def companions(self) -> list[Table]:
        return [self.companion(name) for name in self._folder.names("state/*")]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Later commits do not affect the DataFrame."""
        self._must_exist()
        return (
            self.contents if partitions is None else self.contents.within(partitions)
        ).read()

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> Snapshot:
        """Append rows, creating the table if needed, and return a snapshot of the appended rows."""
        return self._deliver(self.stage(df), (), marks)

    def replace(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        *,
        gathered: bool = False,
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self._deliver(self.stage(df, gathered=gathered), self.contents.parts, marks)

    def replace_parts(
        self, df: DataFrame, marks: CommitMetadata | None = None
    ) -> Snapshot:
        """Overwrite only the partitions present in ``df``; files in other partitions are not touched."""
        staged = self.stage(df)
        return self._deliver(staged, staged.parts, marks)

    def drop_parts(self, partitions: Collection[str]) -> None:
        if self.contents.parts.intersection(partitions):
            self._deliver(self.contents.within([]), partitions, None)

    def rewrite(
        self, source: Snapshot, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the folders in ``source`` with ``transform`` applied. Streams do not see the result as new rows."""
        if source.folders:
            self.publish(
                self.contents.without(source.folders)
                + self.stage(transform(source.read()))
            )

    def compact(
        self,
        max_folders: int = MAX_FOLDERS_PER_PARTITION,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact partitions that small commits have fragmented into more than ``max_folders`` folders.

        A folder larger than all smaller ones combined is skipped, which limits write amplification.
        """
        folders_to_merge = []
        for partition in (
            partition
            for partition, count in self.contents.folder_counts().items()
            if count > max_folders
        ):
            sizes = {
                name: self._folder.bytes_in(f"data/{name}")
                for name in self.contents.within([partition]).folders
            }
            while len(sizes) > 2 and 2 * max(sizes.values()) > sum(sizes.values()):
                del sizes[max(sizes, key=sizes.get)]
            folders_to_merge += sizes
        self.rewrite(replace(self.contents, folders=tuple(folders_to_merge)), reduce)

    def restage(self, source: Snapshot, df: DataFrame, *, in_place: bool) -> Snapshot:
        """Stage rows read from ``source``. Unshuffled (``in_place``) rows are rebalanced only to merge small files."""
        has_few_files = len(
            source.read().inputFiles()
        ) <= MAX_FILES_PER_PARTITION * len(source.parts)
        return self.stage(df, gathered=in_place and has_few_files)

    def stage(self, df: DataFrame, *, gathered: bool = False) -> Snapshot:
        """Write rows to a new data folder, which is invisible to readers until committed.

        Set ``gathered`` to skip the shuffle when each task already holds rows from only a few partitions.
        """
        target = UniqueFolder(
            self.spark, f"{self.location}/data", f"{self._version + 1:08d}"
        )
        partitioning = self._partitioning
        writer = (
            partitioning.arrange(df, gathered).write.partitionBy(PART)
            if partitioning
            else df.write
        )
        writer.options(**PARQUET_WRITE_OPTIONS).parquet(target.uri)
        return self._contents(
            df.dtypes,
            self._part_folders(target.name) if self._partitioning else [target.name],
        )

    def publish(
        self,
        snapshot: Snapshot,
        marks: CommitMetadata | None = None,
        **changes: list[str],
    ) -> None:
        """Atomically commit ``snapshot`` as the table's next version."""
        version = self._version + 1
        marks = {**self.marks, **(marks or {})}
        partition_spec = self._partitioning and (
            self._partitioning.expression,
            self._partitioning.scattered,
        )
        manifest = {
            "number": version,
            "types": dict(snapshot.columns),
            "parts": partition_spec,
            "folders": snapshot.folders,
        }
        try:
            self._folder.publish_text(
                f"versions/{version:08d}.json",
                json.dumps({**manifest, **changes, "marks": marks}),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} was changed by another run; run this one again"
            ) from error
        self._version, self.marks, self.contents = version, marks, snapshot
        if self.name:
            self.register()

    def delivered(self, after_version: int, end_version: int) -> Snapshot:
        """Return the rows added in versions ``(after_version, end_version]`` and not overwritten in that range.

        If ``after_version`` is 0, this is the full snapshot at ``end_version``.
        """
        end_manifest = self._saved(end_version)
        snapshot = self._contents(
            end_manifest["types"].items(),
            () if after_version else end_manifest["folders"],
        )
        for manifest in map(
            self._saved,
            range(after_version + 1, end_version + 1) if after_version else (),
        ):
            retained = snapshot.outside(manifest.get("cleared", ()))
            snapshot = replace(
                retained, folders=(*retained.folders, *manifest.get("added", ()))
            )
        return snapshot

    def register(self) -> None:
        """Register the table in the catalog under its name, creating the database if it is missing."""
        self._must_exist()
        catalog.register(
            self.name,
            self.contents,
            partitioned=self.is_partitioned,
            scratch=self._scratch,
        )

    def read_registered(self) -> DataFrame:
        """Refresh the table's catalog entry and read the table through the catalog."""
        self._must_exist()
        return catalog.read_registered(
            self.name,
            self.contents,
            partitioned=self.is_partitioned,
            scratch=self._scratch,
        )

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by superseded or interrupted writes."""
        written = {
            folder
            for name in self._folder.names("data/*")
            for folder in self._part_folders(name) or [name]
        }
        return [
            f"{self.location}/data/{folder}"
            for folder in sorted(written.difference(self.contents.folders))
        ]

    def unused_paths(self) -> list[str]:
        """List unreferenced folders and old manifests, including those of state tables.

        They can be deleted once no job or stream needs them.
        """
        current = f"{self._version:08d}.json"
        old_manifests = [
            f"{self.location}/versions/{name}"
            for name in self._folder.names("versions/*.json")
            if name < current
        ]
        state_paths = [
            path
            for state_table in self.companions()
            for path in state_table.unused_paths()
        ]
        return self.unused_folders() + old_manifests + state_paths

    def _deliver(
        self,
        staged: Snapshot,
        cleared_partitions: Collection[str],
        marks: CommitMetadata | None,
    ) -> Snapshot:
        self.publish(
            self.contents.outside(cleared_partitions) + staged,
            marks,
            added=list(staged.folders),
            cleared=sorted(cleared_partitions),
        )
        return staged

    def _saved(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(f"versions/{version:08d}.json"))

    def _contents(
        self, columns: Collection[tuple[str, str]], folders: Collection[str]
    ) -> Snapshot:
        return Snapshot(
            self.spark, f"{self.location}/data", tuple(columns), tuple(folders)
        )

    def _part_folders(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{partition}"
            for partition in self._folder.names(f"data/{write_folder}/{PART}=*")
        ]

    def _must_exist(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.location}")
