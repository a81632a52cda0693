"""Snapshots that represent all or part of a stored table as a list of Parquet folders."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import quoted
from tallyhouse.storage.files import escape_glob

PART, FOLDER = "table_part", "table_folder"


class SchemaMismatchError(ValueError):
    """Raised when the schema of appended rows does not match the schema of the stored rows."""


@dataclass(frozen=True)
class Snapshot:
    """Parquet folders under ``root`` that share the schema in ``columns``, given as (name, type) pairs.

    Folders are immutable once written, so a snapshot stays readable regardless of later changes to its
    table. Snapshots can be filtered by partition and concatenated without reading any data.
    """

    spark: SparkSession
    root: str
    columns: tuple[tuple[str, str], ...] = ()
    folders: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns
        )

    @property
    def parts(self) -> set[str]:
        return set(self.folder_counts())

    def folder_counts(self) -> Counter[str]:
        """Return the number of folders in each partition."""
        return Counter(map(_partition_value, self.folders))

    def within(self, partitions: Collection[str]) -> Snapshot:
        included = set(partitions)
        return replace(
            self,
            folders=tuple(
                folder
                for folder in self.folders
                if _partition_value(folder) in included
            ),
        )

    def outside(self, partitions: Collection[str]) -> Snapshot:
        return self.within(self.parts.difference(partitions))

    def without(self, folders: Collection[str]) -> Snapshot:
        excluded = set(folders)
        return replace(
            self,
            folders=tuple(folder for folder in self.folders if folder not in excluded),
        )

    def holding(self, row_filter: Callable[[DataFrame], DataFrame]) -> Snapshot:
        """Prune to the folders with a row that passes ``row_filter``. Only the columns the filter uses are read."""
        if not self.folders:
            return self
        depth = self.folders[0].count("/") + 1
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        matched_df = (
            row_filter(self.read().withColumn(FOLDER, folder)).select(FOLDER).distinct()
        )
        return replace(
            self, folders=tuple(sorted(name for (name,) in matched_df.collect()))
        )

    def __add__(self, other: Snapshot) -> Snapshot:
        if self.folders and self.columns != other.columns:
            raise SchemaMismatchError(
                f"{self.root} holds {self.columns}, but the new rows are {other.columns}"
            )
        return replace(other, folders=self.folders + other.folders)

    def read(self) -> DataFrame:
        if not self.folders:
            null_cols = ", ".join(
                f"CAST(NULL AS {data_type}) AS {quoted(name)}"
                for name, data_type in self.columns
            )
            return self.spark.sql(f"SELECT {null_cols} WHERE false")
        return self.spark.read.schema(self.ddl).parquet(
            *(f"{escape_glob(self.root)}/{name}" for name in self.folders)
        )


def _partition_value(folder: str) -> str:
    return folder.partition("=")[2]
