"""Reads files awaiting ingestion from a landing folder or an explicit list of paths.

Landed files are represented as a DataFrame with ``file_path`` and ``landed_at``. Files read in full have one
row with their ``content``. CSV files on disk can be arbitrarily large, so they have one row per ``line``,
along with the offset of its source ``block`` and the file's ``size_bytes``. Files that Spark skips because
of their name have neither content nor size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.sources.arrivals import StreamSource
from tallyhouse.sources.csv_files import BYTE_ORDER_MARK
from tallyhouse.storage.files import (
    STREAM_OPTIONS,
    Folder,
    escape_glob,
    list_input_files,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

Reader = DataFrameReader | DataStreamReader


class LandingSource(Protocol):
    """A source of landed files. Prepend ``path_prefix`` to make their paths absolute."""

    path_prefix: str

    def files(self, feed: Feed, landed_from: Column | None = None) -> DataFrame:
        """Return a feed's landed files, optionally only those that landed at or after ``landed_from``."""

    def listing(self, feed: Feed) -> DataFrame:
        """Return the ``file_path`` and ``landed_at`` of each file without reading its content."""


class _FileSystemSource:
    """Base source using modification time as ``landed_at``. JSON files and workbooks are read in full, up to 2 GB."""

    spark: SparkSession
    path_prefix = _escaped_prefix = ""

    def files(self, feed: Feed, landed_from: Column | None = None) -> DataFrame:
        files_df = self._scan(self.spark.read, feed, self._paths(feed))
        if landed_from is not None:
            files_df = files_df.filter(F.col("landed_at") >= landed_from)
        return self._with_unscanned(files_df, feed)

    def listing(self, feed: Feed) -> DataFrame:
        return self._with_unscanned(
            self._scan_whole(self.spark.read, feed, self._paths(feed)), feed
        ).drop("content")

    def _paths(self, feed: Feed) -> list[str]:
        raise NotImplementedError

    def _hidden(self, feed: Feed) -> list[str]:
        return []

    def _scan_whole(
        self, reader: Reader, feed: Feed, paths: str | list[str]
    ) -> DataFrame:
        landed_at = F.col("modificationTime").alias("landed_at")
        return _read_binary_files(reader, feed, paths).select(
            self._relative("path"), landed_at, "content"
        )

    def _scan(self, reader: Reader, feed: Feed, paths: str | list[str]) -> DataFrame:
        if feed.extension != "csv":
            return self._scan_whole(reader, feed, paths)
        return reader.load(
            paths, format="text", lineSep="\n", **_reader_options(feed)
        ).select(
            self._relative_unescaped(F.col("_metadata.file_path")),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_size").alias("size_bytes"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
        )

    def _with_unscanned(self, files_df: DataFrame, feed: Feed) -> DataFrame:
        """Add a row with a null ``landed_at`` for each file the scan skips, so that it is rejected downstream.

        Scans skip hidden and zero-byte files. Line-based scans also skip files that contain only a byte order
        mark (BOM).
        """
        scanned = _read_binary_files(self.spark.read, feed, self._paths(feed))
        path = self._relative("path")
        listed = list_input_files(scanned).select(
            self._relative_unescaped(F.regexp_replace("uri", ":///", ":/"))
        )
        skipped = listed.join(
            scanned.select(path), "file_path", "left_anti"
        ).withColumn("content", F.lit(b""))
        if "line" in files_df.columns:
            bom = BYTE_ORDER_MARK.encode()
            bom_only = scanned.filter(
                (F.col("length") == len(bom)) & (F.col("content") == bom)
            ).select(path, "content")
            skipped = skipped.union(bom_only).select(
                "file_path", F.length("content").alias("size_bytes")
            )
        if hidden := self._hidden(feed):
            unlisted = self.spark.createDataFrame(pa.table({"file_path": hidden})).join(
                listed, "file_path", "left_anti"
            )
            skipped = skipped.unionByName(unlisted, allowMissingColumns=True)
        return files_df.unionByName(skipped, allowMissingColumns=True)

    def _relative(self, path_col: str) -> Column:
        return F.substr(F.col(path_col), F.lit(len(self.path_prefix) + 1)).alias(
            "file_path"
        )

    def _relative_unescaped(self, uri: Column) -> Column:
        path = F.substr(uri, F.lit(len(self._escaped_prefix) + 1))
        unescaped = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
        return F.when(path.contains("%"), unescaped).otherwise(path).alias("file_path")


class LandingFolder(_FileSystemSource):
    """A landing folder with ``order``, ``customer`` and ``product`` subfolders. A missing subfolder counts as empty.

    Files with the feed's extension are discovered recursively. Spark treats names starting with ``_`` or ``.`` as
    in-progress writes. Such files are rejected until they are renamed, and such subfolders are skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri.removesuffix("/")
        self.path_prefix = f"{self.root}/"
        self._escaped_prefix = self._folder.escaped_uri.removesuffix("/") + "/"

    def file_stream(self, feed: Feed) -> StreamSource:
        """Stream files as they land. Hidden and empty files are re-emitted in every micro-batch."""
        reader = self.spark.readStream.options(**STREAM_OPTIONS)
        stream_df = self._scan(reader, feed, f"{escape_glob(self.root)}/{feed.folder}")
        return StreamSource(
            stream_df, lambda batch_df, _: self._with_unscanned(batch_df, feed)
        )

    def _paths(self, feed: Feed) -> list[str]:
        if not self._folder.has("."):
            raise FileNotFoundError(f"there is no landing folder {self.root}")
        return (
            [f"{escape_glob(self.root)}/{feed.folder}"]
            if self._folder.has(feed.folder)
            else []
        )

    def _hidden(self, feed: Feed) -> list[str]:
        hidden_uris = Folder(self.spark, f"{self.root}/{feed.folder}").find(
            f"[_.]{_extension_glob(feed)}"
        )
        return [uri.removeprefix(self.path_prefix) for uri in hidden_uris]


class FileListSource(_FileSystemSource):
    """An explicit list of files in any location. Each file is assigned to a feed by its extension."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self.spark = spark
        self._files = [Folder(spark, path) for path in paths]
        for file in self._files:
            name = file.uri.rpartition("/")[2]
            if (
                not file.has(".")
                or name[0] in "_."
                or not any(_has_feed_extension(name, feed) for feed in FEEDS)
            ):
                raise FileNotFoundError(
                    f"{file.uri} is not a landed JSON, CSV or xlsx file"
                )

    def _paths(self, feed: Feed) -> list[str]:
        return sorted(
            {
                escape_glob(file.uri)
                for file in self._files
                if _has_feed_extension(file.uri, feed)
            }
        )


def _has_feed_extension(name: str, feed: Feed) -> bool:
    return name.lower().endswith(f".{feed.extension}")


def _extension_glob(feed: Feed) -> str:
    return "*." + "".join(f"[{letter}{letter.upper()}]" for letter in feed.extension)


def _reader_options(feed: Feed) -> dict[str, str]:
    return {"pathGlobFilter": _extension_glob(feed), "recursiveFileLookup": "true"}


def _read_binary_files(reader: Reader, feed: Feed, paths: str | list[str]) -> DataFrame:
    return reader.schema(BINARY_FILE_SCHEMA).load(
        paths, format="binaryFile", **_reader_options(feed)
    )
