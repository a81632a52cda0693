"""Reads raw history and landed files stored as plain Parquet tables outside a warehouse."""

from __future__ import annotations

from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed
from tallyhouse.functions.days import loaded_before, loaded_on
from tallyhouse.session import PARTITION_SIZE_SETTINGS, set_defaults
from tallyhouse.sources.arrivals import StreamSource
from tallyhouse.storage.files import STREAM_OPTIONS, escape_glob


class HistorySource(Protocol):
    """A source of raw tables, either a :class:`Dataset` or a warehouse."""

    def raw(self, feed: Feed, day: date | None = None) -> DataFrame:
        """Return the raw rows of a feed, optionally filtered to one batch day."""


class Dataset:
    """A folder of Parquet tables, each stored as a single file or a folder of files.

    ``bronze_orders.parquet``, ``bronze_customers.parquet`` and ``bronze_products.parquet`` contain the raw
    history. ``landing_order_files.parquet`` and its customer and product equivalents contain one row per
    landed file, with columns ``file_path``, ``landed_at`` and ``file_text`` (``file_bytes`` for workbooks).
    """

    path_prefix = ""

    def __init__(self, spark: SparkSession, folder: str):
        set_defaults(spark, PARTITION_SIZE_SETTINGS)
        self.spark = spark
        self._folder = escape_glob(str(folder))

    def raw(self, feed: Feed, day: date | None = None) -> DataFrame:
        raw_df = self._read(f"bronze_{feed.name}", feed.schema, streaming=False)
        return raw_df.filter(loaded_on(day)) if day else raw_df

    def raw_stream(self, feed: Feed) -> StreamSource:
        return StreamSource(
            self._read(f"bronze_{feed.name}", feed.schema, streaming=True)
        )

    def files(self, feed: Feed, landed_from: Column | None = None) -> DataFrame:
        """Return landed files, repartitioned if needed to use all cores, since decoding costs far more than reading."""
        files_df = self._files(feed, streaming=False)
        num_cores = self.spark.sparkContext.defaultParallelism
        if landed_from is not None:
            files_df = files_df.filter(F.col("landed_at") >= landed_from)
        return (
            files_df
            if files_df.rdd.getNumPartitions() >= num_cores
            else files_df.repartition(num_cores, "file_path")
        )

    def listing(self, feed: Feed) -> DataFrame:
        return self._files(feed, streaming=False).drop("content")

    def file_stream(self, feed: Feed) -> StreamSource:
        return StreamSource(self._files(feed, streaming=True))

    def _files(self, feed: Feed, streaming: bool) -> DataFrame:
        content_col, content_type = (
            ("file_bytes", "binary")
            if feed.extension == "xlsx"
            else ("file_text", "string")
        )
        schema = f"file_path string, landed_at timestamp, {content_col} {content_type}"
        files_df = self._read(f"landing_{feed.folder}_files", schema, streaming)
        return files_df.select(
            "file_path", "landed_at", F.col(content_col).cast("binary").alias("content")
        )

    def _read(self, table: str, schema: str, streaming: bool) -> DataFrame:
        if not streaming:
            return self.spark.read.schema(schema).parquet(
                f"{self._folder}/{table}.parquet"
            )
        # The streaming reader rejects a single-file path, but accepts a glob that matches only that file.
        reader = self.spark.readStream.schema(schema).options(**STREAM_OPTIONS)
        return reader.parquet(f"{self._folder}/{{{table}.parquet}}")


class HistorySnapshot:
    """A point-in-time view of a history source, limited to rows loaded before a given batch day."""

    def __init__(self, history: HistorySource, before: date):
        self._history = history
        self._before = before

    def raw(self, feed: Feed, day: date | None = None) -> DataFrame:
        return self._history.raw(feed, day).filter(loaded_before(self._before))
