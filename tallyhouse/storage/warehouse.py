"""Table names, partition layouts, and the warehouse folder that holds the tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, LINEAGE_COLUMNS, LOAD_TIMESTAMP_COLUMN, Feed
from tallyhouse.functions.days import loaded_between
from tallyhouse.session import PARTITION_SIZE_SETTINGS, set_defaults
from tallyhouse.sources.arrivals import StreamSource
from tallyhouse.storage import catalog
from tallyhouse.storage.contents import Snapshot
from tallyhouse.storage.files import STREAM_OPTIONS, Folder, escape_glob
from tallyhouse.storage.scratch import scratch_folder
from tallyhouse.storage.table import Partitioning, Table

log = logging.getLogger(__name__)

# Raw rows are partitioned by the UTC date of their load timestamp, so a daily job reads only one day's files.
BY_LOAD_DAY = Partitioning(
    f"date_from_unix_date(int(floor(unix_seconds({LOAD_TIMESTAMP_COLUMN}) / 86400)))"
)
BY_BATCH_DAY = Partitioning("batch_day")

FAILED_ORDER_ROWS = "quarantine.failed_order_rows"
KEYLESS_ORDER_ROWS = "quarantine.keyless_order_rows"
AMBIGUOUS_ORDER_ROWS = "quarantine.ambiguous_order_rows"
PASSED_ORDER_ROWS = "silver.passed_order_rows"
ACCEPTED_ORDER_ROWS = "silver.accepted_order_rows"
CUSTOMERS_MASTER = "silver.customers_master"
PRODUCTS_MASTER = "silver.products_master"
CUSTOMER_HISTORY = "silver.customer_history"
PRODUCT_HISTORY = "silver.product_history"
CUSTOMER_IDENTITIES = "silver.customer_identities"
ENRICHED_ORDERS = "silver.enriched_orders"
ORDER_LINES = "silver.order_lines"
LIVE_CUSTOMERS = "silver.live_customers_master"
LIVE_ORDER_LINES = "silver.live_order_lines"
LINES_AS_LOADED = "silver.lines_as_loaded"
SAME_DAY_ORDERS = "silver.same_day_orders"
PROFIT_BY_YEAR_CUSTOMER = "gold.profit_by_year_customer"
PROFIT_BY_YEAR_CATEGORY = "gold.profit_by_year_category"
HOURLY_QUALITY = "monitoring.hourly_order_quality"
BACKFILLED_DAYS = "monitoring.backfilled_days"
SEEN_FILES = "monitoring.seen_files"


@dataclass(frozen=True)
class Layout:
    """Partition granularity for new tables. An upsert rewrites whole folders, so smaller partitions make it cheaper.

    Order lines are partitioned into ranges of ``line_ids`` ids. Ids increase over time, so new lines and recent
    corrections touch few partitions. Streaming tables with another key have ``key_parts`` hash partitions.
    """

    line_ids: int = 2**16
    key_parts: int = 16

    @property
    def by_line_id(self) -> Partitioning:
        # The modulo caps the number of partitions regardless of the id values.
        return Partitioning(f"pmod(row_id div {self.line_ids}, 8192)", scattered=True)

    @property
    def by_customer(self) -> Partitioning:
        return Partitioning(
            f"pmod(hash(customer_id), {self.key_parts})", scattered=True
        )

    def of(self, table_name: str) -> Partitioning | None:
        raw_tables = [
            name
            for feed in FEEDS
            for name in (*feed.archive_tables, *feed.archive_tables.values())
        ]
        return {
            **dict.fromkeys(
                [
                    *raw_tables,
                    FAILED_ORDER_ROWS,
                    PASSED_ORDER_ROWS,
                    ACCEPTED_ORDER_ROWS,
                ],
                BY_LOAD_DAY,
            ),
            **dict.fromkeys(
                [ENRICHED_ORDERS, ORDER_LINES, LIVE_ORDER_LINES, SAME_DAY_ORDERS],
                self.by_line_id,
            ),
            **dict.fromkeys(
                [LIVE_CUSTOMERS, PROFIT_BY_YEAR_CUSTOMER], self.by_customer
            ),
            AMBIGUOUS_ORDER_ROWS: BY_BATCH_DAY,
            LINES_AS_LOADED: replace(BY_BATCH_DAY, scattered=True),
        }.get(table_name)


class Warehouse:
    """A folder of tables: 'silver.order_lines' is stored at ``<root>/silver/order_lines``.

    ``prefix`` is prepended to database names so that several warehouses can share one catalog.
    ``names`` overrides the catalog names of individual tables. If a raw table's name belongs to an
    externally owned table, jobs read and append to that table in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        *,
        names: Mapping[str, str] | None = None,
        layout: Layout = Layout(),
        scratch: bool = False,
    ):
        set_defaults(spark, PARTITION_SIZE_SETTINGS)
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self.layout = layout
        self._names = names or {}
        self._scratch = scratch

    @classmethod
    def temporary(cls, spark: SparkSession, prefix: str = "") -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder for the lifetime of the application.

        It never takes the name of a permanent table, nor any unprefixed name in a persistent catalog.
        """
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            prefix = catalog.SCRATCH_PREFIX + prefix
        return cls(spark, scratch_folder(spark).uri, prefix, scratch=True)

    def catalog_name(self, name: str) -> str:
        return self._names.get(name, self.prefix + name)

    def table(self, name: str) -> Table:
        """Open the latest version of a table. The table need not exist yet."""
        location = f"{self.root}/{name.replace('.', '/')}"
        return Table(
            self.spark,
            location,
            self.catalog_name(name),
            self.layout.of(name),
            scratch=self._scratch,
        )

    def tables(self) -> list[Table]:
        """List all tables that have been written."""
        root = Folder(self.spark, self.root)
        candidates = (
            self.table(f"{layer}.{name}")
            for layer in root.names("*")
            for name in root.names(f"{layer}/*")
        )
        return [table for table in candidates if table.exists]

    def foreign(self, name: str) -> DataFrame | None:
        """Read the externally owned table registered under this table's catalog name, if there is one."""
        catalog_name = self.catalog_name(name)
        return (
            self.spark.table(catalog_name)
            if not self._scratch and catalog.is_foreign_table(self.spark, catalog_name)
            else None
        )

    def taken_over(self, name: str) -> Table:
        """Open a table for updates, which a plain Parquet table cannot support safely.

        An externally owned table with the same name is imported first, then renamed in the catalog as a backup.
        """
        table = self.table(name)
        foreign_df = self.foreign(name)
        if foreign_df is not None and not table.exists:
            table.replace(foreign_df, {"taken_over": True})
        if foreign_df is not None and table.marks.get("taken_over"):
            backup_name = catalog.rename_to_backup(self.spark, table.name)
            log.warning(
                "%s now lies in %s; the table as it was is %s",
                table.name,
                table.location,
                backup_name,
            )
        if table.exists:
            table.register()
        return table

    def compact(self) -> None:
        """Compact the small files in all tables."""
        for table in self.tables():
            table.compact()

    def bronze(self, feed: Feed) -> Table:
        return self.table(feed.raw_table)

    def raw_tables(self, feed: Feed) -> list[Table]:
        """Open a feed's existing raw tables for updates."""
        return [
            table
            for table in (
                self.taken_over(feed.raw_table),
                self.table(feed.streamed_table),
            )
            if table.exists
        ]

    def refused_files(self, feed: Feed) -> Table:
        return self.table(f"quarantine.refused_{feed.folder}_files")

    def foreign_raw(self, feed: Feed) -> DataFrame | None:
        """Read a feed's externally owned raw table, unless the warehouse has one of its own."""
        return (
            None
            if self._scratch or self.bronze(feed).exists
            else self.foreign(feed.raw_table)
        )

    def as_stored(self, feed: Feed) -> Feed:
        """Return the feed with its schema extended by any extra columns in its raw table."""
        foreign_df = self.foreign_raw(feed)
        columns = (
            self.bronze(feed).contents.columns
            if foreign_df is None
            else foreign_df.dtypes
        )
        return feed.with_columns(
            {name: dtype for name, dtype in columns if name != LOAD_TIMESTAMP_COLUMN}
        )

    def raw(self, feed: Feed, day: date | None = None) -> DataFrame:
        """Read a feed's raw rows from both batch and streaming loads, optionally for a single batch day."""
        return self.raw_between(feed, day, day)

    def raw_between(
        self, feed: Feed, first_day: date | None, last_day: date | None
    ) -> DataFrame:
        """Like :meth:`raw`, for an inclusive range of batch days. None leaves that end unbounded."""
        first = (first_day or date.min).isoformat()
        last = (last_day or date.max).isoformat()
        tables = (self.bronze(feed), self.table(feed.streamed_table))
        days = {
            day
            for table in tables
            for day in table.contents.parts
            if first <= day <= last
        }
        dfs = [
            table.read(days if first_day or last_day else None)
            for table in tables
            if table.exists
        ]
        if (foreign_df := self.foreign_raw(feed)) is not None:
            dfs = [
                self.no_rows(feed),
                foreign_df.filter(loaded_between(first_day, last_day)),
                *dfs,
            ]
        return _union_loads(dfs or [tables[0].read()])

    def raw_stream(self, feed: Feed) -> StreamSource:
        """Stream a feed's raw rows as their loads are committed. Uncommitted loads are never visible.

        A new stream starts from the current snapshot and is append-only from then on: rows that overwrite
        a batch day arrive like any other load, and rows already read for that day are not retracted.
        """
        feed = self.as_stored(feed)
        if self.foreign_raw(feed) is not None:
            stream = self.spark.readStream.options(**STREAM_OPTIONS).table(
                self.catalog_name(feed.raw_table)
            )
            return StreamSource(
                stream, lambda batch, _: _union_loads([self.no_rows(feed), batch])
            )
        table_by_folder = {
            name.rpartition(".")[2]: name
            for name in (feed.raw_table, feed.streamed_table)
        }
        reader = self.spark.readStream.schema("number bigint").options(**STREAM_OPTIONS)
        versions = reader.json(
            f"{escape_glob(self.root)}/bronze/{{{','.join(table_by_folder)}}}/versions/*.json"
        )

        def read_committed_rows(batch: DataFrame, is_first: bool) -> DataFrame:
            version_ranges = (
                batch.groupBy("folder")
                .agg(F.min("number") - 1, F.max("number"))
                .collect()
            )
            snapshots = (
                self.table(table_by_folder[name]).delivered(
                    0 if is_first else after, end
                )
                for name, after, end in version_ranges
            )
            return _union_loads(
                [self.no_rows(feed), *(snapshot.read() for snapshot in snapshots)]
            )

        folder = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-3))
        return StreamSource(
            versions.select("number", folder.alias("folder")), read_committed_rows
        )

    def no_rows(self, feed: Feed) -> DataFrame:
        """Return an empty DataFrame with the schema of a feed's raw table."""
        return Snapshot(
            self.spark,
            self.root,
            (*feed.types.items(), (LOAD_TIMESTAMP_COLUMN, "timestamp")),
        ).read()


def _union_loads(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs).drop(
        *LINEAGE_COLUMNS
    )
