"""Run the jobs from a scheduler or a shell: ``python -m tallyhouse COMMAND --help`` describes each one."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tallyhouse.functions.days import loaded_between, normalize_run_time
from tallyhouse.jobs import bronze, gold, silver, versions
from tallyhouse.jobs.archive import archive_before, count_raw_and_archived_rows
from tallyhouse.jobs.backfill import OutOfOrderError, backfill
from tallyhouse.jobs.end_to_end import landing_to_gold
from tallyhouse.jobs.erasure import erase_inactive
from tallyhouse.jobs.identities import store_identities
from tallyhouse.jobs.incremental import refresh_customer_totals
from tallyhouse.jobs.next_day import run_next_day
from tallyhouse.jobs.quarantine import quarantine_orders
from tallyhouse.jobs.withdrawal import ArchivedRowsError, roll_back_day
from tallyhouse.plans.lines import current_lines
from tallyhouse.plans.marts import MARTS
from tallyhouse.plans.masters import customer_master, product_catalog
from tallyhouse.queries.index import all_queries
from tallyhouse.session import build_session
from tallyhouse.sources.arrivals import StreamSource
from tallyhouse.sources.csv_files import Quoting
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.landing import LandingFolder, FileListSource
from tallyhouse.storage.contents import SchemaMismatchError
from tallyhouse.storage.table import ConcurrentWriteError
from tallyhouse.storage.upsert import AmbiguousMatchError
from tallyhouse.storage.warehouse import Layout, Warehouse
from tallyhouse.streaming.bronze import accept_orders, ingest_files, watch_order_quality
from tallyhouse.streaming.gold import maintain_category_profit
from tallyhouse.streaming.silver import (
    join_same_day,
    maintain_customers,
    maintain_order_lines,
)

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
MARTS_BY_NAME = {mart.name: mart for mart in MARTS}
# Expected errors raised when a job rejects a write. Operators only need the message, not a traceback.
HANDLED_ERRORS = (
    AmbiguousMatchError,
    ArchivedRowsError,
    ConcurrentWriteError,
    FileNotFoundError,
    OutOfOrderError,
    SchemaMismatchError,
)


def instant(text: str) -> datetime:
    return normalize_run_time(None if text == "now" else datetime.fromisoformat(text))


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


OPTIONS = {
    "feed": {"choices": FEEDS_BY_NAME},
    "day": {"type": date.fromisoformat, "help": "the batch day"},
    "report": {"choices": gold.REPORTS},
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of the names that 'list' shows",
    },
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--prefix": {"default": "", "help": "put before the database names in the catalog"},
    "--table": {
        "type": setting,
        "action": "append",
        "metavar": "TABLE=NAME",
        "help": "another catalog name for one table, such as bronze.orders=lake.raw_orders",
    },
    "--part-ids": {
        "type": int,
        "default": Layout.line_ids,
        "help": "line ids in a part of a new table (%(default)s)",
    },
    "--key-parts": {
        "type": int,
        "default": Layout.key_parts,
        "help": "parts of a new table by customer (%(default)s)",
    },
    "--landing": {"help": "folder with the subfolders order, customer and product"},
    "--files": {
        "nargs": "+",
        "metavar": "FILE",
        "help": "single files to load in place of a landing folder",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day that is left alone",
    },
    "--data": {
        "required": True,
        "help": "a warehouse, a landing folder, or a folder of Parquet tables",
    },
    "--raw": {
        "help": "folder of raw Parquet tables to read in place of the warehouse's own"
    },
    "--day": {
        "type": date.fromisoformat,
        "default": silver.DEFAULT_BATCH_DAY,
        "help": "batch day (%(default)s)",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "first batch day (the earliest)",
    },
    "--last-day": {"type": date.fromisoformat, "help": "last batch day (the latest)"},
    "--run-time": {
        "type": instant,
        "help": "stamp of the written rows: 'now', or an ISO time (UTC by default)",
    },
    "--mart": {"choices": MARTS_BY_NAME, "help": "only this profit table"},
    "--replace": {
        "action": "store_true",
        "help": "replace the stored totals instead of upserting into them",
    },
    "--replace-days": {
        "action": "store_true",
        "help": "replace the load's batch days instead of appending",
    },
    "--backslash-quoting": {
        "action": "store_true",
        "help": "split CSV lines the way the raw history was split",
    },
    "--infer-columns": {
        "action": "store_true",
        "help": "give a new raw table all the columns that the files have",
    },
    "--keep-digits": {
        "action": "store_true",
        "help": "keep the digits in headers instead of replacing them",
    },
    "--null-safe": {
        "action": "store_true",
        "help": "let a null state match a null state",
    },
    "--whole-masters": {
        "action": "store_true",
        "help": "join all master rows, not only those of the run's day",
    },
    "--interval": {
        "help": "keep running with this trigger, such as '1 minute', instead of ending when idle"
    },
    "--output": {
        "help": "write the whole result to this new folder as Parquet instead of showing its first rows"
    },
    "--conf": {
        "type": setting,
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "override a session setting",
    },
}


class CommandContext:
    """A command's parsed arguments, with access to the sources and tables they refer to."""

    def __init__(self, spark: SparkSession, arguments: Namespace):
        self.spark = spark
        self.arguments = arguments

    @property
    def warehouse(self) -> Warehouse:
        args = self.arguments
        layout = Layout(args.part_ids, args.key_parts)
        return Warehouse(
            self.spark,
            args.warehouse,
            args.prefix,
            names=dict(args.table or ()),
            layout=layout,
        )

    @property
    def landing(self) -> LandingFolder | FileListSource:
        folder = self.arguments.landing
        files = getattr(self.arguments, "files", None)
        if bool(folder) == bool(files):
            raise FileNotFoundError("name either a landing folder or single files")
        return (
            LandingFolder(self.spark, folder)
            if folder
            else FileListSource(self.spark, files)
        )

    @property
    def history(self) -> Dataset | Warehouse:
        return (
            Dataset(self.spark, self.arguments.raw)
            if self.arguments.raw
            else self.warehouse
        )

    @property
    def lines(self) -> DataFrame:
        return current_lines(self.history.raw(ORDERS))

    @property
    def customers(self) -> DataFrame:
        return customer_master(self.history.raw(CUSTOMERS))

    @property
    def catalog(self) -> DataFrame:
        return product_catalog(self.history.raw(PRODUCTS))

    def as_landed(self, feed: Feed) -> Feed:
        """Return the feed with the ``--keep-digits`` and ``--infer-columns`` options applied."""
        feed = replace(feed, keep_digits=self.arguments.keep_digits)
        return (
            bronze.infer_columns(self.landing, feed)
            if self.arguments.infer_columns
            else feed
        )

    def deliver(self, result: DataFrame) -> None:
        if self.arguments.output:
            result.write.parquet(self.arguments.output)
        else:
            result.show(100, truncate=False)

    def follow(self, job: Callable, *inputs: StreamSource | DataFrame | Feed) -> None:
        job(*inputs, self.warehouse, self.arguments.interval).awaitTermination()


COMMANDS: dict[str, tuple[Callable[[CommandContext], None], tuple[str, ...]]] = {}
WAREHOUSE_OPTIONS = ("--warehouse", "--prefix", "--table", "--part-ids", "--key-parts")
RAW_OPTIONS = (*WAREHOUSE_OPTIONS, "--raw")
DAILY_OPTIONS = (*RAW_OPTIONS, "--day", "--run-time")
INGEST_OPTIONS = (
    *WAREHOUSE_OPTIONS,
    "--landing",
    "--files",
    "--run-time",
    "--infer-columns",
    "--keep-digits",
)


def command(name: str, *options: str) -> Callable:
    """Register a function as a subcommand with the given :data:`OPTIONS`; its docstring is the help text."""

    def register(
        handler: Callable[[CommandContext], None],
    ) -> Callable[[CommandContext], None]:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("run", *INGEST_OPTIONS)
def _run(run: CommandContext) -> None:
    """Run the pipeline end to end, from the landed files to the four profit marts."""
    landing_to_gold(
        run.landing,
        run.warehouse,
        run.arguments.run_time,
        [run.as_landed(feed) for feed in FEEDS],
    )


@command("ingest", "feed", *INGEST_OPTIONS, "--replace-days", "--backslash-quoting")
def _ingest(run: CommandContext) -> None:
    """Load one feed's landed files into its raw table."""
    args = run.arguments
    bronze.ingest(
        run.landing,
        run.warehouse,
        run.as_landed(FEEDS_BY_NAME[args.feed]),
        run_time=args.run_time,
        replace_days=args.replace_days,
        quoting=Quoting.BACKSLASH if args.backslash_quoting else Quoting.DOUBLED,
    )


@command("next-day", *WAREHOUSE_OPTIONS, "--landing", "--files")
def _next_day(run: CommandContext) -> None:
    """Load new files and update the master tables, order lines and profit marts, counting each line once."""
    run_next_day(run.landing, run.warehouse)


@command("withdraw", "day", *WAREHOUSE_OPTIONS, "--output")
def _withdraw(run: CommandContext) -> None:
    """Roll back a batch day in every layer and show the affected order lines."""
    run.deliver(roll_back_day(run.warehouse, run.arguments.day))


@command("erase", *WAREHOUSE_OPTIONS, "--cutoff")
def _erase(run: CommandContext) -> None:
    """Erase the personal data of customers with no orders since the cutoff, and list the older copies to delete."""
    erasure = erase_inactive(run.warehouse, run.arguments.cutoff)
    for stale_copy in (*erasure.folders_to_delete, *erasure.tables_to_drop):
        print(stale_copy)


@command("archive", *WAREHOUSE_OPTIONS, "--cutoff", "--output")
def _archive(run: CommandContext) -> None:
    """Move superseded, duplicate and null-id raw rows loaded before the cutoff to the archive tables."""
    archive_before(run.warehouse, run.arguments.cutoff)
    run.deliver(count_raw_and_archived_rows(run.warehouse))


@command("daily", *DAILY_OPTIONS)
def _daily(run: CommandContext) -> None:
    """Load one day's raw rows into both master tables and then into the fact table."""
    silver.load_day(
        run.history, run.warehouse, run.arguments.day, run.arguments.run_time
    )


@command("customers", *DAILY_OPTIONS)
def _customers(run: CommandContext) -> None:
    """Upsert one day's raw customers into the customer master."""
    silver.load_customers(
        run.history, run.warehouse, run.arguments.day, run.arguments.run_time
    )


@command("products", *DAILY_OPTIONS, "--null-safe")
def _products(run: CommandContext) -> None:
    """Upsert one day's raw products into the product master."""
    args = run.arguments
    silver.load_products(
        run.history, run.warehouse, args.day, args.run_time, null_safe=args.null_safe
    )


@command("orders", *DAILY_OPTIONS, "--whole-masters")
def _orders(run: CommandContext) -> None:
    """Enrich one day's raw orders and merge them into the fact table."""
    args = run.arguments
    silver.load_orders(
        run.history,
        run.warehouse,
        args.day,
        args.run_time,
        whole_masters=args.whole_masters,
    )


@command("lines", *RAW_OPTIONS, "--day")
def _lines(run: CommandContext) -> None:
    """Enrich one day's raw orders from the stored master tables and upsert them by line id."""
    silver.load_lines(run.history, run.warehouse, run.arguments.day)


@command("full-load", *RAW_OPTIONS, "--run-time")
def _full_load(run: CommandContext) -> None:
    """Rebuild both master tables and the fact table from the full raw history."""
    silver.full_load(run.history, run.warehouse, run.arguments.run_time)


@command("profit", *WAREHOUSE_OPTIONS, "--mart", "--replace")
def _profit(run: CommandContext) -> None:
    """Upsert the fact table's totals into the profit marts."""
    args = run.arguments
    if args.mart:
        gold.refresh_mart(run.warehouse, MARTS_BY_NAME[args.mart], replace=args.replace)
    else:
        gold.refresh_marts(run.warehouse, replace=args.replace)


@command("rebuild-profit", *RAW_OPTIONS)
def _rebuild_profit(run: CommandContext) -> None:
    """Rebuild the four profit marts, counting each order line once."""
    gold.rebuild_marts(run.lines, run.catalog, run.warehouse, run.customers)


@command("verify-profit", *RAW_OPTIONS, "--output")
def _verify_profit(run: CommandContext) -> None:
    """Show the groups in the stored profit marts that a rebuild would change."""
    run.deliver(gold.verify_marts(run.lines, run.catalog, run.warehouse))


@command("update-profit", *RAW_OPTIONS, "--day")
def _update_profit(run: CommandContext) -> None:
    """Incrementally update profit per year and customer from one day's raw orders."""
    refresh_customer_totals(run.history.raw(ORDERS, run.arguments.day), run.warehouse)


@command("report", "report", *WAREHOUSE_OPTIONS, "--output")
def _report(run: CommandContext) -> None:
    """Generate one of the four standard reports."""
    run.deliver(gold.report(run.warehouse, run.arguments.report))


@command("backfill", *RAW_OPTIONS, "--first-day", "--last-day", "--output")
def _backfill(run: CommandContext) -> None:
    """Backfill batch days in order, resuming where the previous backfill stopped."""
    run.deliver(
        backfill(
            run.history, run.warehouse, run.arguments.first_day, run.arguments.last_day
        )
    )


@command("quarantine", *RAW_OPTIONS, "--first-day", "--last-day")
def _quarantine(run: CommandContext) -> None:
    """Split the raw orders into valid and quarantined rows."""
    in_range = loaded_between(run.arguments.first_day, run.arguments.last_day)
    quarantine_orders(run.history.raw(ORDERS).filter(in_range), run.warehouse)


@command("customer-history", *RAW_OPTIONS, "--first-day")
def _customer_history(run: CommandContext) -> None:
    """Build the customer version history, or update it from a given day."""
    versions.store_customer_history(run.history, run.warehouse, run.arguments.first_day)


@command("product-history", *RAW_OPTIONS, "--first-day")
def _product_history(run: CommandContext) -> None:
    """Build the product version history, or update it from a given day."""
    versions.store_product_history(run.history, run.warehouse, run.arguments.first_day)


@command("customer-identities", *RAW_OPTIONS)
def _customer_identities(run: CommandContext) -> None:
    """Rebuild the identity table, which links customer ids belonging to the same person."""
    store_identities(run.history, run.warehouse)


@command("lines-as-loaded", *RAW_OPTIONS)
def _lines_as_loaded(run: CommandContext) -> None:
    """Store all order lines with the attributes as of their batch day."""
    versions.store_lines_as_loaded(run.history, run.warehouse)


@command("fill-late", *RAW_OPTIONS, "--output")
def _fill_late(run: CommandContext) -> None:
    """Fill in late-arriving customer and product attributes on stored order lines."""
    run.deliver(
        versions.fill_late_attributes(run.customers, run.catalog, run.warehouse)
    )


@command("stream-files", "feed", *WAREHOUSE_OPTIONS, "--landing", "--interval")
def _stream_files(run: CommandContext) -> None:
    """Load each of a feed's files once, as it lands."""
    feed = FEEDS_BY_NAME[run.arguments.feed]
    run.follow(ingest_files, run.landing.file_stream(feed), feed)


@command("stream-accepted", *RAW_OPTIONS, "--interval")
def _stream_accepted(run: CommandContext) -> None:
    """Deduplicate incoming order rows and quarantine those with null ids."""
    run.follow(accept_orders, run.history.raw_stream(ORDERS))


@command("stream-quality", *RAW_OPTIONS, "--interval")
def _stream_quality(run: CommandContext) -> None:
    """Maintain hourly data quality counts for incoming order rows."""
    run.follow(watch_order_quality, run.history.raw_stream(ORDERS))


@command("stream-customers", *RAW_OPTIONS, "--interval")
def _stream_customers(run: CommandContext) -> None:
    """Keep a customer master up to date as rows arrive."""
    run.follow(maintain_customers, run.history.raw_stream(CUSTOMERS))


@command("stream-orders", *RAW_OPTIONS, "--interval")
def _stream_orders(run: CommandContext) -> None:
    """Keep enriched order lines up to date as rows arrive."""
    run.follow(
        maintain_order_lines, run.history.raw_stream(ORDERS), run.customers, run.catalog
    )


@command("stream-same-day", *RAW_OPTIONS, "--interval")
def _stream_same_day(run: CommandContext) -> None:
    """Join the order and customer streams within each batch day."""
    run.follow(
        join_same_day, run.history.raw_stream(ORDERS), run.history.raw_stream(CUSTOMERS)
    )


@command("stream-profit", *RAW_OPTIONS, "--interval")
def _stream_profit(run: CommandContext) -> None:
    """Keep profit per year and category up to date as rows arrive."""
    run.follow(maintain_category_profit, run.history.raw_stream(ORDERS), run.catalog)


@command("register", *WAREHOUSE_OPTIONS)
def _register(run: CommandContext) -> None:
    """Register all warehouse tables in the catalog."""
    for table in run.warehouse.tables():
        table.register()


@command("compact", *WAREHOUSE_OPTIONS)
def _compact(run: CommandContext) -> None:
    """Compact the small files left by repeated appends."""
    run.warehouse.compact()


@command("unused-paths", *WAREHOUSE_OPTIONS)
def _unused_paths(run: CommandContext) -> None:
    """List the files and folders no longer referenced by any table, for a retention job to remove."""
    for table in run.warehouse.tables():
        for path in table.unused_paths():
            print(path)


@command("query", "query", "--data", "--output")
def _query(run: CommandContext) -> None:
    """Run a named query without modifying its source tables."""
    run.deliver(all_queries()[run.arguments.query](run.spark, run.arguments.data))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Turn a shop's landed files into profit tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "--conf"):
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list", help="Show the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    handler, _ = COMMANDS[arguments.command]
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(arguments.conf or ())
    )
    try:
        handler(CommandContext(spark, arguments))
    except HANDLED_ERRORS as error:
        raise SystemExit(f"tallyhouse {arguments.command}: {error}") from error
