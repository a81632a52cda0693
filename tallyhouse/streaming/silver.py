"""Streams that keep the customer master and the fact tables up to date."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import CUSTOMERS, ORDERS, Feed
from tallyhouse.functions.cleaning import clean_customer_name
from tallyhouse.functions.days import batch_day
from tallyhouse.operators.lanes import BucketPartitioner
from tallyhouse.operators.latest import (
    latest_per_key,
    latest_per_key_low_shuffle,
    filter_newer_records,
)
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.lines import (
    CUSTOMER_ATTRIBUTES,
    RAW_VALUES_COLUMN,
    PARSERS,
    PRODUCT_ATTRIBUTES,
    restore_raw_values,
    enrich,
    preserve_raw_values,
    parse_order_columns,
)
from tallyhouse.plans.masters import (
    clean_customers,
    drop_null_keys,
    get_null_key_rows,
    select_leading_columns,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.arrivals import StreamSource
from tallyhouse.storage.scratch import materialize, materialized
from tallyhouse.storage.table import Table
from tallyhouse.storage.upsert import find_stored_matches, upsert_unique
from tallyhouse.storage.warehouse import (
    LIVE_CUSTOMERS,
    LIVE_ORDER_LINES,
    SAME_DAY_ORDERS,
    Warehouse,
)
from tallyhouse.streaming.runner import LAST_BATCH_KEY, is_batch_committed, start

log = logging.getLogger(__name__)

NULL_KEY_ROWS = "null_key_rows"
DAILY_LINE = ("batch_day", "row_id")
DAILY_CUSTOMER = ("batch_day", "customer_id")


def maintain_customers(
    raw_customers: StreamSource, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Clean and upsert the latest record for each customer, regardless of arrival order.

    Ties are broken on the raw values, so each stored row also preserves its raw name and phone.
    The running count of rows with a null id is logged and saved in the commit metadata as 'null_key_rows'.
    """

    def clean_records(latest_df: DataFrame) -> DataFrame:
        return clean_customers(
            preserve_raw_values(latest_df, ["customer_name", "phone"])
        )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        _upsert_latest(
            warehouse.table(LIVE_CUSTOMERS), CUSTOMERS, batch, batch_id, clean_records
        )

    return start(
        raw_customers, warehouse.table(LIVE_CUSTOMERS), process_batch, interval
    )


def maintain_order_lines(
    raw_orders: StreamSource,
    customers: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse each order line's latest record, enrich it from static master data, and upsert it by line id.

    Each stored line preserves its raw strings so it can be compared with later records for the same
    line, which makes the table the only state needed. Rows with a null id are counted as in
    :func:`maintain_customers`.
    """
    customers, catalog = run_concurrently(
        warehouse.spark,
        lambda: materialize(customers.select("customer_id", *CUSTOMER_ATTRIBUTES)),
        lambda: materialize(catalog.select("product_id", *PRODUCT_ATTRIBUTES)),
    )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        table = warehouse.table(LIVE_ORDER_LINES)

        def parse_and_enrich(latest_df: DataFrame) -> DataFrame:
            partitioner = BucketPartitioner(
                drop_null_keys(batch, ORDERS), ORDERS.id_column, table.part
            )
            lines = parse_order_columns(preserve_raw_values(latest_df, PARSERS))
            return partitioner.described(
                lines,
                lambda bucketed_df, join: enrich(bucketed_df, customers, catalog, join),
            )

        _upsert_latest(table, ORDERS, batch, batch_id, parse_and_enrich, gathered=True)

    return start(raw_orders, warehouse.table(LIVE_ORDER_LINES), process_batch, interval)


def join_same_day(
    raw_orders: StreamSource,
    raw_customers: StreamSource,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Join order lines to the customer record from the same batch day, regardless of which arrives first.

    A stream-stream join cannot update a row it has emitted, and here both sides can be corrected at any
    time. The joined lines therefore keep their load timestamp, and each day's latest customers are kept in
    a state table. A micro-batch joins only the changed lines and the lines of changed customers.
    Customer state is committed last, so a replayed batch detects either the same changes or none.
    """
    sources = {
        ORDERS: StreamSource.of(raw_orders),
        CUSTOMERS: StreamSource.of(raw_customers),
    }

    def read_batch(batch: DataFrame, is_first: bool) -> DataFrame:
        return _multiplex_feeds(
            {
                feed: source.rows_of(_extract_feed(batch, feed), is_first)
                for feed, source in sources.items()
            }
        )

    def process_batch(batch: DataFrame, _batch_id: str) -> None:
        table = warehouse.table(SAME_DAY_ORDERS)
        customer_state = table.companion(
            "daily_customers", warehouse.layout.by_customer
        )
        with (
            _detect_daily_changes(
                table, batch, ORDERS, last_needed="customer_id"
            ) as lines,
            _detect_daily_changes(
                customer_state, batch, CUSTOMERS, last_needed="country"
            ) as customers,
        ):
            _upsert_joined_changes(table, customer_state, lines, customers)
            upsert_unique(customer_state, customers, DAILY_CUSTOMER)

    multiplexed_df = _multiplex_feeds(
        {feed: source.stream for feed, source in sources.items()}
    )
    return start(
        StreamSource(multiplexed_df, read_batch),
        warehouse.table(SAME_DAY_ORDERS),
        process_batch,
        interval,
    )


def _upsert_latest(
    table: Table,
    feed: Feed,
    batch: DataFrame,
    batch_id: str,
    transform: Callable[[DataFrame], DataFrame],
    *,
    gathered: bool = False,
) -> None:
    if is_batch_committed(table, batch_id):
        return
    null_key_count = (
        table.marks.get(NULL_KEY_ROWS, 0) + get_null_key_rows(batch, feed).count()
    )
    with _detect_changes(table, drop_null_keys(batch, feed), feed.key) as latest_df:
        commit_metadata = {LAST_BATCH_KEY: batch_id, NULL_KEY_ROWS: null_key_count}
        upsert_unique(
            table,
            transform(latest_df),
            feed.key,
            gathered=gathered,
            marks=commit_metadata,
        )
    log.info("%s: %s rows without an id so far", table.name, null_key_count)


@contextmanager
def _detect_changes(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the raw rows that have a new key or supersede the stored row, ignoring duplicates and older versions."""
    if not table.exists:
        yield latest_per_key_low_shuffle(rows, keys)
        return
    with materialized(rows.select(*keys).distinct()) as keys_df:
        existing_df = find_stored_matches(table, keys_df, keys)
        yield filter_newer_records(
            rows,
            (
                restore_raw_values(existing_df)
                if RAW_VALUES_COLUMN in existing_df.columns
                else existing_df
            ),
            keys,
        )


@contextmanager
def _detect_daily_changes(
    table: Table, batch: DataFrame, feed: Feed, last_needed: str
) -> Iterator[DataFrame]:
    rows = select_leading_columns(
        drop_null_keys(_extract_feed(batch, feed), feed), feed, last_needed
    ).withColumn("batch_day", batch_day())
    with (
        _detect_changes(table, rows, ["batch_day", *feed.key]) as changes_df,
        materialized(changes_df) as materialized_df,
    ):
        yield materialized_df


def _upsert_joined_changes(
    table: Table, customer_state: Table, lines: DataFrame, customers: DataFrame
) -> None:
    """Join changed lines, and existing lines of changed customers, to their same-day customer and upsert them."""
    # Collects only one row per calendar day. Filtering on these days lets the scans skip all other days' files.
    days = (
        lines.select("batch_day")
        .union(customers.select("batch_day"))
        .distinct()
        .collect()
    )
    day_filter = F.col("batch_day").isin([day for (day,) in days])
    if table.exists:
        affected_lines = lookup(
            table.read().filter(day_filter), customers, DAILY_CUSTOMER, "left_semi"
        )
        lines = latest_per_key(
            lines.union(restore_raw_values(affected_lines).select(*lines.columns)),
            DAILY_LINE,
        )
    with materialized(lines) as pending_lines:
        if customer_state.exists:
            customer_keys = pending_lines.select(*DAILY_CUSTOMER).distinct()
            existing_customers = lookup(
                customer_state.read().filter(day_filter),
                customer_keys,
                DAILY_CUSTOMER,
                "left_semi",
            )
            customers = latest_per_key(
                customers.unionByName(existing_customers), DAILY_CUSTOMER
            )
        cleaned_name = clean_customer_name("customer_name").alias("customer_name")
        customer_lookup = customers.select(*DAILY_CUSTOMER, cleaned_name, "country")
        output_columns = [*DAILY_LINE, "order_id", "customer_id"]
        pending_lines = preserve_raw_values(
            pending_lines,
            [name for name in pending_lines.columns if name not in output_columns],
        ).select(*output_columns, RAW_VALUES_COLUMN)
        upsert_unique(
            table, lookup(pending_lines, customer_lookup, DAILY_CUSTOMER), DAILY_LINE
        )


def _multiplex_feeds(feed_dfs: dict[Feed, DataFrame]) -> DataFrame:
    """Union two feeds into one DataFrame, with each feed's rows in a separate struct column."""
    struct_dfs = (
        df.select(F.struct("*").alias(feed.name)) for feed, df in feed_dfs.items()
    )
    return DataFrame.unionByName(*struct_dfs, allowMissingColumns=True)


def _extract_feed(multiplexed_df: DataFrame, feed: Feed) -> DataFrame:
    return multiplexed_df.filter(F.isnotnull(feed.name)).select(f"{feed.name}.*")
