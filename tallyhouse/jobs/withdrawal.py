"""Roll back a bad batch day, leaving the warehouse as if it had never been loaded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tallyhouse.functions.days import batch_day, loaded_before
from tallyhouse.jobs.current import (
    MASTERS,
    enrich_latest_lines,
    ensure_tables,
    upsert_current_records,
    rebuild_profit_tables,
)
from tallyhouse.jobs.silver import read_masters
from tallyhouse.operators.key_sets import KeySet, BloomFilter
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.lines import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from tallyhouse.plans.masters import drop_null_keys
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import ORDER_LINES, Warehouse


class ArchivedRowsError(ValueError):
    """Raised when a rollback needs record versions that are no longer in the raw tables."""


def roll_back_day(warehouse: Warehouse, day: date) -> DataFrame:
    """Delete a batch day from the raw tables and revert its changes to the masters, order lines and profit tables.

    Returns the ``row_id`` of each changed line with its ``action``: 'removed' if no version remains,
    'reverted' if an earlier version is restored, and 'relabelled' if only its customer or product attributes change.

    The raw tables are modified last, so retrying an interrupted run finds the same records to restore, and
    rerunning a completed one is a no-op. Only records whose latest row was loaded on that day are recomputed.
    If their earlier rows have been archived, :class:`ArchivedRowsError` is raised before any data is changed.
    """
    spark = warehouse.spark
    if all(warehouse.raw(feed, day).isEmpty() for feed in FEEDS):
        return spark.range(0).selectExpr("id AS row_id", "'' AS action")
    ensure_tables(warehouse)
    key_queries = (
        partial(_get_keys_last_loaded_on, warehouse, feed, day) for feed in FEEDS
    )
    rollback_keys = dict(zip(FEEDS, run_concurrently(spark, *key_queries)))

    def read_prior_versions(feed: Feed) -> DataFrame:
        prior_df = warehouse.raw_between(feed, None, day - timedelta(days=1))
        return KeySet(rollback_keys[feed], feed.key, null_safe=True).among(prior_df)

    for feed in FEEDS:
        _check_not_archived(warehouse, feed, rollback_keys[feed], day)

    def restore_master(feed: Feed) -> None:
        table_name, transform = MASTERS[feed]
        upsert_current_records(
            warehouse,
            table_name,
            feed,
            transform(read_prior_versions(feed)),
            removing=rollback_keys[feed],
        )

    run_concurrently(spark, *(partial(restore_master, feed) for feed in MASTERS))
    reverted_df = enrich_latest_lines(
        materialize(read_prior_versions(ORDERS)), warehouse
    ).withColumn("action", F.lit("reverted"))
    relabelled_df = _get_relabelled_lines(warehouse, rollback_keys).withColumn(
        "action", F.lit("relabelled")
    )
    changed_df = materialize(
        reverted_df.unionByName(relabelled_df, allowMissingColumns=True)
    )
    upsert_current_records(
        warehouse, ORDER_LINES, ORDERS, changed_df, removing=rollback_keys[ORDERS]
    )
    rebuild_profit_tables(warehouse)
    for feed in FEEDS:
        for table in warehouse.raw_tables(feed):
            table.drop_parts([day.isoformat()])
    return (
        rollback_keys[ORDERS]
        .join(changed_df.select("row_id", "action"), "row_id", "full")
        .fillna("removed", "action")
    )


def with_rollback_actions(lines_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Label each remaining line with its :func:`roll_back_day` action or 'kept', and append the removed line ids."""
    actions_df = materialize(actions_df)
    for action in ("reverted", "relabelled"):
        lines_df = KeySet(
            actions_df.filter(F.col("action") == action), ORDERS.key
        ).flagged(lines_df, f"is_{action}")
    action_expr = (
        F.when(F.col("is_reverted"), "reverted")
        .when(F.col("is_relabelled"), "relabelled")
        .otherwise("kept")
    )
    remaining_df = lines_df.withColumn("action", action_expr).drop(
        "is_reverted", "is_relabelled"
    )
    return remaining_df.unionByName(
        actions_df.filter("action = 'removed'"), allowMissingColumns=True
    )


def _get_keys_last_loaded_on(warehouse: Warehouse, feed: Feed, day: date) -> DataFrame:
    """Return the keys whose most recent batch day is ``day``."""
    recent_df = drop_null_keys(warehouse.raw_between(feed, day, None), feed)
    last_loaded_df = recent_df.groupBy(*feed.key).agg(
        F.max(batch_day()).alias("last_day")
    )
    return materialize(last_loaded_df.filter(F.col("last_day") == day).drop("last_day"))


def _check_not_archived(
    warehouse: Warehouse, feed: Feed, keys_df: DataFrame, day: date
) -> None:
    for archive in (warehouse.table(name) for name in feed.archive_tables.values()):
        if archive.exists:
            archived_df = lookup(
                archive.read().filter(loaded_before(day)),
                keys_df,
                feed.key,
                "left_semi",
                null_safe=True,
            )
            if not archived_df.isEmpty():
                raise ArchivedRowsError(
                    f"withdrawing {day} needs earlier rows that were moved to {archive.name}"
                )


def _get_relabelled_lines(
    warehouse: Warehouse, rollback_keys: dict[Feed, DataFrame]
) -> DataFrame:
    """Return the lines that keep their version but get different attributes from a restored customer or product."""
    attributes_by_feed = {CUSTOMERS: CUSTOMER_ATTRIBUTES, PRODUCTS: PRODUCT_ATTRIBUTES}
    dimensions = [
        (
            _get_restored_attributes(
                rollback_keys[feed], master_df, feed.id_column, attribute_cols
            ),
            feed.id_column,
            attribute_cols,
        )
        for (feed, attribute_cols), master_df in zip(
            attributes_by_feed.items(), read_masters(warehouse)
        )
    ]
    lines_df = warehouse.table(ORDER_LINES).read()
    changed_ids_df = DataFrame.union(
        *(_find_changed_line_ids(lines_df, *dimension) for dimension in dimensions)
    )
    lines_df = KeySet(
        lookup(changed_ids_df, rollback_keys[ORDERS], ORDERS.key, "left_anti"),
        ORDERS.key,
    ).among(lines_df)
    for dimension in dimensions:
        lines_df = _with_restored_attributes(lines_df, *dimension)
    return lines_df


def _get_restored_attributes(
    keys_df: DataFrame,
    master_df: DataFrame,
    join_key: str,
    attribute_cols: Sequence[str],
) -> DataFrame:
    joined_df = keys_df.select(join_key).distinct().join(master_df, join_key, "left")
    return materialize(
        joined_df.select(join_key, F.struct(*attribute_cols).alias("restored"))
    )


def _find_changed_line_ids(
    lines_df: DataFrame,
    restored_df: DataFrame,
    join_key: str,
    attribute_cols: Sequence[str],
) -> DataFrame:
    """Return the ids of lines whose attributes differ for one dimension, prefiltering keys with a Bloom filter."""
    is_changed = F.struct(*attribute_cols) != F.col("restored")
    candidates_df = BloomFilter(restored_df.select(join_key)).passing(
        lines_df, join_key
    )
    return lookup(
        candidates_df, restored_df, join_key, "left_semi", where=is_changed
    ).select(*ORDERS.key)


def _with_restored_attributes(
    lines_df: DataFrame,
    restored_df: DataFrame,
    join_key: str,
    attribute_cols: Sequence[str],
) -> DataFrame:
    attributes = F.coalesce("restored", F.struct(*attribute_cols))
    return (
        lookup(lines_df, restored_df, join_key)
        .withColumns({name: attributes[name] for name in attribute_cols})
        .drop("restored")
    )
