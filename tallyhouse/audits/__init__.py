"""Audits of data quality and of the impact of each load rule."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, Feed


def audit_all_feeds(
    audit: Callable[[DataFrame, Feed], DataFrame],
    read_feed: Callable[[Feed], DataFrame],
) -> DataFrame:
    """Run ``audit`` on each feed loaded by ``read_feed`` and union the results, adding a ``source`` column."""
    results = (
        audit(read_feed(feed), feed).select(F.lit(feed.name).alias("source"), "*")
        for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, results)
