"""Helpers for creating a Spark session and running independent steps on it concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Order rows grow to over 10x their Parquet size during a sort, so default-sized partitions do not fit in memory.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Concurrent writers let a task write a few output partitions without first sorting its rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
# These settings affect performance and display only; results are the same in any session.
SETTINGS = {
    **PARTITION_SIZE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A shuffled hash join avoids sorting order lines when a master is too large to broadcast but has small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Most landing files are a few kilobytes. At the default open cost of 4 MB, a task would read only 32 files.
    "spark.sql.files.openCostInBytes": str(256 * 2**10),
    # The default INT96 timestamps have no statistics, which prevents data skipping on the load timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Backfills and micro-batches rerun the same plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Logs a warning with a stack trace for every glob path, such as that of a table spanning several folders.
NOISY_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    getattr(spark._jvm, "org.apache.logging.log4j.core.config.Configurator").setLevel(
        NOISY_LOGGER, "ERROR"
    )
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already explicitly set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Small tables leave most of a cluster idle, so writing them concurrently takes only as long as the
    slowest write. If a step fails, the others finish before its error is raised.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps) - 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps[1:]
        ]
        return [steps[0](), *(future.result() for future in futures)]


def pickle_by_value(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
