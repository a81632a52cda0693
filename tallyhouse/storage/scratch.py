"""Scratch storage for the running application's intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import TemporaryFolder, escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under the cluster's shared checkpoint directory.

    The checkpoint directory must be configured unless the session runs in local mode.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.gettempdir()
    return TemporaryFolder(spark, checkpoint_dir)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back. The files remain until the application exits.

    This truncates the lineage and survives executor loss. Storing it as Parquet also enables column
    pruning on later reads and gives the planner accurate size statistics.
    """
    return _write_and_reload(scratch_folder(frame.sparkSession), frame)


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    folder = scratch_folder(frame.sparkSession)
    try:
        yield _write_and_reload(folder, frame)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints each iteration of a loop like :func:`materialize`, then deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, scratch_folder(frame.sparkSession)
        checkpointed_df = _write_and_reload(self._folder, frame)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Spark recomputes any lost cache blocks."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_reload(folder: TemporaryFolder, frame: DataFrame) -> DataFrame:
    location = f"{folder.uri}/rows"
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(location))
