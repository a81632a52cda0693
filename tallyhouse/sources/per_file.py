"""Applies a Python function to each file's content on the executors, using an Arrow UDF."""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.session import pickle_by_value, set_defaults

# Limit worker memory: a default batch has up to 64 MB of files, and the files and their cells are copied several times.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


def map_files(
    func: Callable[..., Any], return_type: pa.DataType, content: Column, *args: Any
) -> Column:
    """Apply ``func(content, *args)`` to each file in Arrow batches. Null content is treated as empty."""
    set_defaults(SparkSession.active(), SMALL_BATCH_SETTINGS)
    func = pickle_by_value(func)

    def read_file(data: bytes) -> pa.Array:
        # Pause garbage collection: a large file creates millions of small objects that it would scan repeatedly.
        gc.disable()
        try:
            return pa.array([func(data, *args)], return_type)
        finally:
            gc.enable()

    def read_batch(batch):
        return pa.concat_arrays(
            [read_file(file_content.as_py() or b"") for file_content in batch]
        )

    # Mark the UDF non-deterministic so the optimizer does not decode a file again for each filter on the result.
    return F.arrow_udf(read_batch, from_arrow_type(return_type)).asNondeterministic()(
        content
    )
