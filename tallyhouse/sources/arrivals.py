"""Streaming source abstraction."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class StreamSource:
    """A ``stream`` whose micro-batches contain either new rows or references to their location.

    ``rows_of`` takes a micro-batch and a flag for whether it is the stream's first, and returns the data rows.
    """

    stream: DataFrame
    rows_of: Callable[[DataFrame, bool], DataFrame] = lambda batch, _: batch

    @classmethod
    def of(cls, source: StreamSource | DataFrame) -> StreamSource:
        """Wrap a streaming DataFrame of data rows, or return an existing ``StreamSource`` unchanged."""
        return cls(source) if isinstance(source, DataFrame) else source
