"""Embed small numeric lookup tables as literals in a query plan."""

from __future__ import annotations

from collections.abc import Iterable
from numbers import Number

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_array(numbers: Iterable[Number], element_type: str) -> Column:
    """Build a non-empty numeric array literal. Sending one string avoids the JVM call ``lit`` makes per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
