"""Turning the headers of delivered files into column names: 'Sub-Category' becomes 'sub_category'."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.cleaning import ascii_lower

# Each matching character is replaced with one underscore. The patterns behave the same in Python and Spark.
PUNCTUATION_PATTERN = r'[ \t\n,\-./:;{}()="]'
PUNCTUATION_AND_DIGITS_PATTERN = r'[ \t\n,\-./:;{}()="0-9]'


def standard_name(header: ColumnOrName, *, keep_digits: bool = False) -> Column:
    """Return the standardized column name for a header stored as a column value."""
    # Spark's first Unicode lowercasing in each JVM takes seconds to build case tables, so skip it for ASCII headers.
    lowered = F.when(
        F.octet_length(header) == F.length(header), ascii_lower(header)
    ).otherwise(F.lower(header))
    return F.regexp_replace(lowered, _get_replace_pattern(keep_digits), "_")


def standardize_columns(df: DataFrame, *, keep_digits: bool = False) -> DataFrame:
    """Rename all columns by the :func:`standard_name` rule, raising ValueError if the new names collide."""
    names = [
        re.sub(_get_replace_pattern(keep_digits), "_", header.lower())
        for header in df.columns
    ]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several headers share the standard names {duplicates}")
    return df.toDF(*names)


def _get_replace_pattern(keep_digits: bool) -> str:
    return PUNCTUATION_PATTERN if keep_digits else PUNCTUATION_AND_DIGITS_PATTERN
