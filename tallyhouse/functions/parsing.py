"""Parse dates and amounts from source strings. Malformed values return null and never fail a job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

DAY_MONTH_YEAR_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d\d\d\d\z"
SIMPLE_AMOUNT_PATTERN = r"\A-?\d{1,15}+(?:\.\d*+)?\z"
GENERAL_AMOUNT_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a d/M/yyyy string as a date.

    The parts are reordered and cast, which is faster than a date formatter and does not depend on the
    session's time parser policy.
    """
    text = as_column(text)
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    return F.when(
        text.rlike(DAY_MONTH_YEAR_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a finite decimal string as a double, rounded to cents (half away from zero).

    The decimal value is rounded rather than its binary approximation, so '1.005' gives 1.01. A sign, an
    exponent and surrounding whitespace are allowed; currency symbols, commas and words are not.
    """
    text = as_column(text)
    rounded = text.try_cast("decimal(18,2)").cast("double")
    unrounded = text.try_cast("double")
    magnitude = F.abs(unrounded)
    # Handle extreme exponents as doubles: casting them to decimal overflows or takes unbounded time.
    fallback = (
        F.when(magnitude < 0.001, 0.0)
        .when(magnitude < 1e15, rounded)
        .when(magnitude < math.inf, unrounded)
    )
    return F.when(text.rlike(SIMPLE_AMOUNT_PATTERN), rounded).when(
        text.rlike(GENERAL_AMOUNT_PATTERN), fallback
    )


def is_malformed_date(text: ColumnOrName) -> Column:
    """Return true for non-null values that cannot be parsed as a date."""
    return F.isnotnull(text) & F.isnull(parse_date(text))


def is_malformed_amount(text: ColumnOrName) -> Column:
    """Return true for non-null values that cannot be parsed as an amount."""
    return F.isnotnull(text) & F.isnull(parse_amount(text))


def is_finite(number: ColumnOrName) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf
