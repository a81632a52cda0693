"""Deterministic monetary sums that do not depend on row order.

Amounts are doubles rounded to cents. Summing them directly accumulates floating-point error that varies
with partitioning. Doubles represent integers exactly up to 2**53, so sums are computed in cents.
This is exact as long as the resulting double has cent precision, cannot overflow the way a
decimal does, and keeps the aggregation on primitive types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    return F.rint(as_column(amount) * 100)


def from_cents(cents: ColumnOrName) -> Column:
    return as_column(cents) / 100


def sum_cents(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in cents, for subtotals that will be aggregated further."""
    return F.sum(to_cents(amount))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return from_cents(sum_cents(amount))


def null_to_zero(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))
