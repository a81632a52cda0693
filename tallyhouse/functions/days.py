"""Helpers for load timestamps and batch days. A batch day is a UTC date, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.feeds import LOAD_TIMESTAMP_COLUMN
from tallyhouse.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def batch_day(stamp: ColumnOrName = LOAD_TIMESTAMP_COLUMN) -> Column:
    """Return the UTC date of a load timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(stamp) / SECONDS_PER_DAY).cast("int")
    )


def loaded_before(day: date) -> Column:
    """Match rows loaded before ``day``. Compares the timestamp directly to allow Parquet predicate pushdown."""
    return F.col(LOAD_TIMESTAMP_COLUMN) < F.lit(
        datetime.combine(day, time.min, timezone.utc)
    )


def loaded_between(first_day: date | None, last_day: date | None) -> Column:
    """Match rows in an inclusive range of batch days. None leaves that end unbounded."""
    start_condition = ~loaded_before(first_day) if first_day else F.lit(True)
    end_condition = (
        loaded_before(last_day + timedelta(days=1)) if last_day else F.lit(True)
    )
    return start_condition & end_condition


def loaded_on(day: date) -> Column:
    """Match rows loaded on the given batch day."""
    return loaded_between(day, day)


def whole_seconds(instant: ColumnOrName) -> Column:
    return F.timestamp_seconds(F.unix_seconds(instant))


def start_of_hour(stamp: ColumnOrName = LOAD_TIMESTAMP_COLUMN) -> Column:
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(stamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def start_of_day(day: ColumnOrName) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def end_of_day_column(day: ColumnOrName) -> Column:
    """Return :func:`end_of_day` as a column expression."""
    return F.timestamp_seconds(
        F.unix_seconds(start_of_day(day)) + (SECONDS_PER_DAY - 1)
    )


def end_of_day(day: date) -> datetime:
    """Return the last second of a batch day, used as the run time when backfilling that day."""
    return datetime.combine(day, time(23, 59, 59), timezone.utc)


def normalize_run_time(run_time: datetime | None = None) -> datetime:
    """Convert a run time to UTC, truncated to seconds. Defaults to now; naive datetimes are treated as UTC."""
    run_time = run_time or datetime.now(timezone.utc)
    return run_time.replace(
        microsecond=0, tzinfo=run_time.tzinfo or timezone.utc
    ).astimezone(timezone.utc)


def month_number(day: ColumnOrName) -> Column:
    """Return the number of calendar months since January 1970, for month arithmetic and sequences."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), as_column(month_index))
