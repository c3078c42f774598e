"""Helpers for packed ``yyyyMMdd`` integer dates and date differences relative to the as-of date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    floor,
    last_day,
    lit,
    make_date,
    when,
)

# Reference date for date differences, month length for tenure, and fill value for null dates.
AS_OF = date(2017, 3, 31)
DAYS_PER_MONTH = 30
MISSING_DATE_DIFF = -1

# 0001-01-01 and 9999-12-31 as yyyyMMdd integers.
FIRST_DAY, LAST_DAY = 10101, 99991231


def pack_date(day: date) -> int:
    """Encode a date as a ``yyyyMMdd`` integer. The encoding preserves chronological order."""
    return day.year * 10000 + day.month * 100 + day.day


def decode_date(packed: Column, fallback: date | None = None) -> Column:
    """Decode a ``yyyyMMdd`` integer to a date, returning ``fallback`` if it is null or invalid.

    Uses arithmetic only, and validates the input so that ``make_date`` never raises.
    """
    year = floor(packed / 10000)
    month = floor(packed / 100) % 100
    day = (packed % 100).cast("int")
    first_of_month = make_date(year, month, lit(1))
    date_in_month = when(
        day.between(1, F.day(last_day(first_of_month))),
        date_add(first_of_month, day - 1),
    )
    decoded = when(
        packed.between(FIRST_DAY, LAST_DAY) & month.between(1, 12), date_in_month
    )
    return decoded if fallback is None else coalesce(decoded, lit(fallback))


def is_valid_date(packed: Column) -> Column:
    """Return whether a ``yyyyMMdd`` integer is a valid calendar date. Null input returns false."""
    return decode_date(packed).isNotNull()


def days_before(
    day: Column, as_of: date = AS_OF, missing: int | None = MISSING_DATE_DIFF
) -> Column:
    """Return the number of days from ``day`` to ``as_of``, negative if ``day`` is later."""
    return _fill_missing_diff(datediff(lit(as_of), day), missing)


def days_after(
    day: Column, as_of: date = AS_OF, missing: int | None = MISSING_DATE_DIFF
) -> Column:
    """Return the number of days from ``as_of`` to ``day``, negative if ``day`` is earlier."""
    return _fill_missing_diff(datediff(day, lit(as_of)), missing)


def months_before(
    day: Column, as_of: date = AS_OF, missing: int | None = MISSING_DATE_DIFF
) -> Column:
    """Return the number of 30-day periods from ``day`` to ``as_of``, floored, so the day after ``as_of`` gives -1."""
    return _fill_missing_diff(
        floor(datediff(lit(as_of), day) / DAYS_PER_MONTH), missing
    )


def _fill_missing_diff(diff: Column, missing: int | None) -> Column:
    return coalesce(diff, lit(missing)).cast("bigint")
