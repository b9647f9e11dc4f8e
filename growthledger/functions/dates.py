"""Calendar arithmetic and date parsing.

Timestamps are ``TIMESTAMP_NTZ`` and are never cast to a time-zone-aware type, so DST transitions
in the session time zone do not affect them.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    trunc,
    when,
)

from growthledger.functions.columns import ColumnOrName, as_column
from growthledger.functions.numbers import integer_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Stricter than Spark's casts, which also accept abbreviated or padded formats and year 0.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return a month index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_from_number(month_index: ColumnOrName) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return add_months(
        expr("DATE '2000-01-01'"), as_column(month_index) - (2000 * 12 + 1)
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return month_number(end) - month_number(start)


def in_year(date_col: ColumnOrName, year: int) -> Column:
    """Check whether the date is in ``year``, using a range predicate to allow file skipping."""
    return as_column(date_col).between(
        date(year, 1, 1).isoformat(), date(year, 12, 31).isoformat()
    )


def in_month_range(
    month: ColumnOrName, start_month: str | None, end_month: str | None
) -> Column:
    """Check whether a month start is in an inclusive ``yyyy-MM`` range; None means unbounded."""
    bounds = ((start_month or "0001-01")[:7], (end_month or "9999-12")[:7])
    return as_column(month).between(
        *(lit(f"{bound}-01").cast("date") for bound in bounds)
    )


def microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, so the result is non-negative."""
    elapsed = as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return integer_divide(elapsed, expr("INTERVAL '0.000001' SECOND"))


def whole_periods(start: ColumnOrName, end: ColumnOrName, period_micros: int) -> Column:
    """Count the complete periods of ``period_micros`` microseconds between two timestamps."""
    return integer_divide(microseconds(end) - microseconds(start), period_micros)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the 1-based day number of ``end``, counting 24-hour periods from ``start``."""
    return whole_periods(start, end, DAY) + 1


def parse_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``.

    Invalid input returns null, or fails the job if ``strict``. Null input always returns null.
    """
    return _parse(as_column(text), _DATE_PATTERN, "date", strict)


def parse_timestamp(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits.

    Invalid input returns null, or fails the job if ``strict``. Null input always returns null.
    """
    return _parse(as_column(text), _TIMESTAMP_PATTERN, "timestamp_ntz", strict)


def _parse(text: Column, pattern: str, data_type: str, strict: bool) -> Column:
    parsed = when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit(f"Unreadable {data_type}: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))
