"""Arithmetic shared by the marts and reports: null-safe totals, ratios and elapsed time."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    to_date,
    trunc,
    try_divide,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0).cast("tinyint"))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null when the divisor is 0."""
    return try_divide(_as_double(dividend), _as_double(divisor))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours; negative if ``end`` is before ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional days; negative if ``end`` is before ``start``."""
    return (unix_micros(end) - unix_micros(start)) / (24 * MICROS_PER_HOUR)


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate ``timestamp`` to the first day of its ``week`` (Monday), ``month`` or ``quarter``."""
    return trunc(to_date(timestamp), period)


def to_utc_datetime(value: date | str) -> datetime:
    """Convert a date, datetime or ISO 8601 string to UTC, defaulting to midnight and the UTC zone."""
    parsed = datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(timezone.utc)


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
