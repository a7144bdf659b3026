"""Date and time expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import add_months, datediff, expr, lit, trunc

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799

# Time windows over which a forum ranks its top posts.
TIME_FILTERS = ("hour", "day", "week", "month", "year", "all")
_FILTER_HOURS = {"hour": 1, "day": 24, "week": 168}
_FILTER_MONTHS = {"month": 1, "year": 12}


def utc_day(ts_column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(cast(floor(unix_seconds({ts_column}) / 86400) AS int))"
    )


def utc_month(ts_column: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(ts_column), "month")


def format_utc_timestamp(ts_column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return expr(
        f"string(timestampadd(SECOND, unix_seconds({ts_column}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    )


def within_time_filter(ts_column: str, now: str, time_filter: str) -> Column:
    """Check whether ``ts_column`` is at most one hour, day, week, calendar month or year older than ``now``."""
    if time_filter not in TIME_FILTERS:
        raise ValueError(
            f"time_filter must be one of {TIME_FILTERS}, not {time_filter!r}"
        )
    if time_filter == "all":
        return lit(True)
    age_micros = expr(f"unix_micros({now}) - unix_micros({ts_column})")
    if time_filter in _FILTER_HOURS:
        return age_micros <= _FILTER_HOURS[time_filter] * HOUR_MICROS
    today = utc_day(now)
    return (
        age_micros
        <= datediff(today, add_months(today, -_FILTER_MONTHS[time_filter])) * DAY_MICROS
    )
