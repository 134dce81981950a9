"""Arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``TIMESTAMP_NTZ`` through the session
time zone, which shifts timestamps that fall in a daylight-saving gap. These helpers use only
timezone-independent Spark operations. Their arguments are column names or SQL expressions.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 24 * HOUR

# The minimum timestamp, so offsets from it are never negative and truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def subtract_clamped(dt: datetime, delta: timedelta) -> datetime:
    """Return ``dt - delta`` as naive UTC, clamped to ``datetime.min``."""
    return as_utc(dt) - min(delta, as_utc(dt) - datetime.min)


def week_start_date(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def time_literal(dt: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret it in the Python process's local time zone."""
    if dt is None:
        return F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat(' ')}'")


def date_literal(day: date | None) -> Column:
    """Build a ``DATE`` literal, or a typed null for None."""
    return F.expr(f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS DATE)")


def period_number(timestamp: str, seconds: int = 1) -> Column:
    """Return the index of a timestamp's fixed-length period; hours and days align with clock boundaries."""
    return F.expr(f"CAST(({timestamp}) - {_ORIGIN} AS BIGINT) DIV {seconds}")


def period_start(period_index: str, seconds: int = 1) -> Column:
    """Return the start timestamp of a period; the inverse of ``period_number``."""
    return F.expr(f"{_ORIGIN} + CAST(({period_index}) * {seconds} AS INTERVAL SECOND)")


def floor_time(timestamp: str, seconds: int = 1) -> Column:
    """Truncate a timestamp to the second, or to the start of a longer period."""
    return period_start(
        f"CAST(({timestamp}) - {_ORIGIN} AS BIGINT) DIV {seconds}", seconds
    )


def hours_between(start: str, end: str) -> Column:
    """Return the signed duration in fractional hours."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE) / {HOUR}")


def micros_between(start: str, end: str) -> Column:
    """Return the exact signed duration in microseconds."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)")


def days_between(start: str, end: str) -> Column:
    """Return the number of full 24-hour periods in a non-negative duration."""
    return F.expr(f"CAST(CAST({end} - {start} AS BIGINT) DIV {DAY} AS INT)")


def format_iso_seconds(timestamp: str, separator: str = "T") -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, dropping fractional seconds."""
    return F.expr(
        f"replace(substring_index(CAST({timestamp} AS STRING), '.', 1), ' ', '{separator}')"
    )


def format_iso_with_offset(timestamp: str) -> Column:
    """Format a timestamp as ISO 8601 with a ``+00:00`` offset, including six-digit microseconds if non-zero."""
    fraction = f"rpad(split_part(CAST({timestamp} AS STRING), '.', 2), 6, '0')"
    return F.concat(
        format_iso_seconds(timestamp),
        F.expr(f"concat(replace(concat('.', {fraction}), '.000000', ''), '+00:00')"),
    )
