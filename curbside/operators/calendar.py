"""Date range helpers for the requests table."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.times import date_literal, time_literal
from curbside.schema import DAY_COLUMN


def latest_created_time(requests: DataFrame) -> Column:
    """Return the latest creation time as a scalar subquery, for use as the table's as-of time."""
    return requests.selectExpr("max(created_date)").scalar()


def latest_day(requests: DataFrame) -> Column:
    """Return the date of the latest request as a scalar subquery."""
    return requests.selectExpr("to_date(max(created_date))").scalar()


def filter_last_days(requests: DataFrame, days: int) -> DataFrame:
    """Return the requests from the latest day and the ``days - 1`` calendar days before it.

    This filter does not prune the scan. To avoid reading earlier days, apply ``filter_since_day`` first.
    """
    cutoff_df = requests.selectExpr(
        f"CAST(date_sub(to_date(max(created_date)), {days - 1}) AS TIMESTAMP_NTZ)"
    )
    return requests.filter(F.col("created_date") >= cutoff_df.scalar())


def filter_since_day(requests: DataFrame, start_day: date | None) -> DataFrame:
    """Return the requests created on or after ``start_day``, or all requests if it is None.

    Partition and row group pruning apply only if the DataFrame has a ``created_day`` column.
    """
    if start_day is None:
        return requests
    if DAY_COLUMN in requests.columns:
        return requests.filter(F.col(DAY_COLUMN) >= date_literal(start_day))
    return requests.filter(
        F.col("created_date") >= time_literal(datetime.combine(start_day, time.min))
    )


def candidate_start_days(
    expected_days: Sequence[date], num_days: int
) -> Iterator[date | None]:
    """Yield progressively earlier start days for finding the latest ``num_days`` non-empty days, then None (no bound).

    The first candidate is sufficient unless some of the sorted ``expected_days`` have no requests.
    """
    while num_days <= len(expected_days):
        yield expected_days[-num_days]
        num_days *= 4
    yield None


def fill_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each ``request_date`` that is missing between the earliest and the latest."""
    date_spine = daily_df.selectExpr(
        "explode(sequence(min(request_date), max(request_date))) AS request_date"
    )
    return date_spine.join(daily_df, "request_date", "left")
