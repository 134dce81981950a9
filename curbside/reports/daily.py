"""The five daily reports.

The report date is the date of the table's latest request, not the system date. Labels are compared
exactly as stored, and ties are broken by ascending label so that the results are deterministic.

The reports take pre-aggregated counts: rows with a ``request_date``, the ``LABEL_COLUMNS`` and a ``count``.
This lets them share one aggregation of the table when they are published together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import request_date, status_counts

REPORT_DAYS = 7
TOP_N = 10
LABEL_COLUMNS = ("complaint_type", "agency_name", "borough", "status")


def tally(requests: DataFrame) -> DataFrame:
    """Count requests by date and all label columns, as a shared input for several reports."""
    return requests.groupBy(request_date(), *LABEL_COLUMNS).count()


def with_unit_count(requests: DataFrame) -> DataFrame:
    """Give each request a ``count`` of 1, as input for a single report that does its own aggregation."""
    return requests.select(request_date(), *LABEL_COLUMNS, F.expr("1L AS count"))


def order_by_count_desc(label_col: str) -> list[Column]:
    """Return the top-N sort order: count descending, then label ascending with nulls first."""
    return [F.desc("count"), F.asc_nulls_first(label_col)]


def daily_metrics(counts: DataFrame) -> DataFrame:
    """Return the total, closed and open counts for each day that has requests."""
    return counts.groupBy("request_date").agg(*status_counts(weight="count"))


def latest_metrics(counts: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Return the metrics for the latest days that have requests, newest first; empty days are skipped."""
    return daily_metrics(counts).orderBy(F.desc("request_date")).limit(days)


def top_complaints(day_counts: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the most frequent complaint types in one day's counts, treating null as its own type."""
    return (
        _sum_counts(day_counts, "complaint_type")
        .orderBy(order_by_count_desc("complaint_type"))
        .limit(limit)
    )


def top_agencies(day_counts: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the agencies with the most requests in one day's counts, excluding null agency names."""
    agency_counts = day_counts.filter("agency_name IS NOT NULL")
    return (
        _sum_counts(agency_counts, "agency_name")
        .orderBy(order_by_count_desc("agency_name"))
        .limit(limit)
    )


def borough_trends(week: DataFrame) -> DataFrame:
    """Count requests per day and borough, excluding null boroughs."""
    return _sum_counts(week.filter("borough IS NOT NULL"), "request_date", "borough")


def status_trends(week: DataFrame) -> DataFrame:
    """Count requests per day and status, including null statuses so that the counts sum to the daily total."""
    return _sum_counts(week, "request_date", "status")


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.expr("sum(count) AS count"))
