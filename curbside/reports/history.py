"""The daily reports backfilled for every day of the table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.calendar import fill_missing_dates
from curbside.reports.charts import build_top_n_reports
from curbside.reports.daily import TOP_N, with_unit_count, daily_metrics
from curbside.storage.scratch import materialize


def metrics_history(requests: DataFrame) -> DataFrame:
    """Return the metrics for every calendar day, with a rolling 7-day total and the week-over-week change."""
    metrics = fill_missing_dates(
        materialize(daily_metrics(with_unit_count(requests)))
    ).fillna(0)
    # There is one row per calendar day, so this unpartitioned window stays small regardless of request volume.
    date_window = Window.orderBy("request_date")
    return metrics.withColumns(
        {
            "closed_share": F.try_divide("closed_requests", "total_requests"),
            "week_requests": F.sum("total_requests").over(
                date_window.rowsBetween(-6, 0)
            ),
            "week_change": F.col("total_requests")
            - F.lag("total_requests", 7).over(date_window),
        }
    )


def top_ten_history(requests: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return both top-N reports for every day, with each entry's rank on the previous calendar day."""
    previous_day_window = (
        Window.partitionBy("report", "label")
        .orderBy(F.unix_date("request_date"))
        .rangeBetween(-1, -1)
    )
    return build_top_n_reports(
        with_unit_count(requests), per=["request_date"], limit=limit
    ).select(
        "report",
        "request_date",
        "rank",
        "label",
        "count",
        F.max("rank").over(previous_day_window).alias("previous_rank"),
    )
