"""Reshape report data for charting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.ordering import top_n_per_group
from curbside.reports.daily import TOP_N, order_by_count_desc

TOP_N_REPORTS = ("top_complaints", "top_agencies")


def build_top_n_reports(
    counts: DataFrame, per: Sequence[str] = (), limit: int = TOP_N
) -> DataFrame:
    """Build both top-N reports in one pass, with columns ``report``, ``label``, ``count`` and ``rank``."""
    label_counts = (
        counts.selectExpr(
            *per,
            "count",
            "complaint_type AS top_complaints",
            "agency_name AS top_agencies"
        )
        .unpivot([*per, "count"], TOP_N_REPORTS, "report", "label")
        .filter("report = 'top_complaints' OR label IS NOT NULL")
        .groupBy("report", *per, "label")
        .agg(F.sum("count").alias("count"))
    )
    return top_n_per_group(
        label_counts, ["report", *per], order_by_count_desc("label"), limit
    )


def ranked_bars(top_n_reports: DataFrame) -> DataFrame:
    """Number each top-N report's bars by ascending count, the bottom-to-top order of a horizontal bar chart."""
    position = F.row_number().over(
        Window.partitionBy("report").orderBy("count", "label")
    )
    return top_n_reports.select(
        F.col("report").alias("chart"), position.alias("position"), "label", "count"
    )


def borough_series(trends: DataFrame) -> DataFrame:
    """Return one time series per borough from a week's trends, as parallel arrays of sorted dates and counts."""
    points = trends.groupBy("borough").agg(
        F.expr("sort_array(collect_list(struct(request_date, count))) AS points")
    )
    return points.selectExpr(
        "borough", "points.request_date AS request_dates", "points.count AS counts"
    )


def status_matrix(trends: DataFrame) -> DataFrame:
    """Return a zero-filled date-by-status grid of a week's trends, with cumulative counts for a stacked chart."""
    # Both uses of this DataFrame need the counts, so Spark computes them only once.
    valid_trends = trends.filter("status IS NOT NULL AND count > 0")
    dates = valid_trends.agg(F.collect_set("request_date")).scalar()
    cumulative_window = Window.partitionBy("request_date").orderBy("status")
    return (
        valid_trends.groupBy("status")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(request_date, count))) AS counts"
            )
        )
        .withColumn("request_date", F.explode(dates))
        .selectExpr(
            "request_date",
            "status",
            "coalesce(try_element_at(counts, request_date), 0) AS count",
        )
        .withColumn("stacked_count", F.sum("count").over(cumulative_window))
    )
