"""Request volume trends: dashboard rollups, week-over-week changes and spike detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.rules import request_date, status_counts
from curbside.functions.times import date_literal
from curbside.operators.calendar import filter_last_days, latest_day
from curbside.operators.ordering import top_n_per_group
from curbside.storage.scratch import materialize_with_metrics

MOVERS_PER_BOROUGH = 5
BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3
SPIKE_MIN_REQUESTS = 5


def volume_rollup(requests: DataFrame) -> DataFrame:
    """Roll up volume and status counts from month, borough and type (level 3) to the grand total (level 0)."""
    dimensions = ["month_start", "borough", "complaint_type"]
    count_cols = ["total_requests", "closed_requests", "open_requests"]
    # Pre-aggregate at the finest grain so that the rollup doesn't replicate every request once per level.
    base_counts = (
        requests.withColumn("month_start", F.trunc("created_date", "month"))
        .groupBy(*dimensions)
        .agg(*status_counts())
    )
    return (
        base_counts.rollup(*dimensions)
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS level"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
        .select("level", *dimensions, *count_cols)
    )


def weekly_movers(requests: DataFrame, limit: int = MOVERS_PER_BOROUGH) -> DataFrame:
    """Return each borough's top complaint types by absolute change between the last seven days and the prior seven."""
    changes = (
        filter_last_days(requests, 14)
        .filter("borough IS NOT NULL")
        .withColumn(
            "is_recent", F.datediff(latest_day(requests), F.to_date("created_date")) < 7
        )
        .groupBy("borough", "complaint_type")
        .agg(
            F.expr("count_if(is_recent) AS this_week"),
            F.expr("count_if(NOT is_recent) AS last_week"),
        )
        .withColumn("change", F.expr("this_week - last_week"))
        .filter("change != 0")
    )
    return (
        top_n_per_group(
            changes,
            ["borough"],
            [F.abs("change").desc(), F.asc_nulls_first("complaint_type")],
            limit,
        )
        .select("borough", "rank", "complaint_type", "this_week", "last_week", "change")
        .withColumn("change_ratio", F.try_divide("change", "last_week"))
    )


def detect_volume_spikes(requests: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Find the days on which a complaint type's volume is more than three standard deviations above its trailing mean.

    The inequality is rearranged into integer arithmetic, so counts at the threshold are compared without rounding error.
    Days with no requests contribute nothing to the sums, which is equivalent to zero-filling them.
    """
    daily_counts, metrics = materialize_with_metrics(
        requests.groupBy("complaint_type", request_date()).count(),
        F.expr("min(request_date) AS first_day"),
    )
    baseline = (
        Window.partitionBy("complaint_type")
        .orderBy(F.unix_date("request_date"))
        .rangeBetween(-days, -1)
    )
    count = F.col("count").cast("decimal(15, 0)")
    return (
        daily_counts.withColumns(
            {
                "total": F.sum(count).over(baseline),
                "squares": F.sum(count * count).over(baseline),
            }
        )
        .withColumn("total", F.expr("CAST(coalesce(total, 0) AS DECIMAL(17, 0))"))
        .withColumn("excess", days * count - F.col("total"))
        .withColumn("spread", F.expr(f"{days} * coalesce(squares, 0) - total * total"))
        .filter(F.datediff("request_date", date_literal(metrics["first_day"])) >= days)
        .filter(
            f"count >= {SPIKE_MIN_REQUESTS} AND excess > 0 AND excess * excess > {SPIKE_DEVIATIONS**2} * spread"
        )
        .selectExpr(
            "complaint_type",
            "request_date",
            "count",
            f"CAST(total AS DOUBLE) / {days} AS baseline_mean",
            f"sqrt(spread) / {days} AS baseline_sd",
        )
    )
