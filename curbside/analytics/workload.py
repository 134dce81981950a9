"""Agency workload metrics: resolution times, backlog and open request aging."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.rules import is_closed, is_open, is_resolved, request_date
from curbside.functions.times import HOUR, date_literal, days_between, micros_between
from curbside.operators.calendar import latest_day, latest_created_time
from curbside.operators.ordering import summarise_values
from curbside.schema import KEY
from curbside.storage.scratch import materialize_with_metrics

AGE_BANDS = {
    "days_0_1": "age <= 1",
    "days_2_7": "age BETWEEN 2 AND 7",
    "days_8_30": "age BETWEEN 8 AND 30",
    "days_over_30": "age > 30",
}


def resolution_times(requests: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of resolution hours per agency and complaint type."""
    group_cols = ["agency", "complaint_type"]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    durations = requests.withColumn(
        "micros", F.when(is_resolved(), micros_between("created_date", "closed_date"))
    )
    hour_cols = [
        (F.col(name) / (HOUR * 1e6)).alias(f"{name}_hours")
        for name in ("mean", *quantiles)
    ]
    return summarise_values(
        durations, group_cols, "micros", quantiles, spread_by=KEY
    ).select(
        *group_cols,
        F.col("rows").alias("requests"),
        F.col("values").alias("resolved"),
        *hour_cols,
    )


def backlog_by_day(requests: DataFrame) -> DataFrame:
    """Compute each agency's opened, closed and backlog counts for every day in the table's date range.

    A closed request without a valid closing time counts as closed on its creation date. A request with a null
    status is neither open nor closed, and only extends the date range.
    """
    closing_day = F.when(
        is_closed(), F.to_date(F.greatest("closed_date", "created_date"))
    ).alias("closing_day")
    counts, date_range = materialize_with_metrics(
        requests.groupBy(
            "agency",
            request_date(),
            closing_day,
            F.expr("status IS NOT NULL AS has_status"),
        ).count(),
        F.expr("min(request_date) AS first"),
        F.expr("max(request_date) AS last"),
    )
    counts = counts.filter("has_status")
    all_dates = F.sequence(
        date_literal(date_range["first"]), date_literal(date_range["last"])
    )
    date_spine = (
        counts.select("agency").distinct().withColumn("day", F.explode(all_dates))
    )
    return (
        counts.selectExpr(
            "agency",
            "stack(2, request_date, count, 0L, closing_day, 0L, count) AS (day, opened, closed)",
        )
        .filter(F.col("day") <= date_literal(date_range["last"]))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("agency", F.col("day").alias("request_date"))
        .agg(
            F.expr("coalesce(sum(opened), 0) AS opened"),
            F.expr("coalesce(sum(closed), 0) AS closed"),
        )
        .withColumn(
            "backlog",
            F.expr(
                "sum(opened - closed) OVER (PARTITION BY agency ORDER BY request_date)"
            ),
        )
    )


def open_request_ages(requests: DataFrame) -> DataFrame:
    """Count open requests per agency and borough by age band in calendar days, and identify the oldest request."""
    return (
        requests.filter(is_open())
        .withColumn("age", F.datediff(latest_day(requests), F.to_date("created_date")))
        .groupBy("agency", "borough")
        .agg(
            F.expr("count(*) AS open_requests"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in AGE_BANDS.items()
            ],
            F.expr(
                "min_by(unique_key, struct(created_date, unique_key)) AS oldest_key"
            ),
            F.expr("max(age) AS oldest_days"),
        )
    )


def closure_curve(requests: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of each agency's requests still open, by days since creation.

    Open requests are right-censored: they count as at risk for as long as they have been observed. Excluding
    them would make every agency look faster than it is.
    """
    duration_counts = (
        requests.filter(is_resolved() | is_open())
        .withColumn(
            "followed_until",
            F.when(is_closed(), F.col("closed_date")).otherwise(
                latest_created_time(requests)
            ),
        )
        .groupBy("agency", days_between("created_date", "followed_until").alias("days"))
        .agg(F.expr("count(*) AS leaving"), F.count_if(is_closed()).alias("closed"))
    )
    agency_window = Window.partitionBy("agency")
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("leaving").over(agency_window.orderBy(F.desc("days")))
        )
        .filter("closed > 0")
        .withColumn(
            "still_open",
            F.product(F.expr("1 - closed / at_risk")).over(
                agency_window.orderBy("days")
            ),
        )
        .select("agency", "days", "at_risk", "closed", "still_open")
    )


def hour_of_week_profile(requests: DataFrame) -> DataFrame:
    """Count each agency's requests in all 168 UTC hours of the week, zero-filling empty hours. Monday is day 1."""
    hourly_counts = requests.groupBy(
        "agency", F.expr("weekday(created_date) * 24 + hour(created_date) AS slot")
    ).count()
    return (
        hourly_counts.groupBy("agency")
        .agg(
            F.expr("map_from_entries(collect_list(struct(slot, count))) AS counts"),
            F.expr("sum(count) AS total"),
        )
        .withColumn("slot", F.expr("explode(sequence(0, 167))"))
        .withColumn("requests", F.expr("coalesce(try_element_at(counts, slot), 0)"))
        .withColumn("share", F.expr("requests / total"))
        .selectExpr(
            "agency",
            "CAST(slot DIV 24 + 1 AS INT) AS weekday",
            "slot % 24 AS hour",
            "requests",
            "share",
        )
    )
