"""Aggregates over the full request history, computed from compact, mergeable summaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import has_location, is_resolved
from curbside.functions.times import date_literal, hours_between

# 2^14 HyperLogLog registers give a standard error of 0.8%.
ADDRESS_SKETCH_BITS = 14
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)
FREQUENT_ONE_IN = 1_000


def build_address_sketches(requests: DataFrame) -> DataFrame:
    """Count geolocated requests and build a HyperLogLog sketch of their addresses, per borough and week."""
    return (
        requests.filter(has_location())
        .groupBy("borough", F.trunc("created_date", "week").alias("week_start"))
        .agg(
            F.expr("count(*) AS requests"),
            F.hll_sketch_agg(
                F.xxhash64("latitude", "longitude"), ADDRESS_SKETCH_BITS
            ).alias("sketch"),
        )
    )


def estimate_addresses(
    sketches: DataFrame, first_week: date = date.min, last_week: date = date.max
) -> DataFrame:
    """Estimate distinct addresses in a week range: per borough and week (level 2), per borough (1) and overall (0)."""
    return (
        sketches.filter(
            F.col("week_start").between(
                date_literal(first_week), date_literal(last_week)
            )
        )
        .rollup("borough", "week_start")
        .agg(
            F.expr("2 - bit_count(grouping_id()) AS level"),
            F.expr("sum(requests) AS requests"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(requests)) AS addresses"
            ),
        )
        .select("level", "borough", "week_start", "requests", "addresses")
    )


def estimate_resolution_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of resolution time in hours per agency and month, in a single pass without sorting."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        hours_between("created_date", "closed_date"), quantiles, PERCENTILE_ACCURACY
    )
    hours_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        requests.filter(is_resolved())
        .groupBy("agency", F.trunc("created_date", "month").alias("month_start"))
        .agg(F.count("*").alias("resolved"), estimates.alias("estimates"))
        .select("*", F.explode(hours_by_percentile).alias("percentile", "hours"))
        .select("agency", "month_start", "percentile", "resolved", "hours")
    )


def find_frequent_complaints(
    requests: DataFrame, inverse_support: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Return the (ZIP code, complaint type) pairs that account for at least ``1 / inverse_support`` of requests.

    The pairs have low cardinality relative to the requests, so an exact count shuffles no more data than
    frequent-item sketches would, while avoiding both a single-task merge and approximation error.
    """
    pair_counts = (
        requests.filter("incident_zip IS NOT NULL AND complaint_type IS NOT NULL")
        .groupBy("incident_zip", "complaint_type")
        .agg(F.expr("count(*) AS requests"))
    )
    total = pair_counts.agg(F.sum("requests")).scalar()
    return pair_counts.withColumn("total_requests", total).filter(
        f"requests * {inverse_support} >= total_requests"
    )
