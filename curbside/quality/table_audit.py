"""Table-level quality checks that cannot be run on a single batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.rules import (
    has_bad_borough,
    has_location,
    has_valid_borough,
    has_valid_zip,
    is_closed,
    is_open,
    matching_condition_names,
    request_date,
)
from curbside.functions.times import hours_between
from curbside.operators.calendar import fill_missing_dates
from curbside.operators.joins import join_lookup
from curbside.operators.ordering import top_n_per_group
from curbside.schema import KEY
from curbside.storage.outputs import VersionedOutput
from curbside.storage.scratch import materialize

LATE_HOURS = 48
SAMPLE_SIZE = 100


def find_violations(requests: DataFrame) -> DataFrame:
    """Return one row per request and violated rule."""
    no_coordinates = F.expr("latitude IS NULL AND longitude IS NULL")
    rules = {
        "bad_borough": has_bad_borough(),
        "bad_zip": ~has_valid_zip(),
        "closed_before_created": F.expr("closed_date < created_date"),
        "closed_without_date": is_closed() & F.expr("closed_date IS NULL"),
        "open_with_closed_date": is_open() & F.expr("closed_date IS NOT NULL"),
        "bad_coordinates": ~(no_coordinates | has_location().eqNullSafe(True)),
    }
    return requests.select(
        KEY,
        F.explode(matching_condition_names(rules)).alias("rule"),
        request_date(),
        "agency",
    )


def write_audit(requests: DataFrame, output: VersionedOutput) -> DataFrame:
    """Write ``violations`` and ``rule_counts`` as one output version, and return the violations."""
    with output.new_edition() as version:
        violations = version.write(find_violations(requests), "violations")
        version.write(violations.groupBy("rule").count(), "rule_counts")
    return violations


def measure_freshness(requests: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Return request counts and load latency for every calendar day, flagging days with no requests."""
    delay_hours = F.greatest(hours_between("created_date", "loaded_at"), F.lit(0.0))
    daily_stats = (
        requests.select(request_date(), "loaded_at", delay_hours.alias("delay"))
        .groupBy("request_date")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr(f"count_if(delay > {late_hours}) AS late_requests"),
            F.expr("avg(delay) AS mean_delay_hours"),
            F.expr("max(delay) AS max_delay_hours"),
            F.expr("max(loaded_at) AS complete_at"),
        )
    )
    return fill_missing_dates(materialize(daily_stats)).selectExpr(
        "request_date",
        "coalesce(requests, 0) AS requests",
        "requests IS NULL AS is_gap",
        "coalesce(late_requests, 0) AS late_requests",
        "mean_delay_hours",
        "max_delay_hours",
        "complete_at",
    )


def suggest_boroughs(requests: DataFrame) -> DataFrame:
    """Return the requests whose borough is missing, invalid or not the most frequent one for their ZIP code."""
    zip_window = Window.partitionBy("incident_zip")
    borough_lookup = (
        requests.filter(has_valid_zip() & has_valid_borough())
        .groupBy("incident_zip", "borough")
        .count()
        .withColumns(
            {
                "support": F.col("count") / F.sum("count").over(zip_window),
                "rank": F.row_number().over(
                    zip_window.orderBy(F.desc("count"), "borough")
                ),
            }
        )
        .filter("rank = 1")
        .selectExpr("incident_zip", "borough AS suggested_borough", "support")
    )
    issue = (
        F.when(F.col("borough").isNull(), "missing")
        .when(has_bad_borough(), "invalid")
        .when(F.expr("borough != suggested_borough"), "conflict")
    )
    # There are at most 100,000 five-digit ZIP codes, so the lookup is always small enough to broadcast.
    return (
        requests.join(F.broadcast(borough_lookup), "incident_zip", "left")
        .select(
            KEY,
            issue.alias("issue"),
            "borough",
            "incident_zip",
            "suggested_borough",
            "support",
        )
        .filter("issue IS NOT NULL")
    )


def draw_audit_sample(
    requests: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` requests per agency, each with its sampling ``weight``.

    Selects the keys with the lowest seeded hashes, so the sample doesn't depend on row order or partitioning.
    A log-scale histogram of the hashes gives a cutoff per agency, so only a few candidate rows are sorted.
    """
    hashed = requests.withColumn(
        "ticket", F.shiftrightunsigned(F.xxhash64(F.lit(seed), KEY), 1)
    )
    hashed = hashed.withColumn("magnitude", F.floor(F.log1p("ticket")))
    agency_window = Window.partitionBy("agency")
    rows_in_lower_buckets = F.sum("count").over(
        agency_window.orderBy("magnitude")
    ) - F.col("count")
    candidate_buckets = (
        hashed.groupBy("agency", "magnitude")
        .count()
        .withColumns(
            {
                "stratum_rows": F.sum("count").over(agency_window),
                "lower_tickets": rows_in_lower_buckets,
            }
        )
        .filter(F.col("lower_tickets") < size)
    )
    candidates = join_lookup(
        hashed, candidate_buckets, ["agency", "magnitude"], spread_by=KEY
    )
    return top_n_per_group(
        candidates, ["agency"], [F.col("ticket"), F.col(KEY)], size
    ).selectExpr(
        KEY,
        "agency",
        "created_date",
        "status",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {size}) AS weight",
    )
