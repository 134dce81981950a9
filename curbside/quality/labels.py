"""Detect label inconsistencies that fragment report groups: name conflicts, spelling variants and category drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import ascii_lower
from curbside.storage.scratch import materialize

DRIFT_FIELDS = ("complaint_type", "agency", "borough")


def find_name_conflicts(requests: DataFrame) -> DataFrame:
    """For agency codes with multiple names, return each name, its share of requests and the most frequent name."""
    name_counts = materialize(
        requests.filter("agency IS NOT NULL AND agency_name IS NOT NULL")
        .groupBy("agency", "agency_name")
        .agg(F.expr("count(*) AS requests"), F.expr("max(created_date) AS last_seen"))
    )
    conflicting_codes = (
        name_counts.groupBy("agency")
        .agg(
            F.expr("count(*) AS names"),
            F.expr("sum(requests) AS code_requests"),
            F.expr("min_by(agency_name, struct(-requests, agency_name)) AS main_name"),
        )
        .filter("names > 1")
    )
    return name_counts.join(conflicting_codes, "agency").selectExpr(
        "agency",
        "agency_name",
        "requests",
        "requests / code_requests AS share",
        "main_name",
        "last_seen",
    )


def map_label_variants(requests: DataFrame) -> DataFrame:
    """Map each complaint type to the most frequent label within one edit, ignoring case and repeated spaces.

    To avoid pairwise comparison, each normalized label is expanded into *patterns*, with a wildcard
    replacing one character or inserted at one position. Two labels are within one edit if and only if
    they share a pattern, so two aggregations find the most frequent neighbor. Digits are never
    replaced by a wildcard, which keeps "Route 12" distinct from "Route 13".
    """
    labels = materialize(
        requests.filter("complaint_type != ''")
        .groupBy("complaint_type")
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "folded", F.regexp_replace(ascii_lower("complaint_type"), " +", " ")
        )
        .withColumn("form", _digest("folded"))
    )
    # The minimum struct is the most frequent label, with ties broken lexicographically.
    most_frequent = F.expr(
        "min(struct(-requests AS rarity, complaint_type AS label)) AS best"
    )
    patterns = _wildcard_patterns(labels.groupBy("form", "folded").agg(most_frequent))
    best_per_pattern = patterns.groupBy("place", "rest").agg(
        F.min("best").alias("usual")
    )
    canonical_labels = (
        patterns.join(best_per_pattern, ["place", "rest"])
        .groupBy("form")
        .agg(F.min("usual").alias("usual"))
    )
    return labels.join(canonical_labels, "form").selectExpr(
        "complaint_type",
        "requests",
        "usual.label AS usual_label",
        "-usual.rarity AS usual_requests",
    )


def measure_mix_drift(
    requests: DataFrame, fields: Sequence[str] = DRIFT_FIELDS
) -> DataFrame:
    """Compute the total variation distance between each field's value distributions in consecutive weeks."""
    counts = (
        requests.select(F.trunc("created_date", "week").alias("week"), *fields)
        .unpivot("week", list(fields), "field_name", "value")
        .groupBy("field_name", "value", "week")
        .count()
    )
    # Emit each count twice: as the current count for its own week and as the previous count for the next week.
    stack_expr = (
        "stack(2, week, count, 0L, week + 7, 0L, count) AS (week_start, now, before)"
    )
    paired_counts = materialize(
        counts.selectExpr("field_name", "value", stack_expr)
        .groupBy("field_name", "week_start", "value")
        .agg(F.expr("sum(now) AS now"), F.expr("sum(before) AS before"))
    )
    weekly_totals = (
        paired_counts.groupBy("field_name", "week_start")
        .agg(F.expr("sum(now) AS requests"), F.expr("sum(before) AS requests_before"))
        .filter("requests > 0 AND requests_before > 0")
    )
    # The totals have one row per field and calendar week, so they are small enough to broadcast.
    return (
        paired_counts.join(F.broadcast(weekly_totals), ["field_name", "week_start"])
        .groupBy("field_name", "week_start", "requests")
        .agg(
            F.expr(
                "least(sum(abs(now / requests - before / requests_before)) / 2, 1D) AS drift"
            ),
            F.expr("count_if(before = 0) AS new_values"),
            F.expr("count_if(now = 0) AS lost_values"),
        )
    )


def _wildcard_patterns(normalized_labels: DataFrame) -> DataFrame:
    """Expand labels into patterns: the wildcard position (``place``) and a hash of the remaining text (``rest``)."""
    return (
        normalized_labels.withColumn(
            "place", F.expr("explode(sequence(0, length(folded)))")
        )
        .withColumn("replaced", F.expr("explode(array(0, 1))"))
        .filter("replaced = 0 OR substr(folded, place + 1, 1) RLIKE '[^0-9]'")
        .withColumn(
            "rest",
            _digest(
                "concat(left(folded, place), substr(folded, place + 1 + replaced))"
            ),
        )
        .select("form", "best", "place", "rest")
    )


def _digest(sql_expr: str) -> Column:
    """Hash a string expression to a fixed-size key, so a long label's many patterns do not inflate the shuffle."""
    return F.expr(f"unhex(sha2({sql_expr}, 256))")
