"""Audit API responses for invalid pages, duplicate pages and fields that cleaning would drop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import join_lookup
from curbside.schema import FIELDS
from curbside.sources.pages import member_types, parse_bodies, record_placeholders
from curbside.storage.scratch import materialize


def describe_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``shape``, record count (``records``) and non-record element count (``skipped``)."""
    return (
        parse_bodies(pages)
        .withColumn("elements", F.coalesce(record_placeholders(), F.array()))
        .withColumn("records", F.size(F.array_compact("elements")).cast("bigint"))
        .withColumn("skipped", F.size("elements") - F.col("records"))
        .drop("document", "strictly_read", "elements")
    )


def page_health(pages: DataFrame) -> DataFrame:
    """Summarize each page, setting a duplicate's ``repeat_of`` to the run's first page with an identical body.

    Bodies are compared by SHA-256 hash to avoid shuffling them.
    """
    digest = F.unhex(F.sha2("body", 256))
    page_stats = materialize(
        describe_pages(pages.withColumn("digest", digest)).drop("body", "fetched_at")
    )
    duplicates = (
        page_stats.filter("digest IS NOT NULL")
        .groupBy("run_id", "digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_lookup(
        page_stats, duplicates, ["run_id", "digest"], spread_by="page_id", how="left"
    ).selectExpr(
        "page_id",
        "run_id",
        "shape",
        "records",
        "skipped",
        "nullif(first_page, page_id) AS repeat_of",
    )


def schema_drift(pages: DataFrame) -> DataFrame:
    """Count each run's records by top-level member and JSON type, and add the first run in which each pair appears."""
    members = (
        parse_bodies(pages)
        .select("run_id", F.explode(member_types()).alias("record"))
        .filter("record IS NOT NULL")
        .select(
            "run_id", F.posexplode_outer("record").alias("place", "member", "json_type")
        )
    )
    # Count each record once per run, via its first member. An empty record yields one row with a null member.
    member_counts = materialize(
        members.groupBy("run_id", "member", "json_type").agg(
            F.count("*").alias("records"),
            F.expr("count_if(coalesce(place, 0) = 0) AS first_members"),
        )
    )
    run_totals = member_counts.groupBy("run_id").agg(
        F.sum("first_members").alias("run_records")
    )
    return (
        member_counts.filter("member IS NOT NULL")
        .join(run_totals, "run_id")
        .drop("first_members")
        .withColumn("expected", F.col("member").isin(*FIELDS))
        .withColumn(
            "first_run_id",
            F.min("run_id").over(Window.partitionBy("member", "json_type")),
        )
    )
