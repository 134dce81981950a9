"""Measure what a creation-time cursor misses: late-arriving requests and updates to older ones.

The staged batches are treated as everything available from the source in each run, whether or not it was fetched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.changes.versions import (
    content_struct,
    get_matching_stored_rows,
    with_previous_content,
)
from curbside.functions.rules import request_date, status_counts
from curbside.functions.times import floor_time
from curbside.operators.calendar import latest_created_time
from curbside.operators.joins import join_lookup
from curbside.schema import KEY

LOOKBACK_DAYS = (0, 1, 3, 7, 14, 30)


def compute_run_cursors(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute each run's cursor: the latest creation time seen before it, floored to the second, or null if none."""
    # One row per run, so this unpartitioned window stays small regardless of request volume.
    prior_runs_window = Window.orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        staged.groupBy("run_id")
        .agg(F.max("created_date").alias("newest"))
        .withColumn(
            "known",
            F.greatest(
                F.max("newest").over(prior_runs_window), latest_created_time(requests)
            ),
        )
        .select("run_id", floor_time("known").alias("cursor"))
    )


def find_missed_requests(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Find the requests that a cursor-based incremental load leaves absent or stale, compared with a full load."""
    staged_with_cursor = join_lookup(
        staged, compute_run_cursors(requests, staged), ["run_id"], spread_by=KEY
    )
    # Stored rows have a null run_id and cursor, so they always count as loaded and any run takes precedence.
    return (
        staged_with_cursor.unionByName(
            get_matching_stored_rows(staged, requests), allowMissingColumns=True
        )
        .select(
            KEY,
            "run_id",
            content_struct(),
            F.expr("cursor IS NULL OR created_date > cursor AS is_loaded"),
        )
        .groupBy(KEY)
        .agg(
            F.expr("max(run_id) AS last_run_id"),
            F.expr("max_by(content, struct(run_id)) AS latest"),
            F.expr(
                "max_by(content, struct(run_id)) FILTER (WHERE is_loaded) AS loaded"
            ),
        )
        .filter("NOT latest <=> loaded")
        .selectExpr(
            KEY,
            "IF(loaded IS NULL, 'absent', 'stale') AS problem",
            "last_run_id",
            "latest.status AS source_status",
            "loaded.status AS loaded_status",
        )
    )


def measure_lookbacks(
    requests: DataFrame, staged: DataFrame, lookbacks: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Count the rows fetched, and the inserts and updates captured or missed, for each run and lookback window."""
    versions = with_previous_content(requests, staged)
    return (
        join_lookup(
            versions, compute_run_cursors(requests, staged), ["run_id"], spread_by=KEY
        )
        .selectExpr(
            "run_id",
            "cursor",
            "content.created_date",
            "NOT content <=> previous AS is_news",
        )
        .withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
        .withColumn(
            "pulled",
            F.expr(
                "cursor IS NULL OR created_date > cursor - make_dt_interval(lookback_days)"
            ),
        )
        .groupBy("run_id", "lookback_days")
        .agg(
            F.expr("count_if(pulled) AS pulled_rows"),
            F.expr("count_if(is_news AND pulled) AS caught_news"),
            F.expr("count_if(is_news AND NOT pulled) AS missed_news"),
        )
    )


def measure_open_coverage(requests: DataFrame) -> DataFrame:
    """Measure the cost of keeping open requests up to date, using only the stored table.

    A cursor-based load never re-reads a request, so one that was open when loaded stays open indefinitely. For
    each day with open requests, this returns the lookback needed to reach that day, the number of rows the
    lookback would fetch, and the count and share of all open requests it would cover.
    """
    # One row per calendar day, so these unpartitioned windows stay small regardless of request volume.
    lookback_window = Window.orderBy(F.desc("request_date"))
    full_window = lookback_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    open_covered = F.sum("open_requests").over(lookback_window)
    return (
        requests.groupBy(request_date())
        .agg(*status_counts())
        .select(
            "open_requests",
            F.datediff(F.max("request_date").over(full_window), "request_date").alias(
                "lookback_days"
            ),
            F.sum("total_requests").over(lookback_window).alias("pulled_rows"),
            open_covered.alias("open_covered"),
            F.try_divide(open_covered, F.sum("open_requests").over(full_window)).alias(
                "open_share"
            ),
        )
        .filter("open_requests > 0")
        .drop("open_requests")
    )
