"""Per-run data quality checks and audit records. Failures are reported but never block a load."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.rules import has_bad_borough
from curbside.functions.times import floor_time, time_literal

# For each stage: whether it has rows, and a map from check name to failed row count.
# The cleaned batch is grouped by key, so it cannot contain duplicate keys.
_STAGE_CHECKS_SQL = """stack(
    2,
    'typed', records > 0, map(
        'not_empty', 0L,
        'key_not_null', null_keys,
        'key_unique', repeated_keys,
        'created_not_null', null_created,
        'borough_valid', bad_boroughs
    ),
    'cleaned', batch_rows > 0, map(
        'not_empty', 0L,
        'key_not_null', batch_null_keys,
        'key_unique', 0L,
        'created_not_null', batch_null_created,
        'borough_valid', batch_bad_boroughs
    )
) AS (stage, has_rows, offenders)"""


def aggregate_run_metrics(deduplicated: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate the output of ``deduplicate_with_stats`` to one row per run, including empty runs from ``runs``."""
    return (
        deduplicated.unionByName(runs.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.expr("coalesce(sum(records), 0) AS records"),
            F.expr("coalesce(sum(IF(unique_key IS NULL, records, 0)), 0) AS null_keys"),
            F.expr("coalesce(sum(records - 1), 0) AS repeated_keys"),
            F.expr("coalesce(sum(null_created), 0) AS null_created"),
            F.expr("coalesce(sum(bad_boroughs), 0) AS bad_boroughs"),
            F.expr("count(version) AS batch_rows"),
            F.expr(
                "count_if(version IS NOT NULL AND unique_key IS NULL) AS batch_null_keys"
            ),
            F.expr(
                "count_if(version IS NOT NULL AND created_date IS NULL) AS batch_null_created"
            ),
            F.count_if(has_bad_borough()).alias("batch_bad_boroughs"),
            F.expr("count_if(created_date > received_at) AS future_rows"),
            floor_time("max(created_date)").alias("newest_second"),
        )
    )


def build_check_results(run_metrics: DataFrame) -> DataFrame:
    """Return one row per run, stage and check. An empty stage fails ``not_empty`` and skips the other checks."""
    return (
        run_metrics.selectExpr("run_id", _STAGE_CHECKS_SQL)
        .selectExpr("*", "explode(offenders) AS (check_name, failed_rows)")
        .filter("has_rows OR check_name = 'not_empty'")
        .selectExpr(
            "run_id",
            "stage",
            "check_name",
            "failed_rows",
            "has_rows AND failed_rows = 0 AS passed",
            "has_rows AND array_max(map_values(offenders)) = 0 AS stage_passed",
        )
    )


def build_audit_rows(
    run_metrics: DataFrame, cursor_before: datetime | None = None
) -> DataFrame:
    """Return each run's row counts, quality status and resulting cursor. Empty batches do not advance the cursor."""
    # The input has one row per run, so this unpartitioned window stays small regardless of data volume.
    cumulative_window = Window.orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_cursor = F.last("newest_second", ignorenulls=True).over(cumulative_window)
    return run_metrics.select(
        "run_id",
        F.col("records").alias("pulled_rows"),
        F.col("batch_rows").alias("upserted_rows"),
        "future_rows",
        F.expr(
            "IF(batch_rows > 0 AND batch_bad_boroughs = 0, 'PASS', 'FAIL') AS quality_status"
        ),
        F.coalesce(latest_cursor, time_literal(cursor_before)).alias("cursor_after"),
    )
