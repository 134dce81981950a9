"""Metrics maintained incrementally from a stream.

Spark's state store tracks which keys have been counted, so each micro-batch only has to add its delta.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import has_bad_borough, is_closed
from curbside.functions.times import HOUR, floor_time, period_number, period_start
from curbside.operators.ordering import keep_latest_per_key
from curbside.quality.cleaning import CHECKED_FIELDS, type_records
from curbside.schema import KEY
from curbside.storage.batches import BatchTable, MergeFunction
from curbside.streaming.running import for_each_batch, is_new_in_batch, with_batch_time

SURGE_HOURS = 6
SURGE_REQUESTS = 3

_RUN_TOTAL_COLUMNS = ("records", "null_keys", "null_created", "bad_boroughs")
_SURGE_KEYS = ("period_start", "incident_zip", "complaint_type")


def track_quality(raw: DataFrame, folder: str) -> DataFrame:
    """Update and return each run's data quality metrics, however its records are split across micro-batches."""
    records_df = with_batch_time(type_records(raw, CHECKED_FIELDS))
    # Aggregate per run for the cumulative totals, which only increase, and per run and key to detect new keys.
    updates_df = records_df.groupingSets(
        [["run_id"], ["run_id", KEY]], "run_id", KEY
    ).agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(unique_key IS NULL) AS null_keys"),
        F.expr("count_if(created_date IS NULL) AS null_created"),
        F.count_if(has_bad_borough()).alias("bad_boroughs"),
        (is_new_in_batch() & (F.grouping(KEY) == 0)).cast("bigint").alias("keys"),
    )

    def aggregate_by_run(df: DataFrame) -> DataFrame:
        totals = [F.max(name).alias(name) for name in _RUN_TOTAL_COLUMNS]
        return df.groupBy("run_id").agg(*totals, F.sum("keys").alias("keys"))

    return _merge_stream_into_table(updates_df, aggregate_by_run, folder).selectExpr(
        "run_id",
        "records",
        "null_keys",
        "null_created",
        "records - keys AS repeated_keys",
        "bad_boroughs",
        "IF(null_keys + null_created + records - keys + bad_boroughs = 0, 'PASS', 'FAIL') AS quality_status",
    )


def track_hourly_volume(staged: DataFrame, folder: str) -> DataFrame:
    """Update and return the distinct counts of requests and closed requests per hour and borough."""
    deltas_df = (
        with_batch_time(staged.filter("borough IS NOT NULL"))
        .groupBy(floor_time("created_date", HOUR).alias("hour_start"), "borough", KEY)
        .agg(
            is_new_in_batch().cast("bigint").alias("requests"),
            is_new_in_batch(is_closed()).cast("bigint").alias("closed_requests"),
        )
    )

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("requests", "closed_requests")]
        return df.groupBy("hour_start", "borough").agg(*totals)

    return _merge_stream_into_table(deltas_df, aggregate_by_hour, folder)


def track_lifecycles(staged: DataFrame, folder: str) -> DataFrame:
    """Update and return each request's counts of closures, reopenings and agency handovers.

    A late-arriving run can fall between two known runs, so each key's state holds a status and agency per run.
    """
    histories_df = (
        staged.groupBy(KEY)
        .agg(
            F.expr("sort_array(collect_set(struct(run_id, status, agency))) AS history")
        )
        .withColumn(
            "closed",
            F.expr(
                "transform(array_compact(history.status), status -> status = 'Closed')"
            ),
        )
        .withColumn("agencies", F.array_compact("history.agency"))
    )
    lifecycles_df = histories_df.select(
        KEY,
        F.expr("bigint(size(history)) AS runs"),
        F.expr("element_at(history, -1).status AS status"),
        F.expr("element_at(history, -1).agency AS agency"),
        F.expr(
            "array_min(filter(history, run -> run.status = 'Closed').run_id) AS first_closed_run"
        ),
        _count_adjacent_pairs("closed", lambda prev, curr: curr & ~prev).alias(
            "closures"
        ),
        _count_adjacent_pairs("closed", lambda prev, curr: prev & ~curr).alias(
            "reopenings"
        ),
        _count_adjacent_pairs("agencies", lambda prev, curr: curr != prev).alias(
            "handovers"
        ),
    )

    def keep_latest(df: DataFrame) -> DataFrame:
        return keep_latest_per_key(df, [KEY], ["runs"])

    table = BatchTable(
        staged.sparkSession,
        f"{folder}/table",
        lifecycles_df.schema.toDDL(),
        keep_latest,
    )
    for_each_batch(
        lifecycles_df,
        f"{folder}/checkpoint",
        lambda batch_df, batch_id: table.append(batch_id, batch_df),
    )
    return table.read()


def track_surges(
    staged: DataFrame,
    folder: str,
    hours: int = SURGE_HOURS,
    threshold: int = SURGE_REQUESTS,
) -> DataFrame:
    """Alert when a ZIP code has at least ``threshold`` requests of one complaint type within a sliding window.

    Windows start on the hour. An alert is written by the micro-batch in which its window reaches the
    threshold and is updated by later ones. Returns the alert table.
    """
    # Keep one state entry per request, rather than one per request and window.
    occurrence = F.struct(
        period_number("created_date", HOUR).alias("hour"), "batch_time"
    )
    requests_df = (
        with_batch_time(
            staged.filter("incident_zip IS NOT NULL AND complaint_type IS NOT NULL")
        )
        .groupBy(KEY, "incident_zip", "complaint_type")
        .agg(F.collect_set(occurrence).alias("sightings"))
    )

    def get_window_starts(occurrences: Column | str) -> Column:
        return F.flatten(
            F.transform(
                occurrences, lambda x: F.sequence(x["hour"] - hours + 1, x["hour"])
            )
        )

    prior_occurrences = F.filter(
        "sightings", lambda x: x["batch_time"] != F.current_timestamp()
    )
    new_window_starts = F.array_except(
        get_window_starts("sightings"), get_window_starts(prior_occurrences)
    )
    deltas_df = requests_df.withColumn(
        "first_hour", F.explode(new_window_starts)
    ).withColumns(
        {
            "period_start": period_start("first_hour", HOUR),
            "requests": F.lit(1),
            "first_key": F.col(KEY),
        }
    )

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        totals = [
            F.sum("requests").alias("requests"),
            F.min("first_key").alias("first_key"),
        ]
        return df.groupBy(*_SURGE_KEYS).agg(*totals)

    def keep_latest(df: DataFrame) -> DataFrame:
        return keep_latest_per_key(df, _SURGE_KEYS, ["requests"])

    schema = aggregate_by_window(deltas_df).schema.toDDL()
    counts_table = BatchTable(
        staged.sparkSession, f"{folder}/counts", schema, aggregate_by_window
    )
    alerts_table = BatchTable(
        staged.sparkSession, f"{folder}/table", schema, keep_latest
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.append(batch_id, aggregate_by_window(batch_df))
        alerts_table.append(
            batch_id,
            counts_table.read_updated(_SURGE_KEYS).filter(
                F.col("requests") >= threshold
            ),
        )

    for_each_batch(deltas_df, f"{folder}/checkpoint", process_batch)
    return alerts_table.read()


def _merge_stream_into_table(
    updates_df: DataFrame, merge_fn: MergeFunction, folder: str
) -> DataFrame:
    """Merge each micro-batch of updates into a table, and return it once all available data is processed."""
    table = BatchTable(
        updates_df.sparkSession,
        f"{folder}/table",
        merge_fn(updates_df).schema.toDDL(),
        merge_fn,
    )
    for_each_batch(
        updates_df,
        f"{folder}/checkpoint",
        lambda batch_df, batch_id: table.append(batch_id, merge_fn(batch_df)),
    )
    return table.read()


def _count_adjacent_pairs(
    array_col: str, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Count the adjacent pairs in an array that satisfy ``predicate``. The first element has no predecessor."""
    return F.size(
        F.filter(array_col, lambda curr, i: predicate(F.get(array_col, i - 1), curr))
    ).cast("bigint")
