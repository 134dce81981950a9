"""Change tracking queries over the requests table and staged batches in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbside.changes import cursor_gaps, statuses, versions
from curbside.schema import KEY
from curbside.sources.tables import read_requests, read_staged
from curbside.storage.outputs import VersionedOutput, append_by_run
from curbside.storage.scratch import new_scratch_path

DEFAULT_AS_OF_TIME = datetime(2024, 4, 28)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_requests(spark, data_dir), read_staged(spark, data_dir)


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated and unchanged rows per run."""
    return versions.count_changes(*_read_inputs(spark, data_dir))


def request_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a per-run change feed of inserted and updated requests, listing the changed fields."""
    return append_by_run(
        versions.change_feed(*_read_inputs(spark, data_dir)),
        new_scratch_path(spark, "change-feed"),
        [KEY],
    )


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each request with its validity interval (SCD Type 2)."""
    return VersionedOutput(spark, new_scratch_path(spark, "history")).replace(
        versions.build_version_history(*_read_inputs(spark, data_dir))
    )


def table_as_of_time(
    spark: SparkSession, data_dir: str, as_of_time: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the requests table."""
    return versions.table_as_of(*_read_inputs(spark, data_dir), as_of_time)


def incremental_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the counts per day and status, and return each run's deltas."""
    return statuses.StatusCounts(spark, new_scratch_path(spark, "status-counts")).apply(
        *_read_inputs(spark, data_dir)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions per agency, including reopened requests."""
    return statuses.count_transitions(*_read_inputs(spark, data_dir))


def cursor_missed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that a creation-time cursor leaves absent or stale."""
    return cursor_gaps.find_missed_requests(*_read_inputs(spark, data_dir))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many changes each run would capture with different lookback windows before its cursor."""
    return cursor_gaps.measure_lookbacks(*_read_inputs(spark, data_dir))


def open_requests_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookback and the number of rows a load needs in order to refresh the open requests."""
    return cursor_gaps.measure_open_coverage(read_requests(spark, data_dir))


def metrics_after_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day metrics as of each staged run, with the revisions that run made."""
    return statuses.replay_metrics(*_read_inputs(spark, data_dir))
