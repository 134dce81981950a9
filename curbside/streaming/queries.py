"""Streaming jobs that each run until they have consumed an entire table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans.warehouse import create_warehouse_from
from curbside.reports.daily import with_unit_count, daily_metrics
from curbside.reports.publish import publish_table
from curbside.sources.tables import read_requests, stream_pages, stream_table
from curbside.storage.scratch import new_scratch_path
from curbside.streaming import figures, loads


def _stream_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "staged_requests")


def _stream_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_requests")


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, upsert and report on source responses as they arrive, then return the target table."""
    warehouse = create_warehouse_from(spark, data_dir)
    loads.load_arriving_pages(stream_pages(spark, data_dir), warehouse)
    return warehouse.table.read()


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed records from each incoming response to a table, exactly once."""
    return loads.ingest_pages(
        stream_pages(spark, data_dir), new_scratch_path(spark, "ingest")
    )


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged batches as they arrive, then return the target table."""
    warehouse = create_warehouse_from(spark, data_dir)
    loads.upsert_batches(_stream_staged(spark, data_dir), warehouse)
    return warehouse.table.read()


def stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the reports after each staged batch and return all daily metrics, flagging the published days."""
    warehouse = create_warehouse_from(spark, data_dir)
    loads.upsert_batches(
        _stream_staged(spark, data_dir), warehouse, refresh_reports=True
    )
    snapshot = warehouse.table.snapshot()
    if not warehouse.reports.exists():
        publish_table(snapshot, warehouse.reports)
    first_published_date = (
        warehouse.reports.read("metrics").agg(F.min("request_date")).scalar()
    )
    metrics_df = daily_metrics(with_unit_count(snapshot.read_fields()))
    return metrics_df.withColumn(
        "in_report", F.col("request_date") >= first_published_date
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records, emitting each new version of a request once."""
    return loads.drop_redelivered_records(
        _stream_raw(spark, data_dir),
        read_requests(spark, data_dir),
        new_scratch_path(spark, "new-versions"),
    )


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per run, updating them as records arrive."""
    return figures.track_quality(
        _stream_raw(spark, data_dir), new_scratch_path(spark, "live-quality")
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by creation hour and borough. Redelivery and late arrival do not affect the counts."""
    return figures.track_hourly_volume(
        _stream_staged(spark, data_dir), new_scratch_path(spark, "hourly-volume")
    )


def stream_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each request's closures, reopenings and reassignments across loads."""
    return figures.track_lifecycles(
        _stream_staged(spark, data_dir), new_scratch_path(spark, "lifecycles")
    )


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-hour windows in which a postal code had at least three requests of one complaint type."""
    return figures.track_surges(
        _stream_staged(spark, data_dir), new_scratch_path(spark, "surges")
    )
