"""Source and sink jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.times import floor_time
from curbside.schema import FIELDS, KEY
from curbside.sources import page_audit
from curbside.sources.csv_export import export_csv, read_export
from curbside.sources.cursor import resolve_cursors
from curbside.sources.landing import write_landing, read_landing
from curbside.sources.pages import explode_json_records
from curbside.sources.pull import MAX_PAGES, PAGE_SIZE, plan_catch_up, pull_pages
from curbside.sources.tables import (
    scan_saturates_cores,
    read_pages,
    read_raw,
    read_requests,
    read_runs,
)
from curbside.storage.outputs import VersionedOutput
from curbside.storage.scratch import new_scratch_path


def extract_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records of all responses to the landing zone, then read back and return their fields."""
    landing_path = new_scratch_path(spark, "landing")
    write_landing(explode_json_records(read_pages(spark, data_dir)), landing_path)
    landed_df = read_landing(spark, landing_path).withColumn(
        "position", F.col("position").cast("int")
    )
    return landed_df.select("page_id", "position", "run_id", "ingest_date", *FIELDS)


def page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's envelope, record count, skipped element count and duplicate status."""
    return page_audit.page_health(read_pages(spark, data_dir))


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields, renamed fields and type changes in the source records for each run."""
    return page_audit.schema_drift(read_pages(spark, data_dir))


def resolve_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's effective cursor, at second precision, and whether it came from a saved cursor."""
    return resolve_cursors(read_runs(spark, data_dir))


def bounded_oldest_first_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next row-limited pull: the oldest source records past the stored table's high-water mark."""
    cursor = (
        read_requests(spark, data_dir).agg(floor_time("max(created_date)")).first()[0]
    )
    return pull_pages(read_raw(spark, data_dir), cursor).select(
        "record_id",
        "unique_key",
        F.col("created_at").alias("created_date"),
        "position",
        "page_number",
    )


def catch_up_pull_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two plans for a full backfill: one in small batches and one at the daily row limit."""
    return plan_catch_up(read_requests(spark, data_dir), [1_000, PAGE_SIZE * MAX_PAGES])


def export_requests_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored table as CSV, then read back and return the export."""
    requests = read_requests(spark, data_dir)
    if not scan_saturates_cores(spark, data_dir, "service_requests"):
        # Repartition to use every core: serializing a row to CSV costs several times as much as shuffling it.
        requests = requests.repartition(spark.sparkContext.defaultParallelism, KEY)
    export = VersionedOutput(spark, new_scratch_path(spark, "export"))
    export_csv(requests, export)
    return read_export(export)
