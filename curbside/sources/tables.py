"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` with a fixed schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.calendar import candidate_start_days, filter_since_day
from curbside.schema import DAY_COLUMN, TABLE_SCHEMAS
from curbside.storage import files

# Larger backlogs are split into several micro-batches, so that a failure reprocesses only one of them.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024**2


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_options(files_per_batch: int | None) -> dict[str, int | str]:
    """Return file stream options that limit micro-batches by file count if given, otherwise by size."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    # By default Spark ignores late-arriving files that are more than a week older than the newest file.
    return {**rate_limit, "maxFileAge": "36500d"}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream, processing each file once."""
    path = table_path(data_dir, table_name)
    if files.is_file(spark, path):
        # File streams require a directory or a glob; the braces form a glob that matches only this file.
        path = table_path(data_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**stream_options(files_per_batch))
        .parquet(path)
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored table, which has one row per request."""
    return read_table(spark, data_dir, "service_requests")


def read_recent_requests(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    """Read at least the latest ``days`` days that have requests from the stored table.

    Earlier days are pruned if the table is partitioned or sorted by ``created_day``. Partition values are
    taken from directory names; otherwise finding the latest days scans only that column.
    """
    path = table_path(data_dir, "service_requests")
    requests = spark.read.schema(
        f"{TABLE_SCHEMAS['service_requests']}, {DAY_COLUMN} date"
    ).parquet(path)
    partition_values = [
        name.removeprefix(f"{DAY_COLUMN}=")
        for name in files.list_names(spark, path)
        if name.startswith(f"{DAY_COLUMN}=")
    ]
    if not partition_values and not any(
        day for (day,) in requests.select(DAY_COLUMN).take(1)
    ):
        return requests.drop(DAY_COLUMN)
    for start_day in candidate_start_days(
        [date.fromisoformat(value) for value in partition_values], days
    ):
        latest_days = (
            filter_since_day(requests, start_day)
            .select(DAY_COLUMN)
            .distinct()
            .orderBy(DAY_COLUMN, ascending=False)
            .take(days)
        )
        if len(latest_days) == days:
            return filter_since_day(requests, latest_days[-1][DAY_COLUMN])
    return requests


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned batches staged for upsert."""
    return read_table(spark, data_dir, "staged_requests")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw landed records, with all fields as strings."""
    return read_table(spark, data_dir, "raw_requests")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily runs, each with its start time and the raw cursor string it read."""
    return read_table(spark, data_dir, "load_runs")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed API responses.

    Responses are highly compressible, so even a small file is expensive to parse. If the scan would leave
    cores idle, pages are range-partitioned, which keeps each run together so that landing writes few files.
    """
    pages = read_table(spark, data_dir, "api_pages")
    if scan_saturates_cores(spark, data_dir, "api_pages"):
        return pages
    return pages.repartitionByRange(
        spark.sparkContext.defaultParallelism, "run_id", "page_id"
    )


def stream_pages(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the API responses, repartitioning across all cores unless the micro-batches are large."""
    pages = stream_table(spark, data_dir, "api_pages", files_per_batch)
    if not files_per_batch and scan_saturates_cores(spark, data_dir, "api_pages"):
        return pages
    return pages.repartition(spark.sparkContext.defaultParallelism, "page_id")


def scan_saturates_cores(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether a table is large enough for its scan to use every core."""
    size_bytes = files.total_size(spark, table_path(data_dir, table_name))
    return size_bytes >= spark.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES
