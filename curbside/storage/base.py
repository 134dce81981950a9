"""Layout of the stored table's base files: partitioned by creation week, bucketed by key and sorted by day.

Reads that filter by day benefit from partition pruning and row group skipping. When a merge has too many keys
to broadcast, the base is already partitioned by key, so only the incoming keys are shuffled.
"""

import hashlib
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.ordering import cluster_within_partitions
from curbside.schema import DAY_COLUMN, KEY, TABLE_COLUMNS, TABLE_SCHEMAS
from curbside.storage import files

VERSIONED_COLUMNS = (*TABLE_COLUMNS, "version", "first_version")
VERSION_TYPE = "struct<run_id: bigint, page_id: bigint, position: bigint>"
VERSIONED_SCHEMA = f"{TABLE_SCHEMAS['service_requests']}, version {VERSION_TYPE}, first_version {VERSION_TYPE}"

# Low-cardinality string columns that account for most of a shuffled row's size.
_LABEL_COLUMNS = (
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "status",
    "borough",
)


def with_created_day(df: DataFrame) -> DataFrame:
    """Add the ``created_day`` column."""
    return df.withColumn(DAY_COLUMN, F.to_date("created_date"))


def buckets_for(row_count: int) -> int:
    """Return a bucket count that scales with the square root of the row count, balancing file count and size.

    For example, 100 million rows get 64 buckets and one trillion rows get 4,096.
    """
    return 1 << (math.isqrt(row_count) // 256).bit_length()


def repartition_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition to one partition per bucket, so that a merge by key and the subsequent write share one shuffle."""
    return cluster_within_partitions(df, _LABEL_COLUMNS).repartition(num_buckets, KEY)


def repartition_by_week_and_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Rebalance versioned rows of unknown volume: small weeks get one file per bucket, large weeks many tasks."""
    partition_columns = {
        "week": F.trunc(DAY_COLUMN, "week"),
        "bucket": F.pmod(F.hash(KEY), F.lit(num_buckets)),
    }
    return (
        with_created_day(df.select(*VERSIONED_COLUMNS))
        .withColumns(partition_columns)
        .hint("rebalance", *partition_columns)
    )


def write_base(df: DataFrame, path: str, num_buckets: int) -> DataFrame:
    """Write versioned rows to a new directory and return a DataFrame that reads them back.

    Each task writes one file per week and bucket in its data, so the input should be partitioned by bucket.
    """
    spark = df.sparkSession
    table_name = _catalog_table_name([path])
    with_week_df = with_created_day(df.select(*VERSIONED_COLUMNS)).withColumn(
        "week", F.trunc(DAY_COLUMN, "week")
    )
    writer = (
        with_week_df.write.partitionBy("week")
        .bucketBy(num_buckets, KEY)
        .sortBy(DAY_COLUMN)
    )
    # Bucketed writes require a catalog table. The table is external, so dropping it keeps the files.
    writer.saveAsTable(
        table_name, "parquet", path=files.qualify_path(spark, path), compression="zstd"
    )
    spark.sql(f"DROP TABLE {table_name}")
    return spark.read.schema(f"{VERSIONED_SCHEMA}, {DAY_COLUMN} date").parquet(path)


def read_weeks(spark: SparkSession, week_paths: Mapping[str, str]) -> DataFrame:
    """Read weekly partitions, given a mapping from week to directory."""
    return spark.read.schema(f"{VERSIONED_SCHEMA}, {DAY_COLUMN} date").parquet(
        *week_paths.values()
    )


def read_bucketed(
    spark: SparkSession, week_paths: Mapping[str, str], num_buckets: int
) -> DataFrame:
    """Read weekly partitions through a catalog table, the only way to give Spark their bucketing metadata."""
    qualified_paths = {
        week: files.qualify_path(spark, path)
        for week, path in sorted(week_paths.items())
    }
    table_name = _catalog_table_name(qualified_paths.values())
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({VERSIONED_SCHEMA}, {DAY_COLUMN} date, week date) USING parquet
        PARTITIONED BY (week) CLUSTERED BY ({KEY}) INTO {num_buckets} BUCKETS
        LOCATION {_quote_sql_string(min(qualified_paths.values()).rpartition("/")[0])}"""
    )
    partition_specs = (
        f"PARTITION (week = '{week}') LOCATION {_quote_sql_string(path)}"
        for week, path in qualified_paths.items()
    )
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}")
    return spark.table(table_name).drop("week")


def _catalog_table_name(paths: Iterable[str]) -> str:
    return (
        "spark_catalog.default.curbside_base_"
        + hashlib.sha256("\n".join(paths).encode()).hexdigest()[:24]
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
