"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.storage import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in scratch storage.

    Paths are grouped under the Spark application ID, so they can be expired together after the application ends.
    """
    return f"{get_scratch_root(spark)}/curbside/{spark.sparkContext.applicationId}/{files.unique_name(label)}"


def write_with_metrics(
    rows: DataFrame, path: str, *metric_exprs: Column, partition_by: Sequence[str] = ()
) -> dict:
    """Write a new Parquet dataset and return its observed metrics: the count as ``rows``, plus ``metric_exprs``."""
    observation = Observation()
    rows.observe(
        observation, F.expr("count(*) AS rows"), *metric_exprs
    ).write.partitionBy(*partition_by).parquet(path)
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing the rows to scratch storage and reading them back.

    Unlike a checkpoint, the written copy is computed once, is columnar and gives the planner accurate size
    statistics. It is written to a new folder, which is deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return _read_materialized(rows, path)


def materialize_with_metrics(
    rows: DataFrame, *metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the metrics from ``write_with_metrics``."""
    path = new_scratch_path(rows.sparkSession, "step")
    metrics = write_with_metrics(rows, path, *metric_exprs)
    return _read_materialized(rows, path), metrics


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation. Using Arrow avoids starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    files.delete_on_exit(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
