"""Helpers for running streaming queries and for stateful deduplication."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# State is unbounded without a watermark, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The default JSON formats would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Run ``process_batch`` on all available data in micro-batches. Each batch is committed after the call returns."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _with_default_conf(stream_df.sparkSession, STATE_STORE_DEFAULTS):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        )
    query.awaitTermination()


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``batch_time``. It is unique per batch and stable across replays."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def is_new_in_batch(condition: Column | None = None) -> Column:
    """Return an aggregate over ``batch_time``: true if the group has matching rows and all arrived in this batch."""
    batch_time = (
        F.col("batch_time")
        if condition is None
        else F.when(condition, F.col("batch_time"))
    )
    return F.min(batch_time).eqNullSafe(F.current_timestamp()) & F.max(
        batch_time
    ).eqNullSafe(F.current_timestamp())


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    The state stores one SHA-256 digest per row, regardless of row size. ``dropDuplicates`` sends all duplicates
    of a row to one task, so each Arrow batch is deduplicated before the shuffle to limit skew.
    """
    # Adding 0.0 normalizes -0.0 to 0.0. The two compare equal but serialize differently.
    normalized_cols = [
        (F.col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in stream_df.dtypes
    ]
    hashed_df = stream_df.withColumn(
        "_digest",
        F.unhex(
            F.sha2(
                F.to_json(F.struct(*normalized_cols), _TIMESTAMP_FORMAT_OPTIONS), 256
            )
        ),
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch["_digest"].unique(), batch["_digest"]))
            for batch in batches
        )

    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query started in this context keeps its own copy."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
