"""Helpers for running vectorised code inside Spark tasks on size-bounded slices of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from curbside.llm.words import lengths_to_offsets, run_start_mask

# Intermediate arrays are many times larger than the input text; at this size they still fit in the CPU cache.
SLICE_BYTES = 512 * 1024

_HASH_RANGE = 2**40


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a text or list column on row boundaries into slices of about ``SLICE_BYTES`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(run_start_mask(starts // SLICE_BYTES)), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def make_sliced_udf(
    work: Callable[[pa.Array], Iterable], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``work`` to slices of a column. ``work`` must return one value per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        chunks = [
            _as_array(work(values[row_slice]), arrow_type)
            for row_slice in iter_slices(values)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark as nondeterministic, otherwise a filter on the result makes Spark evaluate the UDF twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``work`` to slices sized by column ``by``. Each call returns a dict of columns with any number of rows."""
    return map_batches(
        rows,
        lambda batches: (
            work(b[row_slice]) for b in batches for row_slice in iter_slices(b[by])
        ),
        schema,
    )


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Like ``map_slices``, but repartition and sort by an integer key, and never split a group across slices.

    The caller must ensure that the number of rows per key is bounded.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending: list[pa.RecordBatch] = []
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
                yield work(pa.concat_batches([*pending, chunk[:last_group_start]]))
                pending = []
            pending.append(chunk[last_group_start:])
        if pending:
            yield work(pa.concat_batches(pending))

    return map_batches(
        spread(rows, key).sortWithinPartitions(key), process_groups, schema
    )


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns, casting them to the schema."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.mapInArrow(
        lambda batches: (as_batch(columns, arrow_schema) for columns in work(batches)),
        spark_schema,
    )


def as_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    return pa.record_batch(
        [_as_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the keys with an explicit partition count, so AQE doesn't coalesce CPU-intensive stages."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments: object
) -> Callable[[], T]:
    """Broadcast the arguments and return a getter that builds the object once per Python worker and caches it."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build


def in_hash_sample(share: float, *columns: Column | str) -> Column:
    """Return a predicate that selects a fraction of about ``share`` of the distinct values, regardless of partitioning."""
    return (
        F.pmod(F.xxhash64(*columns, F.lit("sample")), F.lit(_HASH_RANGE))
        < share * _HASH_RANGE
    )


def sample_rows(rows: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of up to about ``size`` rows, deduplicated so repeated rows can't inflate it."""
    return rows.where(
        in_hash_sample(size / max(rows.count(), 1), *rows.columns)
    ).distinct()


def _as_array(values: Iterable, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray):
        # Spark has no unsigned integers, so reinterpret uint64 fingerprints as int64.
        values = pa.array(
            values.view(np.int64) if values.dtype == np.uint64 else values
        )
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
