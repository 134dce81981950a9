"""Sink table for a streaming query."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbside.storage import files
from curbside.storage.journal import CommitLog

MAX_PARTS = 32

# Merges rows with the same key, e.g. by summing them or keeping the latest.
MergeFunction = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A table that micro-batches append to with exactly-once semantics.

    Each batch writes only its own rows, one per key. ``fold`` merges rows across batches on read and
    compacts them once there are many parts; without it, the table is append-only. The table relies on
    batch IDs, so it is tied to a single streaming checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold: MergeFunction | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.fold = fold
        self._journal = CommitLog(spark, f"{folder}/_commits")

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows, skipping the write on a replay, and return the stored rows."""
        last_batch_id, parts = self._state()
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise ValueError(
                f"{self.folder} is out of step with the stream; it belongs to another checkpoint."
            )
        if batch_id == last_batch_id:
            # Force evaluation, because Spark updates streaming state only when the batch is computed.
            rows.write.format("noop").mode("append").save()
            return self._read(parts[-1:])

        if self.fold and len(parts) >= MAX_PARTS:
            parts = [self._write(self.fold(self._read(parts)))]
        new_part = self._write(rows)
        self._journal.add(batch_id, {"parts": [*parts, new_part]})
        return self._read([new_part])

    def read(self) -> DataFrame:
        """Return the current table contents."""
        _, parts = self._state()
        return (
            self.fold(self._read(parts))
            if self.fold and len(parts) > 1
            else self._read(parts)
        )

    def read_updated(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the current rows for the keys updated by the last batch, merging only those rows."""
        _, parts = self._state()
        last_batch_df = self._read(parts[-1:])
        if not self.fold or len(parts) < 2:
            return last_batch_df
        return self.fold(
            self._read(parts[:-1])
            .join(last_batch_df, list(key_columns), "left_semi")
            .unionByName(last_batch_df)
        )

    def _state(self) -> tuple[int, list[str]]:
        commit = self._journal.latest()
        return (commit["number"], commit["parts"]) if commit else (-1, [])

    def _write(self, rows: DataFrame) -> str:
        part_name = files.unique_name("part")
        rows.write.parquet(f"{self.folder}/{part_name}")
        return part_name

    def _read(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder}/{part_name}" for part_name in parts]
        )
