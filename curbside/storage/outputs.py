"""Job outputs: versioned outputs that are replaced atomically, and append-only outputs partitioned by run."""

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.storage import files
from curbside.storage.journal import CommitLog
from curbside.storage.scratch import materialize_with_metrics

DEFAULT_DATASET = "data"


@dataclass
class OutputVersion:
    """One version of an output: a folder with one or more named datasets, and metadata in ``notes``."""

    spark: SparkSession
    path: str
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def write(self, df: DataFrame, name: str = DEFAULT_DATASET) -> DataFrame:
        """Write a Parquet dataset and return a DataFrame that reads it back."""
        df.write.parquet(f"{self.path}/{name}")
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def read(self, name: str = DEFAULT_DATASET) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            f"{self.path}/{name}"
        )


class VersionedOutput:
    """An output whose readers see only the latest committed version.

    Overwriting a folder in place leaves nothing to read while the job runs, and loses the data if it
    fails. Instead, each version is written to its own folder and committed once it is complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = CommitLog(spark, f"{folder}/_commits")

    def exists(self) -> bool:
        return not self._journal.is_empty()

    def current(self) -> OutputVersion:
        """Return the latest committed version. It stays readable after a later one supersedes it."""
        record = self._journal.latest()
        if record is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder} yet.")
        return OutputVersion(
            self.spark,
            f"{self.folder}/{record['edition']}",
            record["schemas"],
            record["notes"],
        )

    @contextmanager
    def new_edition(self) -> Iterator[OutputVersion]:
        """Yield an empty version to write to, and commit it if the block exits without error."""
        commit_number = self._journal.next_number()
        name = files.unique_name("edition")
        version = OutputVersion(self.spark, f"{self.folder}/{name}")
        yield version
        self._journal.add(
            commit_number,
            {"edition": name, "schemas": version.schemas, "notes": version.notes},
        )

    def read(self, name: str = DEFAULT_DATASET) -> DataFrame:
        return self.current().read(name)

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit a new version with ``df`` as its only dataset and return the written data."""
        with self.new_edition() as version:
            return version.write(df)

    def replace_runs(self, df: DataFrame) -> DataFrame:
        """Overwrite the runs present in ``df`` and keep the others; intended for a few metrics per run."""
        if self.exists():
            df = self.read().join(df, "run_id", "left_anti").unionByName(df)
        return self.replace(df)

    def obsolete(self) -> list[str]:
        """List the folders of superseded and uncommitted versions, for a retention policy to expire between jobs."""
        current_path = self.current().path if self.exists() else None
        paths = [
            f"{self.folder}/{name}"
            for name in files.list_names(self.spark, self.folder)
        ]
        return [path for path in paths if path != current_path]


def safe_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that is safe to use on a folder where an earlier job was killed.

    A killed job leaves its finished tasks' files under ``_temporary/<attempt>``, and the next job with the
    same attempt ID would commit them along with its own. Each write therefore uses a random attempt ID.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )


def append_by_run(df: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Append rows to a Parquet dataset partitioned by run and return the full dataset.

    ``keys`` identify a row within its run. Only missing rows are written, so the append is idempotent
    and an interrupted job can be completed by rerunning it.
    """
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    if files.list_names(spark, folder):
        df, run_range = materialize_with_metrics(
            df, F.min("run_id").alias("first"), F.max("run_id").alias("last")
        )
        existing_df = reader.parquet(folder).filter(
            F.col("run_id").between(run_range["first"], run_range["last"])
        )
        df = df.join(existing_df, ["run_id", *keys], "left_anti").select(*df.columns)
    safe_append_writer(df).partitionBy("run_id").parquet(folder)
    return reader.parquet(folder).select(*df.columns)
