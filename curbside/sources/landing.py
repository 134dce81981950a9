"""The raw landing zone: every fetched record is stored unmodified so that any load can be replayed.

It holds append-only JSON Lines, partitioned by ``ingest_date`` and ``run_id``. Each line contains the ``record``,
its ``received_at`` timestamp, its order within the run (``page_id``, then ``position``) and its ``digest``.
Uncompressed and gzip files can be mixed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.schema import ARRIVAL_COLUMNS, FIELDS, TEXT_RECORD_SCHEMA
from curbside.storage import files
from curbside.storage.outputs import safe_append_writer

_LINE_SCHEMA = f"page_id bigint, position bigint, digest bigint, received_at string, record struct<{TEXT_RECORD_SCHEMA}>"
_PARTITION_SCHEMA = "ingest_date date, run_id bigint"
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNumLen", "maxStringLen", "maxNestingDepth"], 2**31 - 1
)
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# The record is already JSON, and Spark's JSON writer would either quote it or reformat its numbers.
_JSON_LINE_SQL = """concat(
    '{"page_id":', page_id, ',"position":', position, ',"digest":', digest,
    ',"received_at":"', CAST(received_at AS STRING), '","record":', record, '}'
) AS value"""


def conform_to_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the twelve fields as strings, filling missing ones with null and dropping other columns not in ``keep``."""
    existing_columns = set(df.columns)
    cast_exprs = [
        f"CAST({name if name in existing_columns else 'NULL'} AS STRING) AS {name}"
        for name in FIELDS
    ]
    return df.selectExpr(*keep, *cast_exprs)


def from_raw_table(raw: DataFrame) -> DataFrame:
    """Add the arrival columns of API page records to ``raw_requests`` rows, treating each run as one page."""
    records = raw.selectExpr(
        "*", "run_id AS page_id", "record_id AS position", "landed_at AS received_at"
    )
    return conform_to_schema(records, keep=[*ARRIVAL_COLUMNS, "received_at"])


def to_json_records(records: DataFrame) -> DataFrame:
    """Serialize the twelve string fields into the JSON ``record`` column that ``write_landing`` expects."""
    return records.withColumn("record", F.to_json(F.struct(*FIELDS)))


def write_landing(
    records: DataFrame,
    folder: str,
    run_ids: Sequence[int] | None = None,
    compress: bool = False,
) -> None:
    """Idempotently append records to the landing zone, so that a run can be retried or resumed.

    A record is skipped only if its arrival columns and digest both match; different content at the same position
    is still appended. Pass the records' ``run_ids`` to limit this check to those partitions. Field names repeat on
    every line, so ``compress`` saves most of the storage.
    """
    spark = records.sparkSession
    records = records.withColumn("digest", F.xxhash64("record"))
    if _list_run_partitions(spark, folder, run_ids):
        records = records.join(
            _read_lines(spark, folder, run_ids),
            [*ARRIVAL_COLUMNS, "digest"],
            "left_anti",
        )
    lines = records.selectExpr(
        _JSON_LINE_SQL, "to_date(received_at) AS ingest_date", "run_id"
    )
    safe_append_writer(lines).options(
        **(_GZIP_OPTIONS if compress else {})
    ).partitionBy("ingest_date", "run_id").text(folder)


def read_landing(
    spark: SparkSession, folder: str, run_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the landed records of the given runs (default: all) with string fields. Corrupt files raise an error."""
    return _read_lines(spark, folder, run_ids).selectExpr(
        *ARRIVAL_COLUMNS,
        "ingest_date",
        "CAST(received_at AS TIMESTAMP_NTZ) AS received_at",
        "record.*",
    )


def _read_lines(
    spark: SparkSession, folder: str, run_ids: Sequence[int] | None
) -> DataFrame:
    reader = spark.read.schema(f"{_LINE_SCHEMA}, {_PARTITION_SCHEMA}").options(
        mode="FAILFAST", **_UNLIMITED_JSON_OPTIONS
    )
    if partition_paths := _list_run_partitions(spark, folder, run_ids):
        reader = reader.option("basePath", folder)
    return reader.json(partition_paths)


def _list_run_partitions(
    spark: SparkSession, folder: str, run_ids: Sequence[int] | None
) -> list[str]:
    pattern = "*" if run_ids is None else "{" + ",".join(map(str, run_ids)) + "}"
    return files.glob_paths(spark, f"{folder}/ingest_date=*/run_id={pattern}")
