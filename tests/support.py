"""Test helpers for building small tables and comparing results."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from curbside import specifications
from curbside.operators.joins import MAX_BROADCAST_BYTES_CONF
from curbside.schema import TABLE_SCHEMAS
from curbside.sources.landing import from_raw_table

# Disable broadcast joins and shuffle partition coalescing to mimic execution on large tables.
NO_BROADCAST_CONF = {
    MAX_BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing fields with null."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def landed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Convert rows from ``make_raw_record`` to a DataFrame, as if read from the landing directory."""
    return from_raw_table(make_dataframe(spark, "raw_requests", rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def request(key: int, created: str = "2024-04-01 10:00", **fields) -> dict:
    return {
        "unique_key": key,
        "created_date": at(created),
        "loaded_at": at("2024-04-21 11:00"),
        **fields,
    }


def make_staged_row(
    key: int, run: int, created: str = "2024-04-22 10:00", **fields
) -> dict:
    staged_at = datetime(2024, 5, run)
    return {
        "unique_key": key,
        "run_id": run,
        "created_date": at(created),
        "staged_at": staged_at,
        **fields,
    }


def make_raw_record(
    record: int,
    run: int,
    key: str | None,
    created: str | None = "2024-04-22T10:00:00.000",
    **fields,
) -> dict:
    metadata = {"record_id": record, "run_id": run, "landed_at": datetime(2024, 5, run)}
    return {**metadata, "unique_key": key, "created_date": created, **fields}


def page(page_id: int, run: int, body: str | None) -> dict:
    return {
        "page_id": page_id,
        "run_id": run,
        "fetched_at": datetime(2024, 5, run, 11, 0, page_id % 60),
        "body": body,
    }


def make_fake_api(records: list[dict]) -> Callable:
    """Return a function that serves paginated responses from ``records``, which must be sorted oldest first."""

    def fetch_page(page_request) -> str:
        until = page_request.until or datetime.max
        matching_records = [
            row
            for row in records
            if page_request.after < datetime.fromisoformat(row["created_date"]) <= until
        ]
        return json.dumps(
            {
                "results": matching_records[
                    (page_request.number - 1) * page_request.size :
                ][: page_request.size]
            }
        )

    return fetch_page


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all of its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def collect_rows(result: DataFrame | Sequence[tuple]) -> list[tuple]:
    if not isinstance(result, DataFrame):
        return list(result)
    return list(zip(*[column.to_pylist() for column in result.toArrow().columns]))


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(collect_rows(expected), key=_sort_key)
    mismatches = [
        (one, other)
        for one, other in zip(actual_rows, expected_rows)
        if not _rows_match(one, other)
    ]
    message = f"{len(actual_rows)} rows, expected {len(expected_rows)}; first differences: {mismatches[:3]}"
    assert len(actual_rows) == len(expected_rows) and not mismatches, message


def assert_matches_specification(
    df: DataFrame, spec_name: str, data_dir: str | Path
) -> None:
    expected = connect_duckdb(data_dir).sql(specifications.load(spec_name))
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


class PlanNode(NamedTuple):
    name: str
    text: str
    metrics: dict[str, int]
    children: list["PlanNode"]


def collect_plan_nodes(df: DataFrame) -> list[PlanNode]:
    """Re-execute the DataFrame and return its final plan nodes with their metrics, excluding subqueries."""
    nodes = []

    def visit(node) -> PlanNode:
        if node.nodeName() == "AdaptiveSparkPlan" or node.nodeName().endswith(
            "QueryStage"
        ):
            return visit(
                node.executedPlan()
                if node.nodeName() == "AdaptiveSparkPlan"
                else node.plan()
            )
        jvm_metrics = node.metrics()
        jvm_children = node.children()
        metric_names = filter(
            jvm_metrics.contains,
            ("numOutputRows", "shuffleRecordsWritten", "shuffleBytesWritten"),
        )
        children = [
            visit(jvm_children.apply(index)) for index in range(jvm_children.size())
        ]
        metrics = {name: jvm_metrics.apply(name).value() for name in metric_names}
        nodes.append(
            PlanNode(node.nodeName(), node.simpleString(99), metrics, children)
        )
        return nodes[-1]

    fresh_df = df.select("*")
    fresh_df.collect()
    visit(fresh_df._jdf.queryExecution().executedPlan())
    return nodes


def count_scanned_rows(df: DataFrame) -> int:
    return sum(
        node.metrics["numOutputRows"]
        for node in collect_plan_nodes(df)
        if node.name.startswith("Scan parquet")
    )


def collect_job_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    """Call ``job``, which may trigger any number of actions, and return Spark's status data for the stages that ran."""
    spark_context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    spark_context.addJobTag(job_tag)
    try:
        job()
    finally:
        spark_context.removeJobTag(job_tag)
    spark_context.listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(job_tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    stages = map(spark_context.statusStore().lastStageAttempt, sorted(stage_ids))
    return [stage for stage in stages if stage.numCompleteTasks()]


def count_input_records(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in collect_job_stages(spark, job))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _rows_match(one: tuple, other: tuple) -> bool:
    return len(one) == len(other) and all(map(_values_match, one, other))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other and type(one) is type(other)
