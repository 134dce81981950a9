"""Load jobs that run on the tables in a data directory. Each uses a new warehouse in shared scratch storage."""

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.rules import is_closed
from curbside.functions.times import subtract_clamped, time_literal
from curbside.operators.joins import join_lookup
from curbside.plans import recovery
from curbside.plans.daily import Run, load_pages, load_runs, run_daily
from curbside.plans.staged import load_staged, build_run_log
from curbside.plans.warehouse import Warehouse, create_warehouse_from
from curbside.quality.cleaning import deduplicate_with_stats, filter_loadable
from curbside.schema import KEY, TABLE_COLUMNS, TABLE_SCHEMAS
from curbside.session import run_concurrently
from curbside.sources.landing import to_json_records, from_raw_table, write_landing
from curbside.sources.tables import read_pages, read_raw, read_runs, read_staged
from curbside.storage import files
from curbside.storage.scratch import create_local_df, materialize, new_scratch_path

LOOKBACK = timedelta(days=30)
UNCOMPACTED_RUNS = 2

_RUN_RESULT_SCHEMA = """
    request_date date, total_requests bigint, closed_requests bigint, open_requests bigint,
    pulled_rows bigint, upserted_rows bigint, next_cursor timestamp_ntz
"""
_DAILY_COUNTS_SQL = """
    SELECT :stage AS stage, created_day AS request_date, count(*) AS total_requests,
           count_if(status = 'Closed') AS closed_requests, count_if(status != 'Closed') AS open_requests,
           max(loaded_at) AS last_loaded_at
    FROM IDENTIFIER(:name)
    GROUP BY created_day
"""


class InjectedFailure(Exception):
    """Raised to interrupt a load deliberately and demonstrate that it can be resumed."""


def daily_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the latest run from its starting cursor and return the published metrics with the run's counts."""
    warehouse = create_warehouse_from(spark, data_dir)
    run = _prepare_latest_run(warehouse, data_dir)
    if run is None:
        return create_local_df(spark, [], _RUN_RESULT_SCHEMA)
    summary = run_daily(warehouse, read_raw(spark, data_dir), run)
    return warehouse.reports.read("metrics").withColumns(
        {
            "pulled_rows": F.lit(summary.pulled_rows).cast("bigint"),
            "upserted_rows": F.lit(summary.upserted_rows).cast("bigint"),
            "next_cursor": time_literal(summary.cursor_after),
        }
    )


def daily_run_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the latest run with a 30-day lookback and return the table, flagging closures the lookback found."""
    warehouse = create_warehouse_from(spark, data_dir)
    run = _prepare_latest_run(warehouse, data_dir, LOOKBACK)
    snapshot_before = warehouse.table.snapshot()
    if run is None:
        schema = f"{TABLE_SCHEMAS['service_requests']}, late_closure boolean, next_cursor timestamp_ntz"
        return create_local_df(spark, [], schema)
    cursor = run.cursor(warehouse)
    summary = run_daily(warehouse, read_raw(spark, data_dir), run)

    snapshot_after = warehouse.table.snapshot()
    recent_requests = snapshot_after.read_fields(
        since=subtract_clamped(cursor, LOOKBACK).date()
    )
    closed = recent_requests.filter(
        is_closed() & (F.col("created_date") <= time_literal(cursor))
    )
    late_closures = closed.join(
        snapshot_before.read_fields().filter(~is_closed().eqNullSafe(True)),
        KEY,
        "left_semi",
    )
    flagged = join_lookup(
        snapshot_after.read(),
        late_closures.selectExpr(KEY, "true AS late_closure"),
        [KEY],
        KEY,
        "left",
    )
    return flagged.fillna({"late_closure": False}).withColumn(
        "next_cursor", time_literal(summary.cursor_after)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records of every run, including empty runs, and return the published summaries."""
    raw = read_raw(spark, data_dir)
    warehouse = create_warehouse_from(spark, data_dir)
    runs = read_runs(spark, data_dir).unionByName(
        raw.select("run_id"), allowMissingColumns=True
    )
    run_dates = dict(
        runs.groupBy("run_id").agg(F.to_date(F.max("started_at"))).collect()
    )
    load_runs(warehouse, to_json_records(from_raw_table(raw)), run_dates)
    return warehouse.summaries.read()


def daily_load_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every pending run from the source's response pages and return the table."""
    warehouse = create_warehouse_from(spark, data_dir)
    load_pages(warehouse, read_pages(spark, data_dir))
    return warehouse.table.read()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the staged load at its middle run, restart it and return the run log."""
    staged = read_staged(spark, data_dir)
    run_ids = sorted(staged.agg(F.collect_set("run_id")).first()[0])

    def fail_on_middle_run(run_id: int) -> None:
        if run_id == run_ids[(len(run_ids) - 1) // 2]:
            raise InjectedFailure

    warehouse = create_warehouse_from(spark, data_dir)
    with suppress(InjectedFailure):
        load_staged(warehouse, staged, after_rows=fail_on_middle_run)
    restarted_warehouse = Warehouse(spark, warehouse.folder)
    load_staged(restarted_warehouse, staged)
    return build_run_log(restarted_warehouse)


def upsert_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batches into the stored table and return it."""
    table = create_warehouse_from(spark, data_dir).table
    table.upsert(read_staged(spark, data_dir))
    return table.read()


def sql_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the table in the catalog and query its daily counts before and after upserting the staged batches."""
    table = create_warehouse_from(spark, data_dir).table
    name = files.unique_name("service_requests").replace("-", "_")
    table.expose(name)
    counts_before = materialize(
        spark.sql(_DAILY_COUNTS_SQL, {"stage": "adopted", "name": name})
    )
    table.upsert(read_staged(spark, data_dir))
    return counts_before.union(
        spark.sql(_DAILY_COUNTS_SQL, {"stage": "loaded", "name": name})
    )


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all but the last two staged runs into a new base, then read it merged with the remaining change log."""
    table = create_warehouse_from(spark, data_dir).table
    table.upsert(read_staged(spark, data_dir))
    runs_to_compact = table.snapshot().state.waiting_runs[:-UNCOMPACTED_RUNS]
    if runs_to_compact:
        table.compact(through_run=runs_to_compact[-1])
    return table.snapshot().read_versioned().select(*TABLE_COLUMNS, "waiting")


def rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw records, rebuild the table from the landing directory alone and return it."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    write_landing(
        to_json_records(from_raw_table(read_raw(spark, data_dir))), warehouse.landing
    )
    recovery.rebuild_table(warehouse)
    return warehouse.table.read()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records, replay quarantined ones with the repair rules and return each one's outcome."""
    warehouse = create_warehouse_from(spark, data_dir)
    records = from_raw_table(read_raw(spark, data_dir))
    run_concurrently(
        spark,
        lambda: warehouse.table.commit(
            warehouse.table.write(filter_loadable(deduplicate_with_stats(records)))
        ),
        lambda: recovery.quarantine(warehouse, records),
    )
    replayed = recovery.replay_quarantine(warehouse).withColumnRenamed(
        "position", "record_id"
    )
    return replayed.select(
        "record_id",
        "run_id",
        KEY,
        "created_date",
        "closed_date",
        "outcome",
        "table_status",
    )


def _prepare_latest_run(
    warehouse: Warehouse, data_dir: str, lookback: timedelta = timedelta(0)
) -> Run | None:
    """Seed the warehouse with the latest run's starting cursor and return that run, or None if there are no runs."""
    latest_run = read_runs(warehouse.spark, data_dir).orderBy(F.desc("run_id")).first()
    if latest_run is None:
        return None
    warehouse.cursor.save(latest_run.run_id - 1, latest_run.cursor_text)
    return Run(latest_run.run_id, latest_run.started_at, lookback)
