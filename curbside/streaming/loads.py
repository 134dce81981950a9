"""Streaming jobs that load tables.

The stored table resolves row versions itself, so loading it needs no streaming state to handle late,
duplicate or replayed batches. Reports are computed from the table, because a streaming aggregation could
not retract a row that a later upsert replaces.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import has_bad_borough
from curbside.operators.calendar import filter_since_day
from curbside.operators.joins import broadcast_if_small, null_safe_join
from curbside.plans.daily import get_run_dates
from curbside.plans.publishing import publish_load_results, upsert_changes
from curbside.plans.warehouse import Warehouse
from curbside.quality.checks import build_check_results, aggregate_run_metrics
from curbside.quality.cleaning import (
    deduplicate_with_stats,
    filter_loadable,
    parse_loadable_records,
)
from curbside.reports.summary import Verdict
from curbside.schema import FIELDS, KEY, TYPED_RECORD_SCHEMA
from curbside.session import run_concurrently
from curbside.sources.pages import explode_records
from curbside.storage.batches import BatchTable
from curbside.storage.requests import staged_to_changes
from curbside.storage.scratch import cached, create_local_df, materialize_with_metrics
from curbside.streaming.running import deduplicate_stream, for_each_batch

_BATCH_CHECKS_SCHEMA = """
    batch_id bigint, run_id bigint, stage string, check_name string,
    failed_rows bigint, passed boolean, stage_passed boolean
"""


def ingest_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Append the loadable records of each incoming page to a table exactly once, and return the table."""
    records_df = parse_loadable_records(explode_records(pages)).select(
        "page_id", "position", "run_id", *FIELDS
    )
    writer = records_df.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        f"{folder}/table", checkpointLocation=f"{folder}/checkpoint"
    ).awaitTermination()
    return pages.sparkSession.read.schema(records_df.schema).parquet(f"{folder}/table")


def upsert_batches(
    staged_df: DataFrame, warehouse: Warehouse, refresh_reports: bool = False
) -> None:
    """Upsert cleaned micro-batches as they arrive, optionally publishing reports and summaries after each."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table.upsert(batch_df)
        warehouse.table.compact_if_due()

    def upsert_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        run_date = F.to_date(F.min("staged_at"))
        metrics_df = batch_df.groupBy("run_id").agg(
            run_date, F.count("*"), F.count_if(has_bad_borough())
        )
        run_metrics, _ = run_concurrently(
            warehouse.spark,
            metrics_df.collect,
            lambda: upsert_changes(warehouse, staged_to_changes(batch_df)),
        )
        publish_load_results(
            warehouse,
            [
                warehouse.summaries.with_earlier_parts(Verdict.of(*row))
                for row in run_metrics
            ],
        )

    for_each_batch(
        staged_df,
        f"{warehouse.folder}/checkpoints/staged",
        upsert_and_publish if refresh_reports else upsert_batch,
    )


def batch_checks_table(warehouse: Warehouse) -> BatchTable:
    """Return the table of quality check results written by ``load_arriving_pages``, per micro-batch and run."""
    return BatchTable(
        warehouse.spark, f"{warehouse.folder}/stream_quality", _BATCH_CHECKS_SCHEMA
    )


def load_arriving_pages(pages: DataFrame, warehouse: Warehouse) -> None:
    """Run the daily load as a stream: check quality, upsert and publish reports for each micro-batch of pages."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = warehouse.spark
        with cached(deduplicate_with_stats(explode_records(batch_df))) as deduped_df:
            metrics_df = aggregate_run_metrics(deduped_df, batch_df)
            run_metrics, run_dates, _ = run_concurrently(
                spark,
                metrics_df.collect,
                lambda: get_run_dates(batch_df),
                lambda: upsert_changes(warehouse, filter_loadable(deduped_df)),
            )
        checks_df = build_check_results(
            create_local_df(spark, run_metrics, metrics_df.schema.toDDL())
        )
        verdicts = [
            Verdict.of(
                r.run_id, run_dates[r.run_id], r.batch_rows, r.batch_bad_boroughs
            )
            for r in run_metrics
        ]
        run_concurrently(
            spark,
            lambda: batch_checks_table(warehouse).append(
                batch_id, checks_df.selectExpr(f"{batch_id}L AS batch_id", "*")
            ),
            lambda: publish_load_results(
                warehouse, list(map(warehouse.summaries.with_earlier_parts, verdicts))
            ),
        )

    for_each_batch(pages, f"{warehouse.folder}/checkpoints/pages", process_batch)


def drop_redelivered_records(
    raw_df: DataFrame, requests_df: DataFrame, folder: str
) -> DataFrame:
    """Emit each version of a request once, skipping those already in ``requests_df``; return all emitted rows."""
    versions_table = BatchTable(
        raw_df.sparkSession, f"{folder}/table", TYPED_RECORD_SCHEMA
    )

    def append_new_versions(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, metrics = materialize_with_metrics(
            batch_df, F.expr("to_date(min(created_date)) AS first_day")
        )
        keys_df = broadcast_if_small(
            incoming_df.select(KEY).distinct(), metrics["rows"]
        )
        existing_df = filter_since_day(requests_df, metrics["first_day"]).join(
            keys_df, KEY, "left_semi"
        )
        versions_table.append(
            batch_id, null_safe_join(incoming_df, existing_df, FIELDS, "left_anti")
        )

    for_each_batch(
        deduplicate_stream(parse_loadable_records(raw_df.select(*FIELDS))),
        f"{folder}/checkpoint",
        append_new_versions,
    )
    return versions_table.read()
