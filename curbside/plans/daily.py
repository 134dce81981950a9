"""Daily incremental load: pull, land, clean, validate, upsert, report, and finally save the cursor.

Every step is idempotent, so a run that fails at any point can be completed by rerunning it.
Failed quality checks are recorded but do not block the load.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.times import as_utc, time_literal
from curbside.plans.publishing import publish_load_results, upsert_changes
from curbside.plans.warehouse import Warehouse
from curbside.quality.checks import (
    build_audit_rows,
    build_check_results,
    aggregate_run_metrics,
)
from curbside.quality.cleaning import deduplicate_with_stats, filter_loadable
from curbside.reports.summary import Verdict
from curbside.session import run_concurrently
from curbside.sources.cursor import cursor_text
from curbside.sources.landing import (
    to_json_records,
    from_raw_table,
    write_landing,
    read_landing,
)
from curbside.sources.pages import explode_json_records
from curbside.sources.pull import MAX_PAGES, PAGE_SIZE, pull_after
from curbside.sources.remote import PageSource, fetch_pages
from curbside.storage.scratch import cached, create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Parameters for one pull. Later runs have higher IDs, and ``now`` is used as the current time.

    ``lookback`` starts the pull that long before the cursor, to catch late-arriving requests and recent updates.
    ``after`` overrides the saved cursor, for an initial load or a backfill.
    """

    run_id: int
    now: datetime
    lookback: timedelta = timedelta(0)
    after: datetime | None = None

    def cursor(self, warehouse: Warehouse) -> datetime:
        """Return the exclusive lower bound for this run's new records, in UTC and truncated to the second."""
        if self.after:
            return as_utc(self.after).replace(microsecond=0)
        return warehouse.cursor.resolve(self.run_id, self.now)


@dataclass(frozen=True)
class RunSummary:
    """A run's audit table row. If a bad page ended the pull early (``cut_short``), the status is always FAIL."""

    run_id: int
    pulled_rows: int
    upserted_rows: int
    future_rows: int
    quality_status: str
    cursor_after: datetime | None
    cut_short: bool


def run_daily(
    warehouse: Warehouse, source: DataFrame, run: Run, row_limit: int | None = None
) -> RunSummary:
    """Load records created after the cursor from a source table with the ``raw_requests`` schema.

    If ``row_limit`` is set, only the oldest new records are loaded and the rest are left for the next run.
    """
    cursor = run.cursor(warehouse)
    pulled = from_raw_table(pull_after(source, cursor, row_limit, run.lookback))
    records = pulled.withColumns(
        {
            "run_id": F.lit(run.run_id).cast("bigint"),
            "received_at": time_literal(run.now),
        }
    )
    return _land_and_load(warehouse, to_json_records(records), run, cursor)


def run_daily_from_remote(
    warehouse: Warehouse,
    source: PageSource,
    run: Run,
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
) -> RunSummary:
    """Load records after the cursor from the remote source, up to the page limit.

    The source may change between attempts, so a retry numbers its pages after those already landed for the run.
    """
    spark = warehouse.spark
    cursor = run.cursor(warehouse)
    fetch_result = fetch_pages(
        spark, source, run.run_id, run.now, cursor, page_size, max_pages, run.lookback
    )
    page_offset = (
        read_landing(spark, warehouse.landing, [run.run_id])
        .agg(F.max("page_id"))
        .first()[0]
        or 0
    )
    pages = fetch_result.pages.withColumn("page_id", F.col("page_id") + page_offset)
    return _land_and_load(
        warehouse,
        explode_json_records(pages),
        run,
        cursor,
        cut_short=not fetch_result.complete,
    )


def load_pages(warehouse: Warehouse, pages: DataFrame) -> list[RunSummary]:
    """Load every run in the response pages, without filtering by cursor."""
    return load_runs(warehouse, explode_json_records(pages), get_run_dates(pages))


def load_runs(
    warehouse: Warehouse, records: DataFrame, run_dates: Mapping[int, date | None]
) -> list[RunSummary]:
    """Land and load multiple runs in one pass, with the same result as loading them sequentially."""
    write_landing(records, warehouse.landing, list(run_dates), compress=True)
    cursor = warehouse.cursor.resolve(min(run_dates)) if run_dates else None
    return _load_landed_runs(
        warehouse, run_dates, cursor, next_cursor=F.col("newest_second")
    )


def get_run_dates(pages: DataFrame) -> dict[int, date]:
    """Map each run ID in the response pages to the date of its first fetch."""
    return dict(pages.groupBy("run_id").agg(F.to_date(F.min("fetched_at"))).collect())


def _land_and_load(
    warehouse: Warehouse,
    records: DataFrame,
    run: Run,
    cursor: datetime,
    cut_short: bool = False,
) -> RunSummary:
    """Land and load one pull. The cursor never moves backward, even if a lookback returns only older records."""
    write_landing(records, warehouse.landing, [run.run_id], compress=True)
    # An incomplete pull may be missing records from its last second, so the next pull re-reads that second.
    next_cursor = F.greatest(
        F.col("newest_second") - timedelta(seconds=int(cut_short)), time_literal(cursor)
    )
    (summary,) = _load_landed_runs(
        warehouse, {run.run_id: as_utc(run.now).date()}, cursor, next_cursor, cut_short
    )
    return summary


def _load_landed_runs(
    warehouse: Warehouse,
    run_dates: Mapping[int, date | None],
    cursor_before: datetime | None,
    next_cursor: Column,
    cut_short: bool = False,
) -> list[RunSummary]:
    """Run the steps that follow landing. ``next_cursor`` is an expression evaluated on each run's metrics."""
    spark = warehouse.spark
    run_ids = spark.range(1).select(
        F.explode(F.lit(list(run_dates)).cast("array<bigint>")).alias("run_id")
    )
    with cached(
        deduplicate_with_stats(read_landing(spark, warehouse.landing, list(run_dates)))
    ) as deduplicated:
        # Run these actions sequentially: if concurrent, both would miss the cache and try to populate it.
        upsert_changes(warehouse, filter_loadable(deduplicated))
        metrics_query = aggregate_run_metrics(deduplicated, run_ids).withColumn(
            "newest_second", next_cursor
        )
        metric_rows = metrics_query.collect()

    # Record results only after the upsert has been committed.
    run_metrics = create_local_df(spark, metric_rows, metrics_query.schema.toDDL())
    audit = build_audit_rows(run_metrics, cursor_before).withColumn(
        "cut_short", F.lit(cut_short)
    )
    audit = audit.withColumn(
        "quality_status", F.expr("IF(cut_short, 'FAIL', quality_status)")
    )
    verdicts = [
        Verdict.of(
            r.run_id, run_dates[r.run_id], r.batch_rows, r.batch_bad_boroughs, cut_short
        )
        for r in metric_rows
    ]
    audit_rows, *_ = run_concurrently(
        spark,
        audit.collect,
        lambda: publish_load_results(warehouse, verdicts),
        lambda: warehouse.quality.replace_runs(build_check_results(run_metrics)),
        lambda: warehouse.audit.replace_runs(audit),
    )

    summaries = [RunSummary(**row.asDict()) for row in sorted(audit_rows)]
    for summary in summaries:
        if summary.upserted_rows:
            warehouse.cursor.save(summary.run_id, cursor_text(summary.cursor_after))
        log.info("Finished %s", summary)
    return summaries
