"""Load cleaned batches one run at a time, with a run log that lets an interrupted job resume."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.changes.versions import with_previous_content
from curbside.functions.rules import status_counts
from curbside.plans.warehouse import Warehouse
from curbside.session import run_concurrently
from curbside.sources.cursor import cursor_text
from curbside.storage.requests import staged_to_changes

RUN_LOG_METRICS = ("upserted_rows", "table_rows", "closed_rows")


def load_staged(
    warehouse: Warehouse,
    staged: DataFrame,
    after_rows: Callable[[int], None] | None = None,
) -> None:
    """Load all runs not logged as finished, in order, including those with a lower ID than a finished run.

    Rows for all pending runs are written, and their upsert stats computed, in one pass. Each run then
    commits its rows before saving its cursor and log entry. A run interrupted between those two steps
    is already in the table, so reloading it changes no rows or totals.
    ``after_rows`` is called with the run ID between the two steps.
    """
    table = warehouse.table
    finished_runs = warehouse.staged_cursor.finished_runs()
    pending = staged.filter(~F.col("run_id").isin(finished_runs))
    stored = table.snapshot().read_fields()
    batch, run_stats, totals = run_concurrently(
        warehouse.spark,
        lambda: table.write(staged_to_changes(pending)),
        _upsert_stats_per_run(stored, pending).collect,
        stored.agg(*status_counts()).first,
    )

    table_rows = totals.total_requests
    closed_rows = totals.closed_requests
    for run in sorted(run_stats):
        table.commit(batch.only([run.run_id]))
        if after_rows:
            after_rows(run.run_id)
        table_rows += run.inserted_rows
        closed_rows += run.closed_change
        if finished_runs and min(run_stats).run_id < finished_runs[-1]:
            # An out-of-order run only affects requests absent from later runs, so recount the totals from the table.
            table_rows, closed_rows, _ = (
                table.snapshot().read_fields().agg(*status_counts()).first()
            )
        warehouse.staged_cursor.save(
            run.run_id,
            cursor_text(run.newest),
            upserted_rows=run.upserted_rows,
            table_rows=table_rows,
            closed_rows=closed_rows,
        )
    table.compact_if_due()


def build_run_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per finished run with its upserted row count, the resulting table totals and its saved cursor."""
    return warehouse.staged_cursor.log(*RUN_LOG_METRICS)


def _upsert_stats_per_run(stored: DataFrame, pending: DataFrame) -> DataFrame:
    # Only the status of stored rows is needed; keeping created_date would double the join's shuffle size.
    statuses = stored.withColumn("created_date", F.lit(None).cast("timestamp_ntz"))
    return (
        with_previous_content(statuses, pending, ["created_date", "status"])
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS upserted_rows"),
            F.expr("count_if(previous IS NULL) AS inserted_rows"),
            F.expr(
                "count_if(content.status = 'Closed') - count_if(previous.status = 'Closed') AS closed_change"
            ),
            F.expr("max(content.created_date) AS newest"),
        )
    )
