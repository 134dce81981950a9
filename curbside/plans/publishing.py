"""Final steps shared by batch and streaming loads: upsert the batch, then publish reports and summaries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from curbside.plans.warehouse import Warehouse
from curbside.reports.publish import metrics_after_runs, publish_table
from curbside.reports.summary import Verdict
from curbside.session import run_concurrently


def upsert_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert versioned rows, and convert adopted data to the table's layout so reports scan only recent weeks."""
    table = warehouse.table
    batch, _ = run_concurrently(
        warehouse.spark, partial(table.write, changes), table.lay_out
    )
    table.commit(batch)


def publish_load_results(warehouse: Warehouse, verdicts: Sequence[Verdict]) -> None:
    """Refresh the reports and publish each loaded run's summary with the metrics as of that run."""
    snapshot, verdicts = warehouse.table.snapshot(), sorted(
        verdicts, key=lambda verdict: verdict.run_id
    )
    latest_metrics, metrics_by_run = run_concurrently(
        warehouse.spark,
        partial(publish_table, snapshot, warehouse.reports),
        partial(
            metrics_after_runs, snapshot, [verdict.run_id for verdict in verdicts[:-1]]
        ),
    )
    for verdict in verdicts:
        warehouse.summaries.publish(
            verdict, metrics_by_run.get(verdict.run_id, latest_metrics)
        )
    warehouse.table.compact_if_due()
