"""Publish the five reports and the metrics CSV together, from a single table snapshot.

Only the table's most recent days are read. They are aggregated once, and every report is derived from those counts.
The CSV is written to a fixed path next to the output versions, so dashboards don't need to resolve a version.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbside.functions.rules import request_date, status_counts
from curbside.functions.times import date_literal
from curbside.operators.calendar import candidate_start_days
from curbside.operators.ordering import top_n_per_group
from curbside.reports import charts, daily
from curbside.session import run_concurrently
from curbside.storage import files
from curbside.storage.outputs import OutputVersion, VersionedOutput
from curbside.storage.scratch import materialize_with_metrics
from curbside.storage.snapshot import Snapshot

REPORTS = (
    "metrics",
    "top_complaints",
    "top_agencies",
    "borough_trends",
    "status_trends",
)
METRICS_CSV = "latest_metrics.csv"


def publish_reports(requests: DataFrame, output: VersionedOutput) -> list[Row]:
    """Atomically replace the set of published reports and return the metrics."""
    return _publish_from_windows([requests], output)


def publish_table(table: Snapshot, output: VersionedOutput) -> list[Row]:
    """Like ``publish_reports``, but read from the stored table without listing the files of earlier weeks."""
    return _publish_from_windows(_iter_widening_windows(table), output)


def metrics_after_runs(table: Snapshot, runs: Sequence[int]) -> dict[int, list[Row]]:
    """Compute the metrics as of each run in one pass, as if the pending runs had been loaded sequentially."""
    metrics: dict[int, list[Row]] = {}
    for start_day in (
        candidate_start_days(table.base_days(), daily.REPORT_DAYS) if runs else ()
    ):
        count_deltas = (
            table.read_by_run(start_day)
            .select(
                request_date(),
                "status",
                F.expr("stack(2, from_run, 1, until_run, -1) AS (moved_in, count)"),
            )
            .groupBy("request_date", "status", "moved_in")
            .agg(F.sum("count").alias("count"))
        )
        daily_counts = (
            count_deltas.withColumn(
                "run_id", F.explode(F.lit(list(runs)).cast("array<bigint>"))
            )
            .filter("moved_in <= run_id")
            .groupBy("run_id", "request_date")
            .agg(*status_counts(weight="count"))
            .filter("total_requests > 0")
        )
        latest = top_n_per_group(
            daily_counts, ["run_id"], [F.desc("request_date")], daily.REPORT_DAYS
        )
        metrics = {run_id: [] for run_id in runs}
        for run_id, _, row in sorted(
            latest.select(
                "run_id", "rank", F.struct(daily_counts.columns[1:])
            ).collect()
        ):
            metrics[run_id].append(row)
        if all(
            len(run_metrics) == daily.REPORT_DAYS for run_metrics in metrics.values()
        ):
            break
    return metrics


def read_all_reports(version: OutputVersion) -> DataFrame:
    """Union all published reports, with columns ``report``, ``request_date``, ``label`` and ``count``."""
    reports = []
    for name in REPORTS:
        report = version.read(name)
        if name == "metrics":
            labels = ["total", "closed", "open"]
            report = report.toDF("request_date", *labels).unpivot(
                "request_date", labels, "label", "count"
            )
        reports.append(
            report.toDF("request_date", "label", "count").selectExpr(
                f"'{name}' AS report", "*"
            )
        )
    return reduce(DataFrame.unionByName, reports)


def read_chart_data(version: OutputVersion) -> dict[str, DataFrame]:
    """Return the published reports reshaped for charting, keyed by chart name."""
    return {
        "ranked_bars": charts.ranked_bars(
            read_all_reports(version).filter(
                F.col("report").isin(*charts.TOP_N_REPORTS)
            )
        ),
        "borough_series": charts.borough_series(version.read("borough_trends")),
        "status_matrix": charts.status_matrix(version.read("status_trends")),
    }


def _iter_widening_windows(table: Snapshot) -> Iterator[DataFrame]:
    """Yield the requests from the base's latest seven days onward, then longer lookbacks in case batches emptied some days."""
    return map(
        table.read_fields, candidate_start_days(table.base_days(), daily.REPORT_DAYS)
    )


def _publish_from_windows(
    lookback_windows: Iterable[DataFrame], output: VersionedOutput
) -> list[Row]:
    for requests in lookback_windows:
        counts, observed = materialize_with_metrics(
            daily.tally(requests),
            F.expr("size(collect_set(request_date)) AS days"),
            F.expr("max(request_date) AS latest_day"),
        )
        if observed["days"] >= daily.REPORT_DAYS:
            break
    report_date = date_literal(observed["latest_day"])
    day_counts = counts.filter(F.col("request_date") == report_date)
    week_counts = counts.filter(
        F.datediff(report_date, "request_date") < daily.REPORT_DAYS
    )
    reports = {
        "metrics": daily.latest_metrics(counts),
        "top_complaints": daily.top_complaints(day_counts).select(
            report_date.alias("request_date"), "*"
        ),
        "top_agencies": daily.top_agencies(day_counts).select(
            report_date.alias("request_date"), "*"
        ),
        "borough_trends": _coalesce_and_sort_by_day(daily.borough_trends(week_counts)),
        "status_trends": _coalesce_and_sort_by_day(daily.status_trends(week_counts)),
    }
    with output.new_edition() as version:
        writes = [
            partial(version.write, report, name) for name, report in reports.items()
        ]
        metrics, *_ = run_concurrently(
            output.spark, reports["metrics"].collect, *writes
        )
    lines = [
        ",".join(map(str, values)) + "\n"
        for values in (reports["metrics"].columns, *metrics)
    ]
    files.write_text(output.spark, f"{output.folder}/{METRICS_CSV}", "".join(lines))
    return metrics


def _coalesce_and_sort_by_day(trends: DataFrame) -> DataFrame:
    """Repartition a week's counts so that they are written as one file, sorted by ascending date."""
    return trends.repartition(1).sortWithinPartitions(*trends.columns)
