"""Status transitions between loads, and report counts maintained incrementally from status deltas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.changes.versions import with_previous_content
from curbside.functions.rules import request_date, status_counts
from curbside.operators.ordering import top_n_per_group
from curbside.reports.daily import REPORT_DAYS
from curbside.schema import KEY
from curbside.storage.outputs import VersionedOutput
from curbside.storage.scratch import materialize


def count_transitions(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Count status transitions per agency, with each one's share of all transitions from the same status."""
    from_status_window = Window.partitionBy("agency", "from_status")
    return (
        with_previous_content(requests, staged, ["agency", "status"])
        .filter("previous IS NOT NULL AND NOT content.status <=> previous.status")
        .selectExpr(
            KEY,
            "content.agency",
            "previous.status AS from_status",
            "content.status AS to_status",
        )
        .groupBy("agency", "from_status", "to_status")
        .agg(F.count("*").alias("transitions"), F.count_distinct(KEY).alias("requests"))
        .withColumn(
            "share",
            F.col("transitions") / F.sum("transitions").over(from_status_window),
        )
    )


def compute_status_deltas(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute each run's net change in the request count per day and status."""
    return (
        with_previous_content(requests, staged, ["created_date", "status"])
        .selectExpr("run_id", "stack(2, content, 1, previous, -1) AS (request, sign)")
        .filter("request IS NOT NULL")
        .groupBy(
            "run_id",
            F.to_date("request.created_date").alias("request_date"),
            "request.status",
        )
        .agg(F.sum("sign").alias("delta"))
        .filter("delta != 0")
    )


def replay_metrics(
    requests: DataFrame, staged: DataFrame, days: int = REPORT_DAYS
) -> DataFrame:
    """Reconstruct the volume and status report as of each run, with the changes that run made to it.

    Published metrics are revised as requests close or arrive late; this quantifies the revisions. The table
    is aggregated once, and the snapshot after each run is derived from a running sum of the deltas.
    """
    initial_counts = requests.groupBy(request_date(), "status").agg(
        F.count("*").alias("delta")
    )
    deltas = materialize(
        compute_status_deltas(requests, staged).unionByName(
            initial_counts, allowMissingColumns=True
        )
    )
    # Add a placeholder row per day and run, so that a day also appears in runs that don't change it.
    run_ids = staged.agg(F.collect_set("run_id")).scalar()
    placeholders = (
        deltas.select("request_date")
        .distinct()
        .withColumn("run_id", F.explode(run_ids))
    )
    cumulative_window = Window.partitionBy("request_date").orderBy(
        F.asc_nulls_first("run_id")
    )
    metric_cols = ("total_requests", "closed_requests", "open_requests")
    snapshots = (
        deltas.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("run_id", "request_date")
        .agg(*status_counts(weight="delta"))
        .withColumns(
            {
                "total_change": F.col("total_requests"),
                "closed_change": F.col("closed_requests"),
            }
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in metric_cols}
        )
        .filter("run_id IS NOT NULL AND total_requests > 0")
    )
    return top_n_per_group(snapshots, ["run_id"], [F.desc("request_date")], days).drop(
        "rank"
    )


class StatusCounts:
    """Incrementally maintained request counts per day and status, initialized from the full table on first use.

    Applied run ids are stored with the counts, so applying a run is idempotent. An out-of-order run changes
    the versions that later runs replaced, so it triggers a full recompute.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._output = VersionedOutput(spark, path)

    def read(self) -> DataFrame:
        """Return the ``count`` for each ``request_date`` and ``status`` with at least one request."""
        return self._output.read("counts").filter("count > 0")

    def apply(self, requests: DataFrame, staged: DataFrame) -> DataFrame:
        """Apply any runs not yet applied, and return their deltas and the resulting counts.

        ``requests`` is the table as it was before any of the ``staged`` runs.
        """
        applied_runs = (
            set(self._output.current().notes["runs"])
            if self._output.exists()
            else set()
        )
        new_runs = set(staged.agg(F.collect_set("run_id")).first()[0]) - applied_runs
        deltas = compute_status_deltas(requests, staged)
        is_new_run = F.col("run_id").isin(sorted(new_runs))
        if applied_runs and max(applied_runs) <= min(
            new_runs, default=max(applied_runs)
        ):
            initial_counts = self._output.read("counts")
            deltas = deltas.filter(is_new_run)
        else:
            initial_counts = requests.groupBy(request_date(), "status").count()

        # The initial counts have a null run_id, so they sort first and seed the running total.
        entries = deltas.unionByName(
            initial_counts.withColumnRenamed("count", "delta"), allowMissingColumns=True
        )
        cumulative_window = Window.partitionBy("request_date", "status").orderBy(
            F.asc_nulls_first("run_id")
        )
        with self._output.new_edition() as version:
            ledger = version.write(
                entries.withColumn(
                    "count_after", F.sum("delta").over(cumulative_window)
                ),
                "ledger",
            )
            version.write(
                ledger.groupBy("request_date", "status").agg(
                    F.sum("delta").alias("count")
                ),
                "counts",
            )
            version.notes["runs"] = sorted(applied_runs | new_runs)
        return ledger.filter(is_new_run)
