"""Storage layout for all data and state persisted by the load jobs, under one root directory."""

from pyspark.sql import SparkSession

from curbside.reports.publish import REPORTS, read_chart_data
from curbside.reports.summary import SummaryStore
from curbside.sources.cursor import CursorStore
from curbside.sources.landing import read_landing
from curbside.sources.tables import table_path
from curbside.storage.outputs import VersionedOutput
from curbside.storage.requests import RequestTable
from curbside.storage.scratch import new_scratch_path


class Warehouse:
    """The paths and stores of one deployment. Creates the requests table on initialization if it does not exist.

    ``adopt`` is the path of existing Parquet data to use as a new table's initial contents.
    """

    def __init__(self, spark: SparkSession, folder: str, adopt: str | None = None):
        self.spark = spark
        self.folder = folder
        self.landing = f"{folder}/landing"
        self.quarantine = f"{folder}/quarantine"
        self.table = RequestTable(spark, f"{folder}/requests").create(adopt)
        self.quality = VersionedOutput(spark, f"{folder}/quality")
        self.audit = VersionedOutput(spark, f"{folder}/audit")
        self.reports = VersionedOutput(spark, f"{folder}/reports")
        self.summaries = SummaryStore(spark, f"{folder}/summary")
        self.cursor = CursorStore(spark, f"{folder}/cursor")
        # Staged batches are a separate feed, with run IDs independent of the daily pulls.
        self.staged_cursor = CursorStore(spark, f"{folder}/staged_cursor")

    def register_views(self) -> list[str]:
        """Register the warehouse's current contents as Spark SQL temp views and return the view names."""
        views = {
            "service_requests": self.table.read(),
            "landed_records": read_landing(self.spark, self.landing),
        }
        views["daily_summary"] = self.summaries.read()
        outputs = {"quality_checks": self.quality, "run_audit": self.audit}
        views |= {
            name: output.read() for name, output in outputs.items() if output.exists()
        }
        if self.reports.exists():
            published = self.reports.current()
            views |= {name: published.read(name) for name in REPORTS} | read_chart_data(
                published
            )
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def obsolete(self) -> list[str]:
        """Return the directories superseded by later writes."""
        return [
            path
            for store in (self.table, self.quality, self.audit, self.reports)
            for path in store.obsolete()
        ]


def create_warehouse_from(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in shared scratch storage, seeded with the ``service_requests`` table in ``data_dir``."""
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        adopt=table_path(data_dir, "service_requests"),
    )
