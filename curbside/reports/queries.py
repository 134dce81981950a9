"""Entry points that run the reports on the stored table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.calendar import filter_last_days
from curbside.reports import charts, daily, history
from curbside.reports.publish import publish_reports, read_all_reports
from curbside.sources.tables import read_recent_requests, read_requests
from curbside.storage.outputs import VersionedOutput
from curbside.storage.scratch import new_scratch_path


def _read_last_days(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    return daily.with_unit_count(
        filter_last_days(read_recent_requests(spark, data_dir, days), days)
    )


def _read_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_last_days(spark, data_dir, 1)


def _read_latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_last_days(spark, data_dir, daily.REPORT_DAYS)


def daily_volume_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, closed and open counts for the latest seven days that have requests."""
    return daily.latest_metrics(
        daily.with_unit_count(read_recent_requests(spark, data_dir, daily.REPORT_DAYS))
    )


def top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent complaint types on the latest day."""
    return daily.top_complaints(_read_latest_day(spark, data_dir))


def top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten agencies with the most requests on the latest day."""
    return daily.top_agencies(_read_latest_day(spark, data_dir))


def borough_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day and borough over the last seven calendar days."""
    return daily.borough_trends(_read_latest_week(spark, data_dir))


def status_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day and status over the last seven calendar days."""
    return daily.status_trends(_read_latest_week(spark, data_dir))


def ranked_bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the latest day's two top-ten bar charts."""
    return charts.ranked_bars(
        charts.build_top_n_reports(_read_latest_day(spark, data_dir))
    )


def borough_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the borough line chart."""
    return charts.borough_series(borough_trends(spark, data_dir))


def status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the stacked status chart."""
    return charts.status_matrix(status_trends(spark, data_dir))


def publish_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports and the metrics CSV, and return the published reports as one DataFrame."""
    output = VersionedOutput(spark, new_scratch_path(spark, "reports"))
    publish_reports(read_recent_requests(spark, data_dir, daily.REPORT_DAYS), output)
    return read_all_reports(output.current())


def daily_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the volume and status report for every day of the table's history."""
    report = history.metrics_history(read_requests(spark, data_dir))
    return VersionedOutput(spark, new_scratch_path(spark, "metrics-history")).replace(
        report
    )


def daily_top_ten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both top-ten reports for every day, with each entry's rank on the previous day."""
    return history.top_ten_history(read_requests(spark, data_dir))
