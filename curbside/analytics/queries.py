"""Analytics queries over the requests table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbside.analytics import estimates, incidents, places, trends, workload
from curbside.sources.tables import read_recent_requests, read_requests
from curbside.storage.outputs import VersionedOutput
from curbside.storage.scratch import new_scratch_path


def resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resolution time statistics per agency and complaint type."""
    return workload.resolution_times(read_requests(spark, data_dir))


def open_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's end-of-day backlog for every day."""
    return workload.backlog_by_day(read_requests(spark, data_dir))


def open_request_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age distribution of open requests per agency and borough."""
    return workload.open_request_ages(read_requests(spark, data_dir))


def closure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each agency's requests still open, by days since creation."""
    return workload.closure_curve(read_requests(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's request volume by hour of the week."""
    return workload.hour_of_week_profile(read_requests(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and status counts by borough and complaint type, with subtotals."""
    return trends.volume_rollup(read_requests(spark, data_dir))


def weekly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five complaint types with the largest week-over-week change in each borough."""
    return trends.weekly_movers(read_recent_requests(spark, data_dir, days=14))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a complaint type's volume spiked above its trailing four-week baseline."""
    return trends.detect_volume_spikes(read_requests(spark, data_dir))


def repeat_complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of repeat requests with the same address and complaint type."""
    return incidents.find_episodes(read_requests(spark, data_dir))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to the incident it most likely reports."""
    return incidents.cluster_incidents(read_requests(spark, data_dir))


def zip_complaint_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP codes where a complaint type is at least twice as common as it is citywide."""
    return places.find_zip_hotspots(read_requests(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous regions with unusually high request density."""
    return places.find_dense_regions(read_requests(spark, data_dir))


def service_point_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place four crew depots per borough at the k-means centroids of its requests."""
    return places.place_depots(read_requests(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an address sketch per borough and week, and estimate distinct address counts from the sketches."""
    store = VersionedOutput(spark, new_scratch_path(spark, "address-sketches"))
    return estimates.estimate_addresses(
        store.replace(estimates.build_address_sketches(read_requests(spark, data_dir)))
    )


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of resolution time per agency and month."""
    return estimates.estimate_resolution_percentiles(read_requests(spark, data_dir))


def approx_frequent_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent (ZIP code, complaint type) pairs."""
    return estimates.find_frequent_complaints(read_requests(spark, data_dir))
