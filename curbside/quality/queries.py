"""Cleaning and data quality jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.quality import labels, records, table_audit
from curbside.quality.checks import (
    build_audit_rows,
    build_check_results,
    aggregate_run_metrics,
)
from curbside.quality.cleaning import (
    CHECKED_FIELDS,
    clean_batches,
    deduplicate_with_stats,
)
from curbside.schema import ARRIVAL_COLUMNS, KEY
from curbside.sources.landing import from_raw_table
from curbside.sources.tables import read_raw, read_requests, read_runs
from curbside.storage.outputs import VersionedOutput, append_by_run
from curbside.storage.scratch import new_scratch_path


def _read_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_raw_table(read_raw(spark, data_dir))


def _compute_all_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    records_to_check = _read_landed_records(spark, data_dir).select(
        *ARRIVAL_COLUMNS, "received_at", *CHECKED_FIELDS
    )
    return aggregate_run_metrics(
        deduplicate_with_stats(records_to_check), read_runs(spark, data_dir)
    )


def clean_landed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's landed records as a typed batch with one row per request."""
    return append_by_run(
        clean_batches(_read_landed_records(spark, data_dir)),
        new_scratch_path(spark, "batches"),
        [KEY],
    )


def check_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of the five quality checks for every run, before and after cleaning."""
    results = build_check_results(_compute_all_run_metrics(spark, data_dir))
    return VersionedOutput(spark, new_scratch_path(spark, "quality")).replace_runs(
        results
    )


def daily_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's pulled and upserted row counts, quality status and resulting cursor."""
    audit = build_audit_rows(_compute_all_run_metrics(spark, data_dir))
    return VersionedOutput(spark, new_scratch_path(spark, "audit")).replace_runs(audit)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record that is dropped or fails a check, partitioned by run and with all raw fields."""
    bad_records = records.find_bad_records(_read_landed_records(spark, data_dir))
    quarantined = append_by_run(
        bad_records, new_scratch_path(spark, "quarantine"), ["page_id", "position"]
    )
    return quarantined.selectExpr(
        "position AS record_id", "run_id", "reasons", "dropped", *CHECKED_FIELDS
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often each landed field is missing, blank, padded or unparseable, per run."""
    return records.profile_fields(_read_landed_records(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing harmless redeliveries from conflicting versions."""
    duplicates = records.find_duplicate_keys(_read_landed_records(spark, data_dir))
    return duplicates.withColumn("last_record_id", F.col("last_arrival.position")).drop(
        "last_arrival"
    )


def reconcile_landing_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed records that are missing from the stored table or differ from their stored row."""
    reconciled = records.reconcile(
        _read_landed_records(spark, data_dir), read_requests(spark, data_dir)
    )
    return reconciled.selectExpr(
        KEY, "position AS record_id", "state", "different_fields"
    )


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored requests that have invalid or inconsistent fields, and a violation count per rule."""
    return table_audit.write_audit(
        read_requests(spark, data_dir),
        VersionedOutput(spark, new_scratch_path(spark, "table-audit")),
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data freshness: empty days, load latency and late-arriving requests."""
    return table_audit.measure_freshness(read_requests(spark, data_dir))


def repair_borough_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a borough based on the ZIP code for each request with an unreliable borough value."""
    return table_audit.suggest_boroughs(read_requests(spark, data_dir))


def quality_audit_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = table_audit.SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible, weighted sample of each agency's requests for manual review."""
    return table_audit.draw_audit_sample(read_requests(spark, data_dir), size, seed)


def agency_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agency codes that appear under multiple names."""
    return labels.find_name_conflicts(read_requests(spark, data_dir))


def complaint_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each complaint type to its most frequent spelling."""
    return labels.map_label_variants(read_requests(spark, data_dir))


def weekly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the distributions of complaint types, agencies and boroughs."""
    return labels.measure_mix_drift(read_requests(spark, data_dir))
