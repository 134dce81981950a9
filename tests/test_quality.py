"""Tests for cleaning, batch quality checks and audits, using small synthetic inputs with hand-computed results."""

from datetime import date

from pyspark.sql import functions as F

from curbside.quality.checks import (
    build_audit_rows,
    build_check_results,
    aggregate_run_metrics,
)
from curbside.quality.cleaning import (
    clean_batches,
    deduplicate_with_stats,
    filter_loadable,
    type_records,
)
from curbside.quality.labels import map_label_variants, measure_mix_drift
from curbside.quality.records import find_bad_records, find_duplicate_keys, reconcile
from curbside.quality.table_audit import write_audit
from curbside.schema import FIELD_TYPES, FIELDS
from curbside.sources.landing import conform_to_schema
from curbside.sources.pages import explode_records
from curbside.storage.outputs import VersionedOutput
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    landed,
    page,
    make_raw_record,
    request,
    collect_rows,
)


def compute_run_metrics(spark, records, runs=(1,)):
    return aggregate_run_metrics(
        deduplicate_with_stats(landed(spark, records)),
        make_dataframe(spark, "load_runs", [{"run_id": run_id} for run_id in runs]),
    )


def get_failed_checks(spark, records):
    failed_df = build_check_results(compute_run_metrics(spark, records)).filter(
        "NOT passed"
    )
    return sorted(collect_rows(failed_df.select("stage", "check_name", "failed_rows")))


def test_arbitrary_dataframe_is_conformed_to_typed_schema(spark):
    nonconforming_df = spark.range(1).withColumns(
        {"status": F.lit(" x "), "unique_key": F.lit(1001), "unknown": F.lit(1)}
    )
    typed_df = type_records(conform_to_schema(nonconforming_df))
    assert typed_df.dtypes == list(FIELD_TYPES.items())
    assert typed_df.first().asDict() == {
        **dict.fromkeys(FIELDS),
        "unique_key": 1001,
        "status": "x",
    }


def test_cleaning_keeps_latest_loadable_record_without_merging_fields(spark):
    records = [
        make_raw_record(1, 1, "7", status="Open", borough="BRONX"),
        make_raw_record(2, 1, " 7.0", status="Closed"),
        make_raw_record(3, 1, "007", created="junk", status="Lost"),
        make_raw_record(4, 1, "7.5"),
        make_raw_record(0, 2, "7", incident_zip="\t01234 ", status=""),
    ]
    batches = clean_batches(landed(spark, records)).select(
        "run_id", "unique_key", "status", "borough", "incident_zip"
    )
    assert sorted(collect_rows(batches)) == [
        (1, 7, "Closed", None, None),
        (2, 7, "", None, "01234"),
    ]


def test_cleaning_empty_input_returns_full_schema(spark):
    batches = clean_batches(landed(spark, []))
    assert (batches.dtypes, batches.count()) == (
        [("run_id", "bigint"), *FIELD_TYPES.items()],
        0,
    )


def test_deduplication_paths_match_and_dropped_records_are_quarantined(
    spark, either_way
):
    records = explode_records(
        make_dataframe(spark, "api_pages", generate_edge_case_tables()["api_pages"])
    )
    batches = clean_batches(records)
    assert_same_rows(
        filter_loadable(deduplicate_with_stats(records)).select(*batches.columns),
        batches,
    )
    assert (
        batches.count() + find_bad_records(records).filter("dropped").count()
        == records.count()
    )


def test_valid_records_pass_every_check(spark):
    assert (
        get_failed_checks(
            spark,
            [
                make_raw_record(1, 1, "1001", borough="BROOKLYN"),
                make_raw_record(2, 1, "1002", borough=None),
            ],
        )
        == []
    )


def test_unknown_borough_fails_before_and_after_cleaning(spark):
    records = [
        make_raw_record(1, 1, "1", borough="Brooklyn"),
        make_raw_record(2, 1, "2", borough=""),
        make_raw_record(3, 1, "3", borough=" QUEENS\n"),
    ]
    assert get_failed_checks(spark, records) == [
        ("cleaned", "borough_valid", 2),
        ("typed", "borough_valid", 2),
    ]


def test_empty_stage_fails_only_not_empty_check(spark):
    assert get_failed_checks(spark, []) == [
        ("cleaned", "not_empty", 0),
        ("typed", "not_empty", 0),
    ]
    assert get_failed_checks(
        spark, [make_raw_record(1, 1, None), make_raw_record(2, 1, "x")]
    ) == [
        ("cleaned", "not_empty", 0),
        ("typed", "key_not_null", 2),
        ("typed", "key_unique", 1),
    ]


def test_empty_run_keeps_previous_cursor(spark):
    audit = build_audit_rows(
        compute_run_metrics(
            spark, [make_raw_record(1, 2, "1", "2030-01-01T10:00:00.9")], runs=[1, 2, 3]
        )
    )
    assert sorted(collect_rows(audit)) == [
        (1, 0, 0, 0, "FAIL", None),
        (2, 1, 1, 1, "PASS", at("2030-01-01 10:00")),
        (3, 0, 0, 0, "FAIL", at("2030-01-01 10:00")),
    ]


def test_refetched_page_is_not_a_conflict(spark):
    open_body = '[{"unique_key": "7", "status": "Open"}]'
    closed_body = '[{"unique_key": 7.0, "status": "Closed"}]'
    pages = [
        page(1, 1, open_body),
        page(2, 1, open_body),
        page(3, 2, open_body),
        page(4, 2, closed_body),
    ]
    duplicates_df = find_duplicate_keys(
        explode_records(make_dataframe(spark, "api_pages", pages))
    )
    assert collect_rows(duplicates_df) == [
        (7, 4, 2, 2, 1, {"run_id": 2, "page_id": 4, "position": 0})
    ]


def test_versions_are_compared_by_typed_values(spark):
    cases = [
        ({"status": "Open"}, {"status": " Open\t"}, 1),
        ({"latitude": "0.0"}, {"latitude": "-0.0"}, 1),
        (
            {"closed_date": "2024-04-22T10:00Z"},
            {"closed_date": "2024-04-22T12:00+02:00"},
            1,
        ),
        ({"created": None}, {"created": "unknown"}, 1),
        (
            {"closed_date": "2024-04-22T10:00:00.000001"},
            {"closed_date": "2024-04-22T10:00:00.000002"},
            2,
        ),
        ({"latitude": "0.3"}, {"latitude": "0.30000000000000004"}, 2),
        ({"status": None}, {"status": ""}, 2),
        ({"agency": "A"}, {"agency_name": "A"}, 2),
        ({"agency": "AB", "agency_name": "C"}, {"agency": "A", "agency_name": "BC"}, 2),
        # Synthetic hex values that decode to strings differing only in an invalid UTF-8 byte.
        ({"descriptor": "61FE61"}, {"descriptor": "61FF61"}, 2),
    ]
    rows = [
        make_raw_record(2 * key + i, 1, str(key), **case[i])
        for key, case in enumerate(cases)
        for i in (0, 1)
    ]
    records = landed(spark, rows).withColumn(
        "descriptor", F.unhex("descriptor").cast("string")
    )
    duplicates_df = find_duplicate_keys(records).select(
        "unique_key", "versions", "conflicting_runs"
    )
    assert_same_rows(
        duplicates_df,
        [(key, versions, versions - 1) for key, (*_, versions) in enumerate(cases)],
    )


def test_duplicate_counts_handle_identical_rows_null_keys_and_null_run_ids(spark):
    multi_run_rows = [
        make_raw_record(9, 1, "7"),
        make_raw_record(2, 2, "7"),
        make_raw_record(3, 2, "7", status="Closed"),
        make_raw_record(4, 3, "07"),
    ]
    null_run_rows = [
        make_raw_record(10, 1, "5"),
        make_raw_record(11, 2, "5"),
        *[make_raw_record(12, 1, key) | {"run_id": None} for key in "566"],
    ]
    other_rows = [
        make_raw_record(5, 1, "8"),
        make_raw_record(5, 1, "8"),
        make_raw_record(6, 1, "9"),
        make_raw_record(7, 1, None),
        make_raw_record(8, 1, None),
        make_raw_record(1, 1, "x"),
    ]
    records = landed(spark, [*multi_run_rows, *null_run_rows, *other_rows])
    duplicates_df = find_duplicate_keys(records).withColumn(
        "last_arrival", F.col("last_arrival.position")
    )
    assert_same_rows(
        duplicates_df, [(7, 4, 3, 2, 1, 4), (5, 2, 2, 2, 0, 11), (8, 2, 1, 1, 0, 5)]
    )
    assert find_duplicate_keys(landed(spark, [])).isEmpty()


def test_reconcile_reports_mismatched_fields_and_missing_rows(spark):
    created = "2024-04-22 10:00"
    records = landed(
        spark,
        [
            make_raw_record(1, 1, "1", status=" Open"),
            make_raw_record(2, 1, "2", agency="A"),
            make_raw_record(3, 1, "3"),
        ],
    )
    stored_df = make_dataframe(
        spark,
        "service_requests",
        [request(key, created, status="Open") for key in (1, 2, 4)],
    )
    assert sorted(
        collect_rows(
            reconcile(records, stored_df).select(
                "unique_key", "state", "different_fields"
            )
        )
    ) == [
        (1, "same", []),
        (2, "different", ["agency", "status"]),
        (3, "missing", []),
    ]


def test_table_audit_writes_violations_and_rule_counts(spark, tmp_path):
    requests = [
        request(1),
        request(2, status="Closed", latitude=40.7),
        request(3, latitude=0.0, longitude=0.0),
    ]
    output = VersionedOutput(spark, str(tmp_path))
    write_audit(make_dataframe(spark, "service_requests", requests), output)
    assert output.read("violations").count() == 3
    assert_same_rows(
        output.read("rule_counts"), [("bad_coordinates", 2), ("closed_without_date", 1)]
    )


def test_label_variants_are_within_one_edit_and_have_matching_digits(spark):
    text_label_counts = {"Noise": 9, "NOISE": 1, "Nose": 3, "Nos": 1, "Niose": 1}
    numbered_label_counts = {
        "Route 12": 5,
        "Route 13": 1,
        "Route 1": 1,
        "route  12x": 1,
    }
    requests = [
        request(0, complaint_type=label)
        for label, count in (text_label_counts | numbered_label_counts).items()
        for _ in range(count)
    ]
    variants = map_label_variants(
        make_dataframe(spark, "service_requests", requests)
    ).filter("complaint_type != usual_label")
    expected = {
        "NOISE": "Noise",
        "Nose": "Noise",
        "Nos": "Nose",
        "Niose": "Nose",
        "route  12x": "Route 12",
    }
    assert (
        dict(collect_rows(variants.select("complaint_type", "usual_label"))) == expected
    )


def test_drift_compares_only_consecutive_weeks(spark):
    agencies_by_day = {
        "2024-01-01": ["A", "A", "B", None],
        "2024-01-14": ["A", "C"],
        "2024-01-22": ["A"],
    }
    requests = [
        request(0, day, agency=agency)
        for day, agencies in agencies_by_day.items()
        for agency in agencies
    ]
    drift = measure_mix_drift(
        make_dataframe(spark, "service_requests", requests), ["agency"]
    )
    assert collect_rows(drift) == [("agency", date(2024, 1, 8), 2, 0.5, 1, 2)]
