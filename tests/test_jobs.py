"""End-to-end tests for the load jobs, including reruns and mid-run failures."""

import json
from dataclasses import astuple
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from curbside.plans import publishing
from curbside.plans.daily import (
    Run,
    load_pages,
    load_runs,
    run_daily,
    run_daily_from_remote,
)
from curbside.plans.recovery import quarantine_landed, rebuild_table, replay_quarantine
from curbside.plans.staged import load_staged, build_run_log
from curbside.plans.warehouse import Warehouse
from curbside.reports.publish import METRICS_CSV
from curbside.sources.landing import to_json_records, read_landing
from curbside.sources.tables import read_pages, read_staged, table_path
from curbside.storage.requests import RequestTable
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    at,
    make_dataframe,
    landed,
    make_raw_record,
    make_fake_api,
    collect_rows,
    make_staged_row,
    write_tables,
)

NOW = at("2024-04-22 11:00")
CSV_HEADER = "request_date,total_requests,closed_requests,open_requests"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


@pytest.fixture
def filled_warehouse(spark, data_dir, tmp_path):
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        adopt=table_path(data_dir, "service_requests"),
    )


@pytest.fixture
def source(spark):
    records = [
        make_raw_record(1, 1, "1", "2024-04-21T11:00:00.000", status="Open"),
        make_raw_record(
            2, 1, "2", "2024-04-21T12:00:00.000", status="Open", borough="Unspecified"
        ),
        make_raw_record(3, 1, "3", "2024-04-22T09:00:00.000", status="Open"),
        make_raw_record(4, 1, "3", "2024-04-22T09:00:00.000", status="Closed"),
        make_raw_record(5, 1, None, "2024-04-22T10:00:00.000"),
    ]
    return make_dataframe(spark, "raw_requests", records)


def read_metrics_csv(warehouse):
    return Path(warehouse.reports.folder, METRICS_CSV).read_text().splitlines()


def created_at(*times):
    """Build one record per creation time on the run date, with sequential keys starting at 0."""
    return [
        {"unique_key": key, "created_date": f"2024-04-22T{time}"}
        for key, time in enumerate(times)
    ]


def read_statuses(warehouse):
    return warehouse.table.read().select("unique_key", "status", "loaded_at")


def test_initial_run_loads_last_day_despite_failed_quality_check(
    spark, warehouse, source
):
    summary = run_daily(warehouse, source, Run(1, NOW))

    assert astuple(summary) == (1, 4, 2, 0, "FAIL", at("2024-04-22 09:00"), False)
    assert collect_rows(warehouse.audit.read()) == [astuple(summary)]
    assert_same_rows(read_statuses(warehouse), [(2, "Open", NOW), (3, "Closed", NOW)])
    assert collect_rows(
        read_landing(spark, warehouse.landing).groupBy("ingest_date").count()
    ) == [(NOW.date(), 4)]
    assert_same_rows(
        warehouse.quality.read().filter("NOT passed").select("stage", "check_name"),
        [
            ("typed", "key_not_null"),
            ("typed", "key_unique"),
            ("typed", "borough_valid"),
            ("cleaned", "borough_valid"),
        ],
    )
    assert read_metrics_csv(warehouse) == [
        CSV_HEADER,
        "2024-04-22,1,1,0",
        "2024-04-21,1,0,1",
    ]
    assert warehouse.cursor.saved() == "2024-04-22T09:00:00+00:00"


def test_daily_run_is_idempotent(spark, warehouse, source):
    def capture_state():
        table_dfs = [
            warehouse.table.read(),
            warehouse.audit.read(),
            warehouse.quality.read(),
        ]
        record_dfs = [
            read_landing(spark, warehouse.landing),
            quarantine_landed(warehouse),
        ]
        return [
            sorted(collect_rows(df), key=repr) for df in table_dfs + record_dfs
        ], warehouse.cursor.saved()

    first_summary = run_daily(warehouse, source, Run(1, NOW))
    state_before = capture_state()
    assert (run_daily(warehouse, source, Run(1, NOW)), capture_state()) == (
        first_summary,
        state_before,
    )


def test_empty_pull_publishes_reports_without_saving_cursor(warehouse, source):
    summary = run_daily(warehouse, source, Run(1, NOW + timedelta(days=9)))
    assert astuple(summary) == (1, 0, 0, 0, "FAIL", NOW + timedelta(days=8), False)
    assert read_metrics_csv(warehouse) == [CSV_HEADER]
    assert warehouse.cursor.saved() is None


def test_failure_before_publishing_does_not_save_cursor(warehouse, source, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publishing, "publish_table", lambda *_: 1 / 0)
        run_daily(warehouse, source, Run(1, NOW))
    assert warehouse.cursor.saved() is None
    assert (
        run_daily(warehouse, source, Run(2, NOW)).upserted_rows
        == 2
        == warehouse.table.read().count()
    )


def test_late_arriving_update_requires_lookback(spark, warehouse, source):
    first_summary = run_daily(warehouse, source, Run(1, NOW))
    late_update_df = make_dataframe(
        spark,
        "raw_requests",
        [make_raw_record(6, 2, "2", "2024-04-21T12:00:00.000", status="Closed")],
    )
    assert (
        run_daily(
            warehouse,
            source.unionByName(late_update_df),
            Run(2, NOW + timedelta(days=1)),
        ).upserted_rows
        == 0
    )
    third_summary = run_daily(
        warehouse,
        late_update_df,
        Run(3, NOW + timedelta(days=2), lookback=timedelta(hours=21, seconds=1)),
    )
    assert_same_rows(read_statuses(warehouse), [(2, "Closed", NOW), (3, "Closed", NOW)])
    assert third_summary.cursor_after == first_summary.cursor_after


def test_cursor_rewind_with_row_limit_backfills_incrementally(warehouse, source):
    warehouse.cursor.save(0, "2024-04-22T10:30:00Z")
    first_summary = run_daily(
        warehouse, source, Run(1, NOW, after=at("2024-04-01 00:00-04:00")), row_limit=2
    )
    second_summary = run_daily(warehouse, source, Run(2, NOW), row_limit=1)
    assert (
        first_summary.pulled_rows,
        second_summary.pulled_rows,
        warehouse.table.read().count(),
    ) == (2, 2, 3)


@pytest.mark.parametrize(
    ("times", "lookback_hours", "pulled"),
    [
        ([f"10:00:0{key // 3}" for key in range(8)], 0, [6, 2, 0]),
        ([*["10:00:00"] * 5, "10:00:01"], 0, [5, 1]),
        ([*["10:00:00.500"] * 5, "10:00:01"], 0, [5, 6]),
        ([f"10:0{key}:00" for key in range(7)], 1, [4, 7]),
    ],
    ids=[
        "ties at the limit",
        "a second over the limit",
        "the same with fractions",
        "a lookback over the limit",
    ],
)
def test_page_limited_remote_runs_advance_without_data_loss(
    warehouse, times, lookback_hours, pulled
):
    api = make_fake_api(created_at(*times))
    lookback = timedelta(hours=lookback_hours)
    runs = [Run(run_id, NOW, lookback) for run_id in range(len(pulled))]
    summaries = [
        run_daily_from_remote(warehouse, api, run, page_size=2, max_pages=2)
        for run in runs
    ]
    assert [summary.pulled_rows for summary in summaries] == pulled
    assert warehouse.table.read().count() == len(times)


def test_malformed_page_fails_pull_and_sets_cursor_before_last_fetched_second(
    warehouse,
):
    healthy_api = make_fake_api(created_at("10:00:00", "10:00:05", "10:00:05"))

    def fail_after_first_page(page):
        return healthy_api(page) if page.number == 1 else "[{"

    summary = run_daily_from_remote(
        warehouse, fail_after_first_page, Run(1, NOW), page_size=2
    )
    assert astuple(summary) == (1, 2, 2, 0, "FAIL", at("2024-04-22 10:00:04"), True)
    assert warehouse.summaries.latest().first().failed_checks == ["pull_complete"]


def test_failed_upsert_is_not_recorded_and_retry_handles_changed_source(
    warehouse, monkeypatch
):
    first_record, late_record, last_record = created_at(
        "08:00:00", "09:00:00", "10:00:00"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RequestTable, "commit", lambda *_: 1 / 0)
        run_daily_from_remote(
            warehouse, make_fake_api([first_record, last_record]), Run(1, NOW)
        )
    assert not (
        warehouse.audit.exists()
        or warehouse.summaries.exists()
        or warehouse.cursor.saved()
    )

    run_daily_from_remote(
        warehouse,
        make_fake_api([first_record | {"status": "Closed"}, late_record, last_record]),
        Run(1, NOW),
    )
    assert_same_rows(
        read_statuses(warehouse), [(0, "Closed", NOW), (1, None, NOW), (2, None, NOW)]
    )


def test_timestamp_out_of_range_after_timezone_conversion_is_unparseable(
    spark, warehouse
):
    records = [
        make_raw_record(1, 1, "1", "9999-12-31T23:59:59-05:00"),
        make_raw_record(2, 1, "2", closed_date="0001-01-01T00:00+01:00"),
    ]
    summary = run_daily(
        warehouse, make_dataframe(spark, "raw_requests", records), Run(1, NOW)
    )
    assert summary.cursor_after == at("2024-04-22 10:00")
    assert collect_rows(warehouse.table.read().select("unique_key", "closed_date")) == [
        (2, None)
    ]


def test_each_run_publishes_summary_once_with_latest_at_fixed_path(spark, warehouse):
    records = [
        make_raw_record(1, 2, "1", status="Open"),
        make_raw_record(2, 3, "1", status="Closed", borough=""),
        make_raw_record(3, 3, "2", "2024-04-20"),
    ]
    run_dates = {1: date(2024, 5, 1), 2: None, 3: date(2024, 5, 3)}
    load_runs(warehouse, to_json_records(landed(spark, records)), run_dates)
    load_runs(warehouse, to_json_records(landed(spark, records)), run_dates)
    assert_same_rows(
        warehouse.summaries.read(),
        [
            (1, run_dates[1], "FAIL", ["not_empty"], None, 0, 0, 0),
            (2, None, "PASS", [], date(2024, 4, 22), 1, 0, 1),
            (3, run_dates[3], "FAIL", ["borough_valid"], date(2024, 4, 22), 1, 1, 0),
            (3, run_dates[3], "FAIL", ["borough_valid"], date(2024, 4, 20), 1, 0, 0),
        ],
    )
    latest_rows = map(
        json.loads,
        Path(warehouse.folder, "summary/latest.json").read_text().splitlines(),
    )
    assert [(row["run_id"], row["request_date"]) for row in latest_rows] == [
        (3, "2024-04-22"),
        (3, "2024-04-20"),
    ]
    assert [
        row[0].day for row in collect_rows(warehouse.reports.read("status_trends"))
    ] == [20, 22]


def test_quarantine_replay_preserves_newer_versions_and_load_timestamps(
    spark, warehouse
):
    records = [
        make_raw_record(1, 1, "SR-1", status="old"),
        make_raw_record(2, 2, "1", status="kept"),
        make_raw_record(3, 1, "2", status="old"),
        make_raw_record(4, 2, " 2", "04/22/2024 10:30\n", status="mended"),
        make_raw_record(5, 1, "SR-003", status="new"),
        make_raw_record(6, 2, "SR-2", "02/30/2024 10:30"),
        make_raw_record(7, 2, "sr-4"),
    ]
    load_runs(warehouse, to_json_records(landed(spark, records)), {1: None, 2: None})
    quarantined_count = quarantine_landed(warehouse).count()
    cursor = warehouse.cursor.saved()
    parseable_outcomes = [
        (1, "superseded", "kept"),
        (4, "updated", "mended"),
        (5, "inserted", "new"),
    ]
    outcomes_df = replay_quarantine(warehouse).select(
        "position", "outcome", "table_status"
    )
    assert_same_rows(
        outcomes_df,
        [*parseable_outcomes, (6, "unreadable", None), (7, "unreadable", None)],
    )

    first_load_time = datetime(2024, 5, 1)
    second_load_time = datetime(2024, 5, 2)
    for _ in range(2):
        assert_same_rows(
            read_statuses(warehouse),
            [
                (1, "kept", second_load_time),
                (2, "mended", first_load_time),
                (3, "new", first_load_time),
            ],
        )
        replay_quarantine(warehouse)
    assert (quarantine_landed(warehouse).count(), warehouse.cursor.saved()) == (
        quarantined_count,
        cursor,
    )


def test_staged_runs_load_out_of_order_after_daily_run(spark, warehouse, source):
    run_daily(warehouse, source, Run(20240422110000, NOW))
    staged_df = make_dataframe(
        spark,
        "staged_requests",
        [
            make_staged_row(7, 1, status="Closed"),
            make_staged_row(8, 1),
            make_staged_row(7, 2),
        ],
    )
    load_staged(warehouse, staged_df.filter("run_id = 2"))
    load_staged(warehouse, staged_df)
    assert_same_rows(
        build_run_log(warehouse).drop("saved_cursor"), [(2, 1, 3, 1), (1, 2, 4, 1)]
    )


def test_in_place_rebuild_saves_cursor(spark, warehouse):
    load_runs(
        warehouse,
        to_json_records(
            landed(
                spark,
                [make_raw_record(1, 1, "1"), make_raw_record(2, 2, "2", "2024-04-10")],
            )
        ),
        {1: None, 2: None},
    )
    assert warehouse.cursor.resolve(3) == at("2024-04-10")
    rebuild_table(warehouse)
    assert warehouse.cursor.resolve(3) == at("2024-04-22 10:00")


def test_load_pages_is_incremental_and_idempotent(spark, filled_warehouse, data_dir):
    pages_df = read_pages(spark, data_dir)
    for condition in ["run_id <= 2", "run_id > 2", "true"]:
        load_pages(filled_warehouse, pages_df.filter(condition))
    assert_matches_specification(
        filled_warehouse.table.read(), "daily_load_from_pages", data_dir
    )
    assert sorted(collect_rows(filled_warehouse.audit.read().select("run_id"))) == [
        (1,),
        (2,),
        (4,),
        (9,),
        (12,),
    ]
    assert filled_warehouse.cursor.last_run() == 12
    assert filled_warehouse.reports.read("metrics").count() == 7


def test_rebuild_from_landing_zone_matches_loaded_table(
    spark, warehouse, data_dir, tmp_path
):
    load_pages(warehouse, read_pages(spark, data_dir))
    recovered_warehouse = Warehouse(spark, str(tmp_path / "recovered"))
    recovered_warehouse.landing = warehouse.landing
    rebuild_table(recovered_warehouse)
    assert_same_rows(recovered_warehouse.table.read(), warehouse.table.read())
    (max_created_date,) = max(
        collect_rows(warehouse.table.read().select("created_date"))
    )
    assert recovered_warehouse.cursor.resolve(13) == max_created_date.replace(
        microsecond=0
    )


@pytest.mark.parametrize("stop_in", [1, 4, 12])
def test_interrupted_load_resumes_from_incomplete_run(
    spark, filled_warehouse, data_dir, stop_in
):
    staged_df = read_staged(spark, data_dir)
    loaded_run_ids = []
    with pytest.raises(ZeroDivisionError):
        load_staged(
            filled_warehouse,
            staged_df,
            after_rows=lambda run_id: 1 / (run_id - stop_in),
        )
    assert filled_warehouse.table.snapshot().state.waiting_runs[-1] == stop_in
    assert (stop_in,) not in collect_rows(
        build_run_log(filled_warehouse).select("run_id")
    )

    restarted_warehouse = Warehouse(spark, filled_warehouse.folder)
    load_staged(restarted_warehouse, staged_df, after_rows=loaded_run_ids.append)
    assert loaded_run_ids == [
        run_id for run_id in [1, 2, 4, 9, 12] if run_id >= stop_in
    ]
    assert_matches_specification(
        build_run_log(restarted_warehouse), "daily_run_restart", data_dir
    )
    assert_matches_specification(
        restarted_warehouse.table.read(), "upsert_service_requests", data_dir
    )
