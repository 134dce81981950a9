"""Test each rule's boundary conditions on small inputs with hand-calculated results."""

from datetime import date, timedelta
from itertools import count

import pytest

from curbside.catalog import get_all_queries
from tests.support import (
    assert_same_rows,
    at,
    page,
    make_raw_record,
    request,
    make_staged_row,
    write_tables,
)


@pytest.fixture
def query(spark, tmp_path):
    """Return a query runner that takes requests as field overrides (keyed from 1), plus any other input tables."""
    dir_ids = count()

    def run_query(name, *requests, **tables):
        request_rows = [
            request(key, **fields) for key, fields in enumerate(requests, 1)
        ]
        data_dir = write_tables(
            tmp_path / str(next(dir_ids)), service_requests=request_rows, **tables
        )
        return get_all_queries()[name](spark, data_dir)

    return run_query


def day(number):
    """Return the given day of April 2024, rolling over into other months if out of range."""
    return date(2024, 3, 31) + timedelta(number)


def created_on(number, time="10:00", **fields):
    return {"created": f"{day(number)} {time}", **fields}


def timestamp_on(number, time="10:00"):
    return at(f"{day(number)} {time}")


def test_metrics_after_each_run(query):
    requests = [created_on(number, status="Open") for number in range(1, 8)]
    staged_rows = [
        make_staged_row(7, 1, str(day(7)), status="Closed"),
        make_staged_row(9, 1, str(day(8))),
        make_staged_row(9, 2, str(day(1))),
    ]
    result_df = query("metrics_after_each_run", *requests, staged_requests=staged_rows)
    unchanged_rows = [
        (run_id, day(number), 1, 0, 1, 0, 0)
        for run_id in (1, 2)
        for number in range(2, 7)
    ]
    first_run_rows = [(1, day(7), 1, 1, 0, 0, 1), (1, day(8), 1, 0, 0, 1, 0)]
    assert_same_rows(
        result_df,
        [
            *unchanged_rows,
            *first_run_rows,
            (2, day(7), 1, 1, 0, 0, 0),
            (2, day(1), 2, 0, 1, 1, 0),
        ],
    )


def test_open_requests_by_lookback(query):
    requests = [
        created_on(10, status="Open"),
        created_on(10),
        created_on(8, status="Closed"),
        *[created_on(7, "00:00", status="Queued")] * 3,
        created_on(1),
    ]
    assert_same_rows(
        query("open_requests_by_lookback", *requests), [(0, 2, 1, 0.25), (3, 6, 4, 1.0)]
    )


def test_page_schema_drift(query):
    array_payload = '[{"status": "a"}, {}, 5]'
    object_payload = (
        '{"rows": [{"status": 1, "Status": null}, {"status": "b", "x": [true]}]}'
    )
    assert_same_rows(
        query(
            "page_schema_drift",
            api_pages=[
                page(1, 1, array_payload),
                page(2, 2, object_payload),
                page(3, 2, '[{"y": 1}'),
            ],
        ),
        [
            (1, "status", "string", 1, 2, True, 1),
            (2, "status", "string", 1, 2, True, 1),
            (2, "status", "number", 1, 2, True, 2),
            (2, "Status", "null", 1, 2, False, 2),
            (2, "x", "list", 1, 2, False, 2),
        ],
    )


def test_field_profile(query):
    records = [
        make_raw_record(record_id, 1, key)
        for record_id, key in enumerate(
            ["7", " 7\xa0", "\t", "", None, " 7.5", "𝟕𝟕𝟕𝟕𝟕"]
        )
    ]
    profile_df = query("field_profile", raw_requests=records).filter(
        "field_name IN ('unique_key', 'agency')"
    )
    assert_same_rows(
        profile_df,
        [(1, "unique_key", 7, 1, 2, 2, 2, 5), (1, "agency", 7, 7, 0, 0, 0, None)],
    )


def test_load_delay_of_exactly_48_hours_is_not_late(query):
    load_times = [timestamp_on(3), timestamp_on(3, "13:00"), timestamp_on(0)]
    assert_same_rows(
        query(
            "load_freshness",
            *[created_on(1, loaded_at=time) for time in load_times],
            created_on(3, loaded_at=timestamp_on(3, "10:30")),
        ),
        [
            (day(1), 3, False, 1, 33.0, 51.0, timestamp_on(3, "13:00")),
            (day(2), 0, True, 0, None, None, None),
            (day(3), 1, False, 0, 0.5, 0.5, timestamp_on(3, "10:30")),
        ],
    )


def test_repair_borough_from_zip(query):
    same_zip_requests = [
        {"incident_zip": "10001", "borough": name}
        for name in ("QUEENS", "BRONX", None, "Bronx")
    ]
    invalid_zip_requests = [
        {"incident_zip": "1000", "borough": "QUEENS"},
        {"incident_zip": "1000", "borough": ""},
    ]
    assert_same_rows(
        query("repair_borough_from_zip", *same_zip_requests, *invalid_zip_requests),
        [
            (1, "conflict", "QUEENS", "10001", "BRONX", 0.5),
            (3, "missing", None, "10001", "BRONX", 0.5),
            (4, "invalid", "Bronx", "10001", "BRONX", 0.5),
            (6, "invalid", "", "1000", None, None),
        ],
    )


def test_agency_name_conflicts(query):
    agencies = [
        ("A", "b"),
        ("A", "B"),
        ("A", None),
        ("C", "c"),
        ("C", "c"),
        (None, "x"),
        (None, "y"),
    ]
    requests = [
        created_on(number, agency=code, agency_name=name)
        for number, (code, name) in enumerate(agencies)
    ]
    expected = [
        ("A", "b", 1, 0.5, "B", timestamp_on(0)),
        ("A", "B", 1, 0.5, "B", timestamp_on(1)),
    ]
    assert_same_rows(query("agency_name_conflicts", *requests), expected)


def test_status_transitions(query):
    statuses = ["Closed", "Open", "Open", "Closed", "Open", None]
    staged_rows = [
        make_staged_row(1, run_id, status=status, agency="A")
        for run_id, status in enumerate(statuses, 1)
    ]
    assert_same_rows(
        query(
            "status_transitions",
            {"status": "Open"},
            staged_requests=[
                *staged_rows,
                staged_rows[0],
                make_staged_row(2, 1, status="Open"),
            ],
        ),
        [
            ("A", "Open", "Closed", 2, 1, 2 / 3),
            ("A", "Open", None, 1, 1, 1 / 3),
            ("A", "Closed", "Open", 2, 1, 1.0),
        ],
    )


def test_ranked_bar_data(query):
    latest_day_requests = [
        created_on(2, complaint_type=name) for name in [*"abcdefghijk", "k", None]
    ]
    bars_df = query(
        "ranked_bar_data",
        *latest_day_requests,
        created_on(2, "00:00", agency_name="x"),
        created_on(1, "23:59:59", agency_name="y"),
    )
    count_one_rows = [
        ("top_complaints", position, name, 1)
        for position, name in enumerate("abcdefgh", 1)
    ]
    count_two_rows = [("top_complaints", 9, None, 2), ("top_complaints", 10, "k", 2)]
    assert_same_rows(
        bars_df, [*count_one_rows, *count_two_rows, ("top_agencies", 1, "x", 1)]
    )


def test_borough_series(query):
    requests = [
        created_on(3, "23:59:59", borough="X"),
        created_on(4, "00:00", borough="X"),
        *[created_on(8, borough="X")] * 2,
        created_on(10),
    ]
    expected = [("X", [day(4), day(8)], [1, 2]), ("", [day(9)], [1])]
    assert_same_rows(
        query("borough_series", *requests, created_on(9, borough="")), expected
    )


def test_daily_metrics_history(query):
    history_df = query(
        "daily_metrics_history",
        created_on(1, status="Closed"),
        created_on(1),
        created_on(7, status="Open"),
        created_on(8),
    )
    empty_day_rows = [(day(number), 0, 0, 0, None, 2, None) for number in range(2, 7)]
    active_day_rows = [
        (day(1), 2, 1, 0, 0.5, 2, None),
        (day(7), 1, 0, 1, 0.0, 3, None),
        (day(8), 1, 0, 0, 0.0, 2, -1),
    ]
    assert_same_rows(history_df, [*empty_day_rows, *active_day_rows])


def test_daily_top_ten_history(query):
    complaints_by_day = {1: [*"abcdefghij", None], 2: ["j", "j", "i", None], 4: ["i"]}
    history_df = query(
        "daily_top_ten_history",
        *[
            created_on(n, complaint_type=name)
            for n in complaints_by_day
            for name in complaints_by_day[n]
        ],
    )
    first_day_rows = [
        (day(1), rank, name, 1, None)
        for rank, name in enumerate([None, *"abcdefghi"], 1)
    ]
    later_day_rows = [
        (day(2), 1, "j", 2, None),
        (day(2), 2, None, 1, 1),
        (day(2), 3, "i", 1, 10),
        (day(4), 1, "i", 1, None),
    ]
    assert_same_rows(
        history_df,
        [("top_complaints", *row) for row in first_day_rows + later_day_rows],
    )


def test_open_backlog_by_day(query):
    close_times = [timestamp_on(2), timestamp_on(4, "00:00"), None, timestamp_on(0)]
    requests = [
        *[created_on(1, status="Closed", closed_date=time) for time in close_times],
        created_on(2, status="Open"),
        created_on(3),
    ]
    expected = [
        (None, day(1), 4, 2, 2),
        (None, day(2), 1, 1, 2),
        (None, day(3), 0, 0, 2),
    ]
    assert_same_rows(query("open_backlog_by_day", *requests), expected)


def test_age_bucket_upper_bounds_are_inclusive(query):
    requests = [
        created_on(40 - age, "23:00", status="Open")
        for age in (0, 1, 2, 7, 7, 8, 30, 30, 30, 31, 31)
    ]
    aging_df = query(
        "open_request_aging", *requests, created_on(0), created_on(0, status="Closed")
    )
    assert_same_rows(aging_df, [(None, None, 11, 2, 3, 4, 2, 10, 31)])


def test_closure_curve(query):
    close_times = [
        timestamp_on(2, "09:59:59"),
        timestamp_on(1),
        timestamp_on(2),
        timestamp_on(4),
        timestamp_on(0),
    ]
    requests = [
        *[created_on(1, status="Closed", closed_date=time) for time in close_times],
        created_on(4, status="Open"),
        created_on(5),
    ]
    expected = [(None, 0, 5, 2, 0.6), (None, 1, 3, 1, 0.4), (None, 3, 1, 1, 0.0)]
    assert_same_rows(query("closure_curve", *requests), expected)


def test_hour_of_week_profile(query):
    profile_df = query(
        "hour_of_week_profile",
        created_on(1, "00:00"),
        created_on(8, "00:59:59"),
        created_on(1, "01:00"),
        created_on(7, "23:59:59"),
    )
    assert profile_df.count() == 168
    expected = [(None, 1, 0, 2, 0.5), (None, 1, 1, 1, 0.25), (None, 7, 23, 1, 0.25)]
    assert_same_rows(profile_df.filter("requests > 0"), expected)


def test_volume_rollup(query):
    march, april = date(2024, 3, 1), day(1)
    requests = [
        created_on(0, "23:59:59", status="Closed"),
        created_on(1, "00:00", borough="X", status="Open"),
        created_on(30, borough="X"),
    ]
    subtotals = [(level, march, None, None, 1, 1, 0) for level in (1, 2, 3)]
    subtotals += [
        (level, april, borough, None, 2, 0, 1)
        for level, borough in [(1, None), (2, "X"), (3, "X")]
    ]
    assert_same_rows(
        query("volume_rollup", *requests), [*subtotals, (0, None, None, None, 3, 1, 1)]
    )


def test_weekly_movers(query):
    days_by_complaint = {
        "rose": [8, 14, 14, 7],
        "fell": [1, 7, 0],
        "same": [8, 7],
        **dict.fromkeys([*"abc", None], [9]),
    }
    movers_df = query(
        "weekly_movers",
        *[
            created_on(n, borough="X", complaint_type=name)
            for name in days_by_complaint
            for n in days_by_complaint[name]
        ],
    )
    new_complaint_rows = [
        ("X", rank, name, 1, 0, 1, None)
        for rank, name in enumerate([None, "a", "b"], 3)
    ]
    assert_same_rows(
        movers_df,
        [
            ("X", 1, "fell", 0, 2, -2, -1.0),
            ("X", 2, "rose", 3, 1, 2, 2.0),
            *new_complaint_rows,
        ],
    )


def test_gap_of_exactly_168_hours_continues_episode(query):
    episode_key = {"latitude": 40.5, "longitude": -74.0, "complaint_type": "Noise"}
    requests = [
        created_on(1, **episode_key, status="Open"),
        created_on(8, **episode_key),
        created_on(15, "10:00:00.001", **episode_key),
    ]
    expected = [(1, 40.5, -74.0, "Noise", 2, timestamp_on(1), timestamp_on(8), 1)]
    assert_same_rows(query("repeat_complaint_episodes", *requests), expected)


def test_hotspot_lift_and_count_thresholds_are_inclusive(query):
    def find_hotspots(**counts):
        zip_by_complaint = {"a": "10001", "b": "10002", "c": "10002"}
        requests = [
            {"incident_zip": zip_by_complaint[name], "complaint_type": name}
            for name in counts
            for _ in range(counts[name])
        ]
        return query("zip_complaint_hotspots", *requests)

    assert_same_rows(find_hotspots(a=5, b=4, c=1), [("10001", "a", 5, 5, 5, 2.0)])
    assert_same_rows(find_hotspots(a=5, b=4), [])


def test_frequent_complaint_support_threshold_is_inclusive(query):
    counts = {"common": 2996, "a thousandth": 3, "rare": 1, None: 50}
    requests = [
        {"incident_zip": "1", "complaint_type": name}
        for name in counts
        for _ in range(counts[name])
    ]
    expected = [("1", "common", 2996, 3000), ("1", "a thousandth", 3, 3000)]
    assert_same_rows(query("approx_frequent_complaints", *requests), expected)
