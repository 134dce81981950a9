"""Tests for reports: results for a week of known counts, edge cases and publishing."""

from datetime import date, timedelta

from curbside.reports import queries
from curbside.reports.publish import publish_reports, read_all_reports, read_chart_data
from curbside.sources.tables import read_requests
from curbside.storage.outputs import VersionedOutput
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    make_dataframe,
    request,
    collect_rows,
    write_tables,
)

FIRST_DAY = date(2026, 5, 13)

# Daily request counts per status for a real week, in date order. The last day is incomplete.
STATUS_COUNTS = {
    "Assigned": [48, 53, 22, 8, 8, 41, 0],
    "Closed": [6344, 5061, 5512, 6490, 6498, 4958, 159],
    "In Progress": [1652, 2205, 2653, 2548, 2955, 3294, 261],
    "Open": [2503, 2743, 2690, 1662, 1741, 2884, 19],
    "Pending": [3, 3, 0, 0, 0, 11, 0],
    "Started": [60, 45, 15, 2, 1, 14, 0],
    "Unspecified": [0, 0, 1, 0, 1, 3, 0],
}
# Published total and open request counts for the same days.
DAILY_TOTALS = [10610, 10110, 10893, 10710, 11204, 11205, 439]
DAILY_OPEN_COUNTS = [4266, 5049, 5381, 4220, 4706, 6247, 280]


def test_reports_match_published_counts_for_real_week(spark, tmp_path):
    days = [FIRST_DAY + timedelta(offset) for offset in range(7)]
    daily_status_counts = [
        (day, status, count)
        for status, counts in STATUS_COUNTS.items()
        for day, count in zip(days, counts)
    ]
    requests = [
        request(0, str(day), status=status)
        for day, status, count in daily_status_counts
        for _ in range(count)
    ]
    out_of_window_request = request(0, "2026-05-12 23:59:59.999", status="Earlier")
    folder = write_tables(tmp_path, service_requests=[*requests, out_of_window_request])

    expected_metrics = list(
        zip(days, DAILY_TOTALS, STATUS_COUNTS["Closed"], DAILY_OPEN_COUNTS)
    )
    assert (
        collect_rows(queries.daily_volume_and_status(spark, folder))
        == expected_metrics[::-1]
    )
    assert_same_rows(
        queries.status_trends(spark, folder),
        [row for row in daily_status_counts if row[2]],
    )
    assert_same_rows(
        queries.status_matrix(spark, folder).drop("stacked_count"), daily_status_counts
    )


def test_metrics_skip_empty_days_but_trends_do_not(spark, tmp_path):
    requests = [
        request(day, f"2024-04-{day:02}", borough="BRONX") for day in range(1, 28, 3)
    ]
    folder = write_tables(tmp_path, service_requests=requests)
    metric_days = [25, 22, 19, 16, 13, 10, 7]
    trend_days = [19, 22, 25]
    assert [
        day.day
        for day, *_ in collect_rows(queries.daily_volume_and_status(spark, folder))
    ] == metric_days
    assert (
        sorted(
            day.day for day, *_ in collect_rows(queries.borough_trends(spark, folder))
        )
        == trend_days
    )

    published = collect_rows(queries.publish_daily_reports(spark, folder))
    assert {day.day for report, day, *_ in published if report == "metrics"} == set(
        metric_days
    )
    assert {
        day.day for report, day, *_ in published if report == "borough_trends"
    } == set(trend_days)


def test_top_ten_breaks_ties_by_label_ascending(spark, tmp_path):
    labels = [None, "", *"ABCDEFGH", "a", "é"]
    requests = [request(0, complaint_type=label, agency_name=label) for label in labels]
    folder = write_tables(tmp_path, service_requests=requests)
    assert [
        label for label, _ in collect_rows(queries.top_complaint_types(spark, folder))
    ] == labels[:10]
    assert [
        label for label, _ in collect_rows(queries.top_agencies(spark, folder))
    ] == labels[1:11]


def test_publishing_replaces_all_previous_reports(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    publish_reports(
        make_dataframe(
            spark, "service_requests", [request(1, borough="BRONX", agency_name="A")]
        ),
        output,
    )
    assert read_all_reports(output.current()).select("report").distinct().count() == 5
    publish_reports(make_dataframe(spark, "service_requests", []), output)
    assert read_all_reports(output.current()).count() == 0


def test_chart_data_is_derived_from_published_reports(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", **generate_edge_case_tables())
    output = VersionedOutput(spark, str(tmp_path / "reports"))
    publish_reports(read_requests(spark, folder), output)
    charts = read_chart_data(output.current())
    assert_matches_specification(charts["ranked_bars"], "ranked_bar_data", folder)
    assert_matches_specification(charts["borough_series"], "borough_series", folder)
    assert_matches_specification(charts["status_matrix"], "status_matrix", folder)
