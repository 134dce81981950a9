"""Test the change-tracking views against hand-computed results for one request across four runs."""

from datetime import date, datetime

import pytest

from curbside.changes import cursor_gaps, statuses, versions
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    request,
    collect_rows,
    make_staged_row,
)

CREATED_DATE = "2024-04-01 10:00"


@pytest.fixture(scope="module")
def tables(spark):
    """Return stored and staged requests: request 1 is resent unchanged twice, closed, then reopened; 2 is new."""
    stored_rows = [
        request(1, CREATED_DATE, status="Open", agency="A"),
        request(9, "2024-04-03 10:00:00.5"),
    ]
    staged_rows = [
        *[make_staged_row(1, 1, CREATED_DATE, status="Open", agency="A")] * 2,
        make_staged_row(1, 2, CREATED_DATE, status="Closed"),
        make_staged_row(2, 3, "2024-04-04 10:00"),
        make_staged_row(1, 4, CREATED_DATE, status="Open", agency="A"),
    ]
    return make_dataframe(spark, "service_requests", stored_rows), make_dataframe(
        spark, "staged_requests", staged_rows
    )


def test_change_counts_distinguish_inserts_updates_and_unchanged_rows(tables):
    assert sorted(collect_rows(versions.count_changes(*tables))) == [
        (1, 1, 0, 0, 1, 0, 1),
        (2, 1, 0, 1, 0, 0, 0),
        (3, 1, 1, 0, 0, 0, 0),
        (4, 1, 0, 1, 0, 0, 0),
    ]


def test_change_feed_lists_changed_and_nulled_columns(tables):
    assert sorted(collect_rows(versions.change_feed(*tables))) == [
        (2, 1, "update", ["agency", "status"], ["agency"]),
        (3, 2, "insert", ["created_date"], []),
        (4, 1, "update", ["agency", "status"], []),
    ]


def test_reverting_to_earlier_values_creates_new_version(tables):
    history_df = versions.build_version_history(*tables).filter("unique_key = 1")
    assert sorted(
        collect_rows(
            history_df.select("version", "status", "run_id", "valid_from", "valid_to")
        )
    ) == [
        (1, "Open", None, at("2024-04-21 11:00"), datetime(2024, 5, 2)),
        (2, "Closed", 2, datetime(2024, 5, 2), datetime(2024, 5, 4)),
        (3, "Open", 4, datetime(2024, 5, 4), None),
    ]


def test_table_as_of_includes_rows_staged_at_exact_timestamp(tables):
    def snapshot_as_of(timestamp):
        return versions.table_as_of(*tables, at(timestamp)).select(
            "unique_key", "status", "run_id"
        )

    assert_same_rows(snapshot_as_of("2024-04-21"), [])
    assert_same_rows(snapshot_as_of("2024-05-02"), [(1, "Closed", 2), (9, None, None)])


def test_update_decrements_previous_status_count(tables):
    deltas_df = statuses.compute_status_deltas(*tables).filter("run_id <= 2")
    assert_same_rows(
        deltas_df,
        [(2, date(2024, 4, 1), "Closed", 1), (2, date(2024, 4, 1), "Open", -1)],
    )


def test_cursor_misses_closure_without_sufficient_lookback(tables):
    stored_df, staged_df = tables
    assert_same_rows(cursor_gaps.find_missed_requests(stored_df, staged_df), [])
    missed_df = cursor_gaps.find_missed_requests(
        stored_df, staged_df.filter("run_id < 4")
    )
    assert_same_rows(missed_df, [(1, "stale", 2, "Closed", "Open")])
    coverage_df = cursor_gaps.measure_lookbacks(stored_df, staged_df, [2, 3]).filter(
        "run_id = 2"
    )
    assert_same_rows(coverage_df, [(2, 2, 0, 0, 1), (2, 3, 1, 1, 0)])
