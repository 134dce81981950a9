"""Test that task retries, such as after executor loss, neither drop nor duplicate data."""

import json

from pyspark import TaskContext

from curbside.operators.ordering import add_global_row_number
from curbside.sources.landing import to_json_records, write_landing, read_landing
from curbside.sources.pages import explode_records
from curbside.sources.remote import fetch_pages
from curbside.storage.requests import RequestTable, staged_to_changes
from tests.support import (
    assert_same_rows,
    at,
    fail_first_task_attempt,
    make_dataframe,
    landed,
    make_raw_record,
    make_staged_row,
)

ROW_COUNT = 50


def test_failed_page_fetch_is_retried(spark):
    def flaky_api(page):
        if TaskContext.get().attemptNumber() == 0:
            raise TimeoutError("made up for the test")
        return json.dumps([{"unique_key": page.number}] if page.number < 3 else [])

    fetch_result = fetch_pages(
        spark, flaky_api, 1, at("2024-05-01"), at("2024-04-30"), page_size=1
    )
    assert fetch_result.complete
    assert_same_rows(
        explode_records(fetch_result.pages).select("unique_key"), [("1",), ("2",)]
    )


def test_landing_records_are_written_exactly_once(spark, tmp_path):
    records_df = to_json_records(
        landed(
            spark,
            [
                make_raw_record(position, 1, str(position))
                for position in range(ROW_COUNT)
            ],
        )
    )
    write_landing(fail_first_task_attempt(records_df), str(tmp_path))
    assert_same_rows(
        read_landing(spark, str(tmp_path)).select("position"),
        [(position,) for position in range(ROW_COUNT)],
    )


def test_batch_is_written_and_counted_exactly_once(spark, tmp_path):
    table = RequestTable(spark, str(tmp_path)).create()
    changes_df = staged_to_changes(
        make_dataframe(
            spark,
            "staged_requests",
            [make_staged_row(key, 1) for key in range(ROW_COUNT)],
        )
    )
    batch = table.write(fail_first_task_attempt(changes_df))
    table.commit(batch)
    assert batch.rows == table.read().count() == ROW_COUNT


def test_row_numbers_have_no_gaps(spark, no_broadcast):
    numbered_df = add_global_row_number(
        fail_first_task_attempt(spark.range(ROW_COUNT)), ["id"]
    )
    assert_same_rows(numbered_df, [(row_id, row_id + 1) for row_id in range(ROW_COUNT)])
