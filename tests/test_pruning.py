"""Tests for the number of rows that scans actually return and for which sides of a merge are shuffled."""

import gzip
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from curbside.catalog import get_all_queries
from curbside.changes.versions import build_version_history
from curbside.plans.daily import Run, load_runs, run_daily
from curbside.plans.recovery import rebuild_table
from curbside.plans.staged import load_staged, build_run_log
from curbside.plans.warehouse import Warehouse
from curbside.quality.records import find_duplicate_keys
from curbside.reports import daily
from curbside.sources.landing import to_json_records, write_landing, read_landing
from curbside.sources.tables import read_requests, table_path
from curbside.storage.requests import RequestTable
from curbside.streaming.loads import upsert_batches
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_dataframe,
    landed,
    collect_plan_nodes,
    make_raw_record,
    request,
    collect_rows,
    count_input_records,
    count_scanned_rows,
    make_staged_row,
    collect_job_stages,
    write_tables,
)

DAYS, ROWS_PER_DAY = 100, 5
LAST_DAY = date(2024, 4, 21)
HISTORY = [
    request(
        key,
        str(LAST_DAY - timedelta(key // ROWS_PER_DAY)),
        status="Open",
        borough="BRONX",
        agency_name="A",
    )
    for key in range(DAYS * ROWS_PER_DAY)
]
FAR_FUTURE_REQUEST = request(-1, "2099-01-01", borough="BRONX", agency_name="A")
REPORT_LOOKBACK_DAYS = {
    "daily_volume_and_status": 7,
    "top_complaint_types": 1,
    "top_agencies": 1,
    "borough_trends": 7,
    "status_trends": 7,
    "weekly_movers": 14,
}


@pytest.fixture
def adopted(tmp_path):
    return table_path(
        write_tables(
            tmp_path / "data", service_requests=[*HISTORY, FAR_FUTURE_REQUEST]
        ),
        "service_requests",
    )


@pytest.mark.parametrize(
    ("layout", "rows"),
    [("sorted", HISTORY), ("partitioned", [FAR_FUTURE_REQUEST, *HISTORY[:150]])],
)
def test_reports_scan_only_lookback_window_when_table_has_day_column(
    spark, tmp_path, layout, rows
):
    table = make_arrow_table("service_requests", rows)
    path = tmp_path / "service_requests.parquet"
    table = table.append_column("created_day", table["created_date"].cast("date32"))
    if layout == "sorted":
        pq.write_table(table, path, row_group_size=ROWS_PER_DAY)
    else:
        pq.write_to_dataset(table, path, partition_cols=["created_day"])
    flat_dir = write_tables(tmp_path / "flat", service_requests=rows)

    for name, days in REPORT_LOOKBACK_DAYS.items():
        report = get_all_queries()[name](spark, str(tmp_path))
        assert 0 < count_scanned_rows(report) <= days * ROWS_PER_DAY
        assert_same_rows(report, get_all_queries()[name](spark, flat_dir))


def test_second_daily_run_scans_only_recent_weeks_despite_far_future_row(
    spark, tmp_path, adopted, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), adopt=adopted)
    tally_inputs = []
    source = make_dataframe(
        spark,
        "raw_requests",
        [
            make_raw_record(1, 1, "1000"),
            make_raw_record(2, 1, "1001", "2024-04-23T10:00"),
        ],
    )
    run_daily(warehouse, source.filter("record_id = 1"), Run(1, at("2024-04-22 11:00")))
    monkeypatch.setattr(
        daily,
        "tally",
        lambda requests, tally=daily.tally: tally_inputs.append(requests)
        or tally(requests),
    )
    run_daily(warehouse, source, Run(2, at("2024-04-23 11:00")))

    (requests,) = tally_inputs
    # The last week, the far-future row, and the two uncompacted rows (scanned once for keys and once for fields).
    assert count_scanned_rows(requests) == 7 * ROWS_PER_DAY + 1 + 2 * 2
    assert [
        total for _, total, *_ in collect_rows(warehouse.reports.read("metrics"))
    ] == [1, 1, 1, 5, 5, 5, 5]


def test_sql_day_filter_prunes_week_partitions(spark, tmp_path, adopted):
    table = RequestTable(spark, str(tmp_path / "table")).create(adopted)
    table.expose("requests_by_day")
    table.upsert(make_dataframe(spark, "staged_requests", [make_staged_row(0, 1)]))
    filtered_df = spark.sql(
        "SELECT * FROM requests_by_day WHERE created_day BETWEEN '2024-04-20' AND '2024-04-21'"
    )
    assert filtered_df.count() == 2 * ROWS_PER_DAY - 1
    assert count_scanned_rows(filtered_df) <= 7 * ROWS_PER_DAY + 3


def find_exchanges_above_scan(df, folder_name):
    """Count shuffle exchanges above a scan matching `folder_name`, with no other exchange in between."""

    def reaches_scan(node):
        if node.name.startswith("Scan"):
            return folder_name in node.text
        return any(
            reaches_scan(child)
            for child in node.children
            if "Exchange" not in child.name
        )

    return sum(
        node.name == "Exchange" and reaches_scan(node)
        for node in collect_plan_nodes(df)
    )


def test_read_without_broadcast_shuffles_adopted_base_once_but_not_compacted_base(
    spark, tmp_path, adopted, no_broadcast, settings
):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    table = RequestTable(spark, str(tmp_path / "table")).create(adopted)
    table.upsert(make_dataframe(spark, "staged_requests", [make_staged_row(0, 1)]))
    assert find_exchanges_above_scan(table.read(), "service_requests.parquet") == 1

    for run_id in (2, 3):
        table.compact()
        table.upsert(
            make_dataframe(
                spark,
                "staged_requests",
                [
                    make_staged_row(run_id, run_id),
                    make_staged_row(1000 + run_id, run_id),
                ],
            )
        )
        assert len(table.snapshot().state.weeks_by_folder()) == run_id - 1
        assert find_exchanges_above_scan(table.read(), "/batch-") == 1
        assert (
            find_exchanges_above_scan(table.read(), "/base-")
            == find_exchanges_above_scan(table.snapshot().read_fields(), "/base-")
            == 0
        )
    assert table.read().count() == len(HISTORY) + 3


def test_version_history_shuffles_only_staged_keys(spark, tmp_path, adopted):
    changes = make_dataframe(
        spark,
        "staged_requests",
        [make_staged_row(0, 1), make_staged_row(0, 2, status="Closed")],
    )
    nodes = collect_plan_nodes(
        build_version_history(read_requests(spark, str(tmp_path / "data")), changes)
    )
    assert (
        max(
            node.metrics["shuffleRecordsWritten"]
            for node in nodes
            if node.name == "Exchange"
        )
        == 3
    )


@pytest.fixture
def written_bases(monkeypatch):
    """Capture the DataFrames written as base tables and force the bucket count to four."""
    written_dfs = []
    original_save = DataFrameWriter.saveAsTable

    def capture_and_save(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_and_save)
    monkeypatch.setattr("curbside.storage.requests.buckets_for", lambda _: 4)
    return written_dfs


def sum_shuffle_metric(df, metric="shuffleRecordsWritten"):
    return sum(
        node.metrics[metric]
        for node in collect_plan_nodes(df)
        if node.name == "Exchange"
    )


def test_large_compaction_shuffles_adopted_rows_once_but_not_bucketed_rows(
    spark, tmp_path, adopted, no_broadcast, written_bases
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), adopt=adopted)
    table = warehouse.table
    initial_count = len(HISTORY) + 1
    for run_id, shuffled_rows in [(1, initial_count + 2), (2, 2)]:
        batch = [
            make_staged_row(run_id, run_id, status="Closed"),
            make_staged_row(1000 + run_id, run_id),
        ]
        load_staged(warehouse, make_dataframe(spark, "staged_requests", batch))
        snapshot_before = table.snapshot()
        table.compact()
        assert sum_shuffle_metric(written_bases[-1]) == shuffled_rows
        assert_same_rows(table.read(), snapshot_before.read())

    assert (
        max(
            len(list(week_dir.glob("*.parquet")))
            for week_dir in Path(table.folder).glob("base-*/week=*")
        )
        == 4
    )
    assert_same_rows(
        build_run_log(warehouse).select("table_rows", "closed_rows"),
        [(initial_count + 1, 1), (initial_count + 2, 2)],
    )


def test_load_lands_compressed_records_alongside_uncompressed_without_duplicates(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    records = to_json_records(
        landed(
            spark,
            [
                make_raw_record(key, 1, str(key), status="Open")
                for key in range(1, 1001)
            ],
        )
    )
    write_landing(records.filter("position <= 10"), warehouse.landing)
    for _ in range(2):
        load_runs(warehouse, records, {1: date(2024, 5, 1)})

    compressed = b"".join(
        path.read_bytes() for path in Path(warehouse.landing).glob("*/*/part-*.gz")
    )
    decompressed = gzip.decompress(compressed)
    assert (
        len(decompressed.splitlines()) == 990
        and len(compressed) < len(decompressed) / 4
    )
    assert read_landing(spark, warehouse.landing).count() == 1000
    assert collect_rows(
        warehouse.summaries.read().select("run_id", "total_requests", "open_requests")
    ) == [(1, 1000, 1000)]


def test_find_duplicate_keys_does_not_shuffle_text_columns(spark):
    rng = random.Random(1)
    # The descriptors are synthetic test data.
    rows = [
        make_raw_record(
            record_id, 1, str(record_id % 100), descriptor=rng.randbytes(1000).hex()
        )
        for record_id in range(200)
    ]
    text_bytes = sum(len(row["descriptor"]) for row in rows)
    assert (
        sum_shuffle_metric(
            find_duplicate_keys(landed(spark, rows)), "shuffleBytesWritten"
        )
        < text_bytes / 5
    )


def test_rebuild_validates_written_table_in_one_pass(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    records = [
        make_raw_record(0, 2, "0", "2024-05-01"),
        *[make_raw_record(key, 1, str(key)) for key in range(1, 100)],
    ]
    write_landing(to_json_records(landed(spark, records)), warehouse.landing)

    # Reads the landed records, the written table, and the single row from its latest day to derive the cursor.
    assert count_input_records(spark, lambda: rebuild_table(warehouse)) == 100 + 100 + 1
    state = warehouse.table.snapshot().state
    assert (state.days, state.folded_run) == ({"2024-04-22": 99, "2024-05-01": 1}, 2)


def test_partitioning_adopted_data_scans_once_to_count_and_once_to_copy(
    spark, tmp_path, adopted
):
    table = RequestTable(spark, str(tmp_path / "table")).create(adopted)
    assert count_input_records(spark, table.lay_out) == 2 * (len(HISTORY) + 1)
    daily_counts = (
        table.read()
        .selectExpr("string(date(created_date)) AS day")
        .groupBy("day")
        .count()
    )
    assert table.snapshot().state.days == dict(collect_rows(daily_counts))


def test_read_by_run_scans_large_batch_and_recent_base_rows_once(
    spark, tmp_path, either_way
):
    old_rows = [request(key, "2024-01-01") for key in range(10, 20)]
    # Adopted data should have unique keys but may not: here one duplicate key is updated by a run and one is not.
    recent_rows = [request(key, "2024-04-21") for key in (1, 1, 2, 2, 3)]
    data_dir = write_tables(
        tmp_path / "data", service_requests=[*old_rows, *recent_rows]
    )
    table = RequestTable(spark, str(tmp_path / "table")).create(
        table_path(data_dir, "service_requests")
    )
    table.lay_out()
    batch = [
        make_staged_row(1, 1),
        make_staged_row(1, 2),
        make_staged_row(3, 2, "2024-01-01"),
        make_staged_row(10, 1),
        make_staged_row(4, 2),
    ]
    table.upsert(make_dataframe(spark, "staged_requests", batch))

    min_run_id = -(2**63)
    columns = ("unique_key", "from_run", "until_run")
    base_versions = [
        (1, min_run_id, 1),
        (2, min_run_id, None),
        (2, min_run_id, None),
        (3, min_run_id, 2),
    ]
    expected = [*base_versions, (1, 1, 2), (1, 2, None), (10, 1, None), (4, 2, None)]
    recent_df = table.snapshot().read_by_run(since=LAST_DAY).select(*columns)
    assert_same_rows(recent_df, expected)
    assert_same_rows(
        table.snapshot()
        .read_by_run()
        .filter("month(created_date) = 4")
        .select(*columns),
        expected,
    )
    assert count_scanned_rows(recent_df) == len(recent_rows) + len(batch)


def test_load_deduplicates_records_without_recomputing_stages(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    records = to_json_records(
        landed(spark, [make_raw_record(1, 1, "1"), make_raw_record(2, 1, "2")])
    )
    stages = collect_job_stages(spark, lambda: load_runs(warehouse, records, {1: None}))
    stage_rdd_ids = [stage.rddIds().toString() for stage in stages]
    assert len(set(stage_rdd_ids)) == len(stage_rdd_ids)
