"""Test table and job output consistency after repeated, out-of-order and interrupted writes."""

from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from curbside.changes.statuses import StatusCounts
from curbside.functions.rules import request_date
from curbside.reports.daily import with_unit_count, latest_metrics
from curbside.reports.plain_sql import report_statements
from curbside.reports.publish import (
    metrics_after_runs,
    publish_reports,
    publish_table,
    read_all_reports,
)
from curbside.schema import TABLE_COLUMNS
from curbside.sources.tables import read_requests, read_staged, table_path
from curbside.storage import batches, scratch
from curbside.storage.batches import BatchTable
from curbside.storage.journal import CommitLog
from curbside.storage.outputs import VersionedOutput, append_by_run
from curbside.storage.requests import RequestTable, staged_to_changes
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    make_dataframe,
    request,
    collect_rows,
    make_staged_row,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def table(spark, data_dir, tmp_path):
    return RequestTable(spark, str(tmp_path / "table")).create(
        adopt=table_path(data_dir, "service_requests")
    )


def upsert(table, *rows):
    return table.upsert(make_dataframe(table.spark, "staged_requests", rows))


def test_create_initializes_empty_table_and_preserves_existing_data(spark, tmp_path):
    table = RequestTable(spark, str(tmp_path)).create()
    assert (table.read().columns, table.read().count()) == (list(TABLE_COLUMNS), 0)
    assert upsert(table) == 0
    assert (
        upsert(
            table,
            make_staged_row(1, 1),
            make_staged_row(1, 1),
            make_staged_row(2, 1),
            make_staged_row(1, 2),
        )
        == 3
    )
    assert RequestTable(spark, str(tmp_path)).create().read().count() == 2


def test_upsert_overwrites_all_fields_except_loaded_at(spark, tmp_path):
    table = RequestTable(spark, str(tmp_path)).create()
    upsert(table, make_staged_row(1, 1, status="Open", borough="BRONX"))
    table.compact()
    upsert(table, make_staged_row(1, 2, created="2024-01-01", status="Closed"))
    stored_df = table.read().select("created_date", "status", "borough", "loaded_at")
    assert collect_rows(stored_df) == [
        (datetime(2024, 1, 1), "Closed", None, datetime(2024, 5, 1))
    ]


@pytest.mark.parametrize("order", [[1, 2, 4, 9, 12], [12, 4, 4, 1, 9, 2, 12]])
def test_upsert_is_idempotent_and_order_independent_across_compactions(
    spark, table, data_dir, order
):
    for step, run_id in enumerate(order):
        table.upsert(read_staged(spark, data_dir).filter(F.col("run_id") == run_id))
        if step % 2:
            table.compact()
    assert_matches_specification(table.read(), "upsert_service_requests", data_dir)


@pytest.mark.parametrize("missing", ["unique_key", "created_date"])
def test_upsert_rejects_entire_batch_with_null_required_field(table, missing):
    rows_before = collect_rows(table.read())
    with pytest.raises(ValueError, match="cannot be stored"):
        upsert(
            table, make_staged_row(9000, 1), {**make_staged_row(9001, 1), missing: None}
        )
    assert_same_rows(table.read(), rows_before)


def test_compaction_is_atomic_and_idempotent(spark, table, data_dir, monkeypatch):
    table.upsert(read_staged(spark, data_dir))
    before = table.snapshot()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "add", lambda *_: 1 / 0)
        table.compact(through_run=4)
    assert table.snapshot() == before and len(table.obsolete()) == 1

    table.compact(through_run=4)
    after = table.snapshot()
    table.compact(through_run=4)
    assert table.snapshot() == after
    assert (after.state.folded_run, after.state.waiting_runs) == (4, [9, 12])
    assert_same_rows(after.read(), before.read())


def test_compaction_triggers_when_pending_batches_exceed_threshold(table):
    for run_id in range(1, 5):
        upsert(table, make_staged_row(1, run_id))
    table.compact_if_due(max_waiting_batches=4)
    assert table.snapshot().state.waiting_runs == [1, 2, 3, 4]
    table.compact_if_due(max_waiting_batches=3)
    assert table.snapshot().state.waiting_runs == []


def test_compaction_rewrites_only_changed_week_partitions(spark, tmp_path, either_way):
    table = RequestTable(spark, str(tmp_path)).create()
    upsert(
        table,
        make_staged_row(1, 1, "2024-01-01"),
        make_staged_row(2, 1, "2024-01-08"),
        make_staged_row(3, 1, "2024-01-15"),
    )
    table.compact()
    upsert(table, make_staged_row(2, 2, "2024-01-21"))
    before = table.snapshot()
    table.compact()

    base_by_week = table.snapshot().state.weeks
    old_base = before.state.weeks["2024-01-01"]
    assert {week: base == old_base for week, base in base_by_week.items()} == {
        "2024-01-01": True,
        "2024-01-15": False,
    }
    assert_same_rows(table.read(), before.read())
    obsolete_partitions = [
        Path(path).name for path in table.obsolete() if old_base in path
    ]
    assert obsolete_partitions == ["week=2024-01-08", "week=2024-01-15"]


def test_compaction_triggers_when_pending_rows_exceed_threshold(table):
    upsert(table, make_staged_row(1, 1), make_staged_row(2, 1))
    table.compact_if_due(max_waiting_rows=2)
    assert table.snapshot().state.waiting_rows == 2
    table.compact_if_due(max_waiting_rows=1)
    assert table.snapshot().state.waiting_rows == 0


def test_bucketed_merge_is_correct_as_bucket_count_grows(
    spark, table, data_dir, no_broadcast, monkeypatch
):
    for run_id, target_buckets, expected_buckets in [(9, 2, 2), (1, 4, 2), (4, 8, 8)]:
        monkeypatch.setattr(
            "curbside.storage.requests.buckets_for", lambda _: target_buckets
        )
        table.upsert(read_staged(spark, data_dir).filter(F.col("run_id") == run_id))
        table.compact()
        assert table.snapshot().state.buckets == expected_buckets
    table.upsert(read_staged(spark, data_dir).filter("run_id IN (2, 12)"))
    assert_matches_specification(table.read(), "upsert_service_requests", data_dir)
    assert_same_rows(table.snapshot().read_fields(), table.read().drop("loaded_at"))


def test_registered_table_stays_current_for_sql_in_another_session(
    spark, table, data_dir, tmp_path
):
    table.expose("named_requests")
    other_session = spark.newSession()
    assert_same_rows(
        other_session.table("named_requests").select(*TABLE_COLUMNS),
        read_requests(spark, data_dir),
    )

    reopened_table = RequestTable(spark, table.folder).create()
    reopened_table.upsert(read_staged(spark, data_dir).filter("run_id >= 4"))
    reopened_table.compact(through_run=9)
    reopened_table.upsert(read_staged(spark, data_dir).filter("run_id < 4"))
    reopened_table.write(
        staged_to_changes(
            make_dataframe(spark, "staged_requests", [make_staged_row(9000, 13)])
        )
    )
    reopened_table.expose("named_requests")
    catalog_df = other_session.table("named_requests").select(*TABLE_COLUMNS)
    assert_matches_specification(catalog_df, "upsert_service_requests", data_dir)

    reports = VersionedOutput(spark, str(tmp_path / "reports"))
    publish_table(table.snapshot(), reports)
    for name, statement in report_statements("named_requests").items():
        assert collect_rows(other_session.sql(statement)) == collect_rows(
            reports.read(name)
        )


@pytest.mark.parametrize("missing", ["unique_key", "created_date"])
def test_lay_out_rejects_adopted_rows_with_null_required_field(
    spark, tmp_path, missing
):
    source_dir = write_tables(
        tmp_path / "data", service_requests=[request(1), request(2) | {missing: None}]
    )
    table = RequestTable(spark, str(tmp_path / "table")).create(
        table_path(source_dir, "service_requests")
    )
    before = table.snapshot()
    with pytest.raises(ValueError, match="without"):
        table.lay_out()
    assert table.snapshot() == before


def test_restore_rejects_duplicate_keys(spark, table):
    before = table.snapshot()
    with pytest.raises(ValueError, match="twice"):
        table.restore(
            staged_to_changes(
                make_dataframe(
                    spark,
                    "staged_requests",
                    [make_staged_row(1, 1), make_staged_row(1, 2)],
                )
            )
        )
    assert table.snapshot() == before


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        (
            [make_staged_row(1, 1, "2024-01-01"), make_staged_row(1, 2, "2024-04-22")],
            "twice",
        ),
        ([make_staged_row(None, 1), make_staged_row(None, 2)], "without"),
        (
            [make_staged_row(1, 1), make_staged_row(1, 2) | {"created_date": None}],
            "without",
        ),
    ],
)
def test_restore_reports_rejection_reason_regardless_of_created_date(
    spark, table, rows, reason
):
    before = table.snapshot()
    with pytest.raises(ValueError, match=reason):
        table.restore(staged_to_changes(make_dataframe(spark, "staged_requests", rows)))
    assert table.snapshot() == before


def test_restore_from_empty_input_truncates_table(spark, table):
    table.restore(staged_to_changes(make_dataframe(spark, "staged_requests", [])))
    assert table.read().isEmpty() and table.snapshot().state.folded_run is None


def test_partition_pruned_reports_match_full_scan(spark, tmp_path):
    def day(offset):
        return str(datetime(2024, 1, 1) + timedelta(offset))

    def assert_reports_match():
        publish_table(table.snapshot(), pruned_output)
        publish_reports(table.read(), full_scan_output)
        assert_same_rows(
            read_all_reports(pruned_output.current()),
            read_all_reports(full_scan_output.current()),
        )

    table = RequestTable(spark, str(tmp_path / "table")).create()
    pruned_output = VersionedOutput(spark, str(tmp_path / "shortcut"))
    full_scan_output = VersionedOutput(spark, str(tmp_path / "whole"))
    upsert(
        table, *[make_staged_row(key, 2, day(key), status="Open") for key in range(70)]
    )
    table.compact()

    upsert(
        table,
        make_staged_row(69, 3, day(0)),
        make_staged_row(1, 3, day(68), status="Closed"),
    )
    scanned_dirs = {
        Path(path).parent.name
        for path in table.snapshot().read_fields(since=date(2024, 2, 28)).inputFiles()
    }
    assert sorted(name for name in scanned_dirs if name.startswith("week")) == [
        "week=2024-02-26",
        "week=2024-03-04",
    ]
    assert_reports_match()
    upsert(table, *[make_staged_row(key, 4, day(3)) for key in range(45, 66)])
    assert_reports_match()
    upsert(table, *[make_staged_row(key, 1, day(80 + key)) for key in range(10)])
    assert_reports_match()


def test_metrics_after_pending_runs_match_sequential_loads(spark, table, data_dir):
    staged_df = read_staged(spark, data_dir)
    expected = {}
    table.upsert(staged_df.filter("run_id = 4"))
    table.compact()
    for run_id in (2, 4, 9, 12):
        table.upsert(staged_df.filter(F.col("run_id") == run_id))
        expected[run_id] = latest_metrics(with_unit_count(table.read())).collect()
    assert metrics_after_runs(table.snapshot(), list(expected)) == expected


def test_commit_log_reader_sees_later_commits_from_another_writer(spark, tmp_path):
    reader = CommitLog(spark, str(tmp_path))
    writer = CommitLog(spark, str(tmp_path))
    assert reader.latest() is None
    for num_commits, expected_version in [(1, 0), (3, 3)]:
        for _ in range(num_commits):
            writer.add(writer.next_number(), {})
        assert reader.latest() == {"number": expected_version}


def test_second_concurrent_commit_fails(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileExistsError), output.new_edition():
        output.replace(spark.range(1))
    assert output.read().count() == 1


def test_failed_write_preserves_current_output_version(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    output.replace(spark.range(1))
    output.replace(spark.range(2))
    with pytest.raises(ZeroDivisionError), output.new_edition() as version:
        version.write(spark.range(3))
        raise ZeroDivisionError
    assert output.read().count() == 2
    assert (
        len(output.obsolete()) == 2 and output.current().path not in output.obsolete()
    )


def test_replace_runs_preserves_other_runs(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    output.replace_runs(
        spark.sql("VALUES (1, 'a'), (2, 'a'), (2, 'b') AS rows(run_id, value)")
    )
    merged_df = output.replace_runs(
        spark.sql("VALUES (2, 'c'), (3, 'c') AS rows(run_id, value)")
    )
    assert_same_rows(merged_df, [(1, "a"), (2, "c"), (3, "c")])


def test_append_by_run_is_idempotent(spark, tmp_path):
    def append_and_count(num_rows):
        df = spark.range(num_rows).selectExpr("id DIV 4 AS run_id", "id % 4 AS key")
        return append_by_run(df, str(tmp_path), ["key"]).count()

    assert [
        append_and_count(6),
        append_and_count(6),
        append_and_count(9),
        append_and_count(0),
    ] == [6, 6, 9, 9]


def test_batch_table_appends_exactly_once_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_PARTS", 2)
    table = BatchTable(
        spark,
        str(tmp_path),
        "total bigint",
        lambda df: df.selectExpr("sum(total) AS total"),
    )
    for batch_id in [0, 1, 1, 2, 2, 3]:
        assert collect_rows(
            table.append(batch_id, spark.sql(f"SELECT {10**batch_id}L AS total"))
        ) == [(10**batch_id,)]
    assert collect_rows(table.read()) == [(1111,)]
    for out_of_sequence_id in (0, 5):
        with pytest.raises(ValueError, match="another checkpoint"):
            table.append(out_of_sequence_id, spark.sql("SELECT 1L AS total"))


def test_status_counts_match_table_and_ignore_replayed_runs(
    spark, table, data_dir, tmp_path
):
    stored_df = read_requests(spark, data_dir)
    staged_df = read_staged(spark, data_dir)
    counts = StatusCounts(spark, str(tmp_path / "counts"))
    deltas_df = counts.apply(stored_df, staged_df.filter("run_id <= 2")).unionByName(
        counts.apply(stored_df, staged_df)
    )
    assert counts.apply(stored_df, staged_df).count() == 0
    assert_matches_specification(deltas_df, "incremental_status_counts", data_dir)
    table.upsert(staged_df)
    assert_same_rows(
        counts.read(), table.read().groupBy(request_date(), "status").count()
    )


def test_status_counts_include_late_arriving_run(spark, table, data_dir, tmp_path):
    stored_df = read_requests(spark, data_dir)
    staged_df = read_staged(spark, data_dir)
    counts = StatusCounts(spark, str(tmp_path / "counts"))
    counts.apply(stored_df, staged_df.filter("run_id != 2"))
    assert collect_rows(
        counts.apply(stored_df, staged_df).select("run_id").distinct()
    ) == [(2,)]
    table.upsert(staged_df)
    assert_same_rows(
        counts.read(), table.read().groupBy(request_date(), "status").count()
    )


def test_scratch_files_use_configured_checkpoint_dir(spark, settings, tmp_path):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    settings(scratch.CHECKPOINT_DIR_CONF, tmp_path)
    df, metrics = scratch.materialize_with_metrics(spark.range(5))
    assert metrics == {"rows": 5}
    assert all(
        Path(path.removeprefix("file:")).is_relative_to(tmp_path)
        for path in df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
