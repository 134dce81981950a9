"""Tests for physical plan properties that determine whether a job scales to large or skewed tables."""

import re

import pytest

from curbside.catalog import get_all_queries
from curbside.quality.cleaning import (
    clean_batches,
    deduplicate_with_stats,
    parse_loadable_records,
)
from curbside.sources.landing import from_raw_table
from curbside.sources.pages import explode_json_records
from curbside.sources.pull import pull_after
from curbside.sources.tables import read_raw, read_staged, read_table, table_path
from curbside.storage.requests import RequestTable, staged_to_changes
from tests.support import at, get_executed_plan


@pytest.fixture
def folder(data_root, settings):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    settings("spark.sql.debug.maxToStringFields", 1_000)
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("daily_volume_and_status", "borough"),
        ("top_complaint_types", "status"),
        ("borough_trends", "complaint_type"),
        ("status_matrix", "agency"),
        ("volume_rollup", "descriptor"),
        ("status_transitions", "descriptor"),
        ("resolution_times", "descriptor"),
        ("quality_audit_sample", "descriptor"),
        ("stream_report_refresh", "descriptor"),
    ],
)
def test_plans_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, folder, name, unread
):
    plan = get_executed_plan(get_all_queries()[name](spark, folder))
    assert "ReadSchema" in plan and f"{unread}:" not in plan
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoopJoin")
    )


def test_cursor_filter_is_pushed_down_to_source_scan(spark, folder):
    plan = get_executed_plan(
        pull_after(read_raw(spark, folder), at("2024-05-02 10:00"))
    )
    assert "PushedFilters: [Or(GreaterThanOrEqual(created_date,2024-05-01)" in plan


def test_exploding_pages_avoids_shuffle_and_runs_each_parser_once(spark, folder):
    plan = get_executed_plan(
        explode_json_records(read_table(spark, folder, "api_pages"))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert plan.count("parseJson") == 1


def test_dropping_unloadable_records_parses_each_field_once(spark, folder):
    plan = get_executed_plan(parse_loadable_records(read_raw(spark, folder)))
    assert plan.count("decimal(38,0)") == 1


def test_keys_are_partially_deduplicated_before_single_shuffle(spark, folder):
    records = from_raw_table(read_raw(spark, folder))
    for df in (
        clean_batches(records),
        deduplicate_with_stats(records),
        staged_to_changes(read_staged(spark, folder)),
    ):
        _, before_shuffle = get_executed_plan(df).split("Exchange hashpartitioning")
        assert re.search(r"WindowGroupLimit .* Partial|partial_max_by", before_shuffle)


def test_table_read_does_not_shuffle_unchanged_rows(spark, folder, settings, tmp_path):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    table = RequestTable(spark, str(tmp_path)).create(
        adopt=table_path(folder, "service_requests")
    )
    table.upsert(read_staged(spark, folder))
    plan = get_executed_plan(table.read().select("status", "loaded_at"))
    assert (
        re.search(r"BroadcastHashJoin .* LeftAnti", plan)
        and "SortMergeJoin" not in plan
    )
    assert "descriptor:" not in plan
