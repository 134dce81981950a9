"""End-to-end CLI tests, from initial load to export."""

import json
from pathlib import Path

import pytest

from curbside import cli
from curbside.catalog import get_all_queries
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_specification, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_daily_load_can_be_inspected_compacted_and_exported(run, data_dir, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    summary = run(
        "daily", warehouse_dir, "--data", data_dir, "--now", "2024-03-10T12:00Z"
    )
    assert all(
        text in summary
        for text in ("run_id=20240310120000", "borough_valid", "total_requests")
    )
    assert "FAIL" in run("sql", warehouse_dir, "SELECT quality_status FROM run_audit")
    assert "superseded" in run("quarantine", warehouse_dir)
    assert "unreadable" in run("replay", warehouse_dir)
    assert "FROM named_by_command" in run("name", warehouse_dir, "named_by_command")

    run("compact", warehouse_dir)
    assert "/requests/batch-" in run("obsolete", warehouse_dir)
    assert list(
        Path(
            run("export", warehouse_dir, "--output", tmp_path / "export").strip()
        ).glob("*.csv")
    )


def test_daily_load_from_url_can_be_rebuilt(run, tmp_path, monkeypatch):
    # The record and token are dummy values, and a local file stubs the remote API.
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up-token")
    response_path = tmp_path / "response.json"
    warehouse_dir = tmp_path / "warehouse"
    response_path.write_text(
        json.dumps(
            {
                "results": [
                    {"unique_key": "1", "created_date": "2024-05-14T10:00:00.000"}
                ]
            }
        )
    )
    assert "upserted_rows=1 " in run(
        "daily", warehouse_dir, "--url", response_path.as_uri(), "--now", "2024-05-15"
    )

    run("rebuild", warehouse_dir)
    assert Path(run("publish", warehouse_dir).strip()).read_text().splitlines()[1:] == [
        "2024-05-14,1,0,0"
    ]


def test_load_staged_is_idempotent(run, data_dir, tmp_path):
    run_log = run("load-staged", tmp_path, "--data", data_dir)
    assert (
        "saved_cursor" in run_log
        and run("load-staged", tmp_path, "--data", data_dir) == run_log
    )


@pytest.mark.parametrize("command", ["load-pages", "stream-pages"])
def test_saved_responses_load_in_date_order(run, tmp_path, command):
    (tmp_path / "saved").mkdir()
    for day, status in [("2024_05_16", "Closed"), ("2024_05_15", "Open")]:
        record = {
            "unique_key": "1",
            "created_date": "2024-05-14T10:00:00.000",
            "status": status,
        }
        (tmp_path / "saved" / f"requests_{day}.json").write_text(
            json.dumps([record], indent=2)
        )
    run(command, tmp_path / "warehouse", "--files", tmp_path / "saved")
    query_output = run(
        "sql", tmp_path / "warehouse", "SELECT status, loaded_at FROM service_requests"
    )
    assert "|Closed|2024-05-15 00:00:00|" in query_output


def test_queries_are_listed_and_run_by_name(spark, run, data_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        get_all_queries()
    )
    run("query", "top_agencies", "--data", data_dir, "--output", tmp_path / "result")
    assert_matches_specification(
        spark.read.parquet(str(tmp_path / "result")), "top_agencies", data_dir
    )


def test_load_pages_ingests_second_file_for_same_date(run, tmp_path):
    for key in ("1", "2"):
        (tmp_path / "saved" / key).mkdir(parents=True)
        record = {"unique_key": key, "created_date": "2024-05-14"}
        (tmp_path / "saved" / key / "requests_2024_05_15.json").write_text(
            json.dumps([record])
        )
        run("load-pages", tmp_path / "warehouse", "--files", tmp_path / "saved")
    assert (
        (tmp_path / "warehouse/reports/latest_metrics.csv")
        .read_text()
        .endswith("2024-05-14,2,0,0\n")
    )
