"""Test that streaming results are independent of batch boundaries, input order, restarts and replays."""

import os
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from curbside.sources.tables import read_requests, stream_table
from curbside.streaming import figures, loads
from curbside.streaming.running import STATE_STORE_DEFAULTS
from curbside.streaming.running import deduplicate_stream
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_specification,
    assert_same_rows,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=3)
NUM_CHUNKS = 4


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **TABLES)


def run_stream_with_restarts(spark, tmp_path, table, job):
    """Stream a table in shuffled chunks over three runs, deleting the last commit between runs to force a replay."""
    shuffled_rows = random.Random(0).sample(TABLES[table], len(TABLES[table]))
    input_dir = tmp_path / "inbox" / f"{table}.parquet"
    job_dir = tmp_path / "job"
    input_dir.mkdir(parents=True)
    for chunk_ids in ([0], [1, 2], [3]):
        for commits_dir in job_dir.glob("**/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            for path in commits_dir.glob(f"*{latest_commit.name}*"):
                path.unlink()
        for chunk_id in chunk_ids:
            pq.write_table(
                make_arrow_table(table, shuffled_rows[chunk_id::NUM_CHUNKS]),
                input_dir / f"{chunk_id}.parquet",
            )
            # Set each chunk's mtime a month before the previous one's to simulate files restored from a backup.
            mtime = datetime(2024, 12 - chunk_id, 1).timestamp()
            os.utime(input_dir / f"{chunk_id}.parquet", (mtime, mtime))
        result_df = job(
            stream_table(spark, str(input_dir.parent), table, files_per_batch=1),
            str(job_dir),
        )
    return result_df


@pytest.mark.parametrize(
    ("name", "table", "job"),
    [
        ("stream_page_ingest", "api_pages", loads.ingest_pages),
        ("stream_quality_metrics", "raw_requests", figures.track_quality),
        ("stream_hourly_volume", "staged_requests", figures.track_hourly_volume),
        ("stream_request_lifecycle", "staged_requests", figures.track_lifecycles),
        ("stream_surge_alerts", "staged_requests", figures.track_surges),
    ],
)
def test_streaming_job_matches_specification_across_restarts(
    spark, data_dir, tmp_path, name, table, job
):
    assert_matches_specification(
        run_stream_with_restarts(spark, tmp_path, table, job), name, data_dir
    )
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in STATE_STORE_DEFAULTS
    )


def test_drops_redelivered_records_across_restarts(spark, data_dir, tmp_path):
    def run_job(raw_df, job_dir):
        return loads.drop_redelivered_records(
            raw_df, read_requests(spark, data_dir), job_dir
        )

    run_stream_with_restarts(spark, tmp_path, "raw_requests", run_job)
    redelivered_records = make_arrow_table("raw_requests", TABLES["raw_requests"])
    pq.write_table(
        redelivered_records,
        tmp_path / "inbox" / "raw_requests.parquet" / "again.parquet",
    )
    result_df = run_job(
        stream_table(spark, str(tmp_path / "inbox"), "raw_requests"),
        str(tmp_path / "job"),
    )
    assert_matches_specification(result_df, "stream_drop_resends", data_dir)


def test_deduplicate_stream_matches_distinct(spark):
    df = spark.sql("""
        VALUES ('a', NULL, 0D, TIMESTAMP_NTZ '2024-01-01 00:00:00.000001'),
               ('a', NULL, double('-0.0'), TIMESTAMP_NTZ '2024-01-01 00:00:00.000001'),
               ('a', NULL, 0D, TIMESTAMP_NTZ '2024-01-01 00:00:00.000002'),
               (NULL, 'a', 0D, NULL), ('a', NULL, 0D, NULL), ('a', '', 0D, NULL), (NULL, NULL, NULL, NULL)
    """)
    deduplicated_df = deduplicate_stream(df.union(df).coalesce(3))
    assert deduplicated_df.count() == 6
    assert_same_rows(deduplicated_df, df.distinct())
