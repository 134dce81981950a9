"""Test analyses and estimates that have no SQL specification against brute-force results and error bounds."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from curbside.analytics import estimates, incidents, places, trends
from curbside.quality.table_audit import draw_audit_sample
from curbside.sources.tables import read_requests
from tests import brute_force
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_dataframe,
    request,
    collect_rows,
)

HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"


def generate_clustered_requests(cell_size: float, num_cells: int) -> list[dict]:
    """Return edge-case rows plus requests dense enough in space and time to form long chains of linked requests."""
    rng = random.Random(7)
    start = datetime(2024, 3, 9)
    clustered_requests = [
        {
            **request(
                10_000 + key,
                complaint_type=rng.choice("ab"),
                borough=rng.choice(["BRONX", "QUEENS"]),
            ),
            "created_date": start
            + timedelta(
                hours=rng.randrange(0, 90, 3), microseconds=rng.choice([0, 0, 1])
            ),
            "latitude": 40.5 + cell_size * rng.randrange(num_cells) ** 2 / num_cells,
            "longitude": -74
            + cell_size * rng.triangular(-num_cells / 2, num_cells / 2),
        }
        for key in rng.sample(range(5_000), 700)
    ]
    return generate_edge_case_tables()["service_requests"] + clustered_requests


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return read_requests(spark, str(data_root / "sf0.01"))


def test_incident_clusters_match_brute_force(spark, either_way):
    requests = generate_clustered_requests(1 / 2048, 16)
    incidents_df = incidents.cluster_incidents(
        make_dataframe(spark, "service_requests", requests)
    )
    assert_same_rows(incidents_df, brute_force.expected_incidents(requests))


def test_dense_regions_match_brute_force(spark, either_way):
    requests = [
        row
        for row in generate_clustered_requests(1 / 256, 30)
        if row["unique_key"] >= 10_000 or row["unique_key"] < 30
    ]
    expected = brute_force.expected_regions(requests)
    assert (
        len({row[3:5] for row in expected}) > 2 and max(row[5] for row in expected) > 2
    )
    assert_same_rows(
        places.find_dense_regions(make_dataframe(spark, "service_requests", requests)),
        expected,
    )


def test_depot_placement_matches_brute_force(spark):
    isolated_requests = [
        request(-1, borough="STATEN ISLAND", latitude=40.0, longitude=-75.0)
    ]
    requests = generate_clustered_requests(1 / 256, 30) + isolated_requests
    assert_same_rows(
        places.place_depots(make_dataframe(spark, "service_requests", requests)),
        brute_force.expected_depots(requests),
    )


def test_count_equal_to_threshold_is_not_a_spike(spark):
    def expand_daily_counts(label, counts):
        return [(label, day) for day, count in enumerate(counts) for _ in range(count)]

    baseline = [1, 3] * 14
    rows = (
        expand_daily_counts("at the bound", [*baseline, 5])
        + expand_daily_counts("above", [*baseline, 6])
        + expand_daily_counts("too early", [0] * 27 + [9])
    )
    requests = [
        request(0, str(datetime(2024, 1, 1) + timedelta(day)), complaint_type=label)
        for label, day in rows
    ]
    spikes_df = trends.detect_volume_spikes(
        make_dataframe(spark, "service_requests", requests)
    )
    assert collect_rows(spikes_df) == [("above", date(2024, 1, 29), 6, 2.0, 1.0)]


def test_address_estimates_are_within_tolerance_across_rollup_levels_and_date_ranges(
    spark, data_root
):
    dataset_dir = data_root / "sf0.1"
    sketches_df = estimates.build_address_sketches(
        read_requests(spark, str(dataset_dir))
    )
    for start_date, end_date in [
        (date.min, date.max),
        (date(2024, 1, 8), date(2024, 2, 5)),
    ]:
        exact_result = connect_duckdb(dataset_dir).execute(
            f"""SELECT 2 - grouping(borough) - grouping(week), borough, week,
                count(*), count(DISTINCT (latitude, longitude))
            FROM (SELECT *, date_trunc('week', created_date)::DATE AS week FROM service_requests)
            WHERE {HAS_VALID_COORDINATES} AND week BETWEEN ? AND ? GROUP BY ROLLUP (borough, week)""",
            [start_date, end_date],
        )
        exact_counts = {row[:4]: row[4] for row in exact_result.fetchall()}
        estimated_counts = {
            row[:4]: row[4]
            for row in collect_rows(
                estimates.estimate_addresses(sketches_df, start_date, end_date)
            )
        }
        assert estimated_counts.keys() == exact_counts.keys()
        assert all(
            abs(estimated_counts[group] - count) <= max(2, 0.05 * count)
            for group, count in exact_counts.items()
        )


def test_percentile_estimates_are_within_one_percent_rank_error(spark, data_root):
    dataset_dir = data_root / "sf0.1"
    exact_result = connect_duckdb(dataset_dir).sql(
        """SELECT agency, date_trunc('month', created_date)::DATE,
            list_sort(list((epoch_us(closed_date) - epoch_us(created_date)) / 3600e6))
        FROM service_requests WHERE status = 'Closed' AND closed_date >= created_date GROUP BY ALL"""
    )
    durations = {
        (agency, month): hours for agency, month, hours in exact_result.fetchall()
    }
    estimated_rows = collect_rows(
        estimates.estimate_resolution_percentiles(
            read_requests(spark, str(dataset_dir)).repartition(7)
        )
    )
    assert len(estimated_rows) == 3 * len(durations)
    for agency, month, percentile, resolved_count, estimate in estimated_rows:
        hours = durations[agency, month]
        lower_bound, upper_bound = (
            hours[-(-len(hours) * (percentile + offset) // 100) - 1]
            for offset in (-1, 1)
        )
        assert (
            resolved_count == len(hours)
            and lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
        )


def test_audit_sample_is_deterministic_unbiased_and_weighted(stored):
    sample_df = draw_audit_sample(stored, size=100, seed=1)
    assert_same_rows(
        draw_audit_sample(stored.repartition(5, "status"), size=100, seed=1), sample_df
    )
    assert (
        draw_audit_sample(stored, size=100, seed=2).intersect(sample_df).count()
        < sample_df.count()
    )

    strata_df = sample_df.groupBy("agency", "stratum_rows").agg(
        F.count_distinct("unique_key")
    )
    assert_same_rows(
        strata_df,
        stored.groupBy("agency").agg(F.count("*"), F.least(F.count("*"), F.lit(100))),
    )
    assert sample_df.agg(F.sum("weight")).first()[0] == pytest.approx(stored.count())

    ranks_df = stored.selectExpr(
        "unique_key",
        "percent_rank() OVER (PARTITION BY agency ORDER BY created_date) AS place",
    )
    sampled_ranks_df = (
        sample_df.filter("stratum_rows > 100")
        .join(ranks_df, "unique_key")
        .select("place")
    )
    in_first_half = [
        percent_rank < 0.5 for (percent_rank,) in collect_rows(sampled_ranks_df)
    ]
    assert abs(sum(in_first_half) - len(in_first_half) / 2) < 2.5 * math.sqrt(
        len(in_first_half)
    )
