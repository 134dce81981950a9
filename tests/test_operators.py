"""Test the generic operators against pure-Python results, with block sizes small enough to exercise every level."""

import math
import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from curbside.operators import components, joins, ordering, packing
from curbside.operators.joins import MAX_BROADCAST_BYTES_CONF, join_lookup
from curbside.operators.screening import bloom_prefilter, bloom_filter_join
from curbside.storage.scratch import create_local_df, materialize
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_plan_nodes,
    get_executed_plan,
    collect_rows,
)


@pytest.mark.parametrize("spread", [1, 7, 3_000])
def test_packing(spark, no_broadcast, monkeypatch, spread):
    monkeypatch.setattr(packing, "BLOCK", 8)
    monkeypatch.setattr(packing, "FAN_IN", 5)
    rng = random.Random(spread)
    positions = rng.sample(range(-50, 300 * spread), 300)
    weights = {position: rng.choice([1, 1, 1, 2, 5, 40]) for position in positions}
    limits = [1, 2, 7, 40, 333, 10**6]
    packed_df = packing.pack_in_order(
        create_local_df(spark, list(weights.items()), "position bigint, weight bigint"),
        limits,
    )
    assert_same_rows(
        packed_df,
        [row for limit in limits for row in brute_force.packs(weights, limit)],
    )


def test_connected_components_on_path_star_and_random_graphs(
    spark, no_broadcast, settings, monkeypatch
):
    monkeypatch.setattr(components, "CHUNK_EDGES", 50)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    rng = random.Random(4)
    path_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(-(2**63), node) for node in range(1_000, 1_100)]
    random_edges = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    edges = {*path_edges, *star_edges, *random_edges, (2**63 - 1, 2**63 - 1)}

    nodes_by_component = defaultdict(list)
    for node, component_id in collect_rows(
        components.connected_components(
            create_local_df(spark, list(edges), "a bigint, b bigint")
        )
    ):
        nodes_by_component[component_id].append(node)
    nodes = {node for edge in edges for node in edge}
    expected = brute_force.connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_running_totals(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK", 4)
    rng = random.Random(5)
    weights_by_group = {
        group: {
            position: rng.randrange(9)
            for position in sorted(rng.sample(range(200), 60))
        }
        for group in ("a", None)
    }
    rows = [
        (group, position, weight)
        for group, weights in weights_by_group.items()
        for position, weight in weights.items()
    ]
    totals = [
        total
        for weights in weights_by_group.values()
        for total in accumulate(weights.values())
    ]
    df = create_local_df(spark, rows, "name string, position bigint, weight bigint")
    expected = [(*row, total) for row, total in zip(rows, totals)]
    assert_same_rows(
        ordering.running_total(df, ["name"], "position", "weight"), expected
    )


def test_exact_percentiles(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK", 4)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rng = random.Random(6)
    group_sizes = {None: 301, "a": 10, "b": 1}
    values_by_group = {
        group: [rng.choice([0, 17, rng.randrange(90)]) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        *[
            (group, value)
            for group in values_by_group
            for value in [*values_by_group[group], None]
        ],
        ("none", None),
    ]
    df = create_local_df(spark, rows, "name string, value bigint").withColumn(
        "row", F.col("value") * 31
    )
    quantiles = {
        "low": Fraction(1, 100),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }

    def compute_stats(values):
        quantile_values = [
            sorted(values)[math.ceil(quantile * len(values)) - 1]
            for quantile in quantiles.values()
        ]
        return len(values) + 1, len(values), sum(values) / len(values), *quantile_values

    expected = [
        *[(group, *compute_stats(values)) for group, values in values_by_group.items()],
        ("none", 1, 0, *[None] * 5),
    ]
    assert_same_rows(
        ordering.summarise_values(df, ["name"], "value", quantiles, spread_by="row"),
        expected,
    )


def test_small_lookup_is_broadcast(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookup(df, spark.range(3).toDF("key"), ["key"], spread_by="id")
    )


def test_large_lookup_join_salts_skewed_key(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(20_000).selectExpr("id", "IF(id < 19000, NULL, id) AS key")
    lookup_df = spark.sql(
        "VALUES (NULL, 'hot'), (19000L, 'rare'), (-1L, 'unused') AS lookup(key, label)"
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], spread_by="id", how="left")
    assert_same_rows(
        joined_df.groupBy("label").count(), [("hot", 19_000), ("rare", 1), (None, 999)]
    )
    assert re.search(r"SortMergeJoin .*_salt", get_executed_plan(joined_df))
    assert (
        max(
            count
            for _, count in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 7_000
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit",
    [-1, 4_096, 20_000, 10**7],
    ids=["shuffle", "crowded", "roomy", "broadcast"],
)
def test_bloom_filter_join_matches_regular_join(
    spark, no_broadcast, settings, how, limit
):
    settings(MAX_BROADCAST_BYTES_CONF, limit)
    conflicting_columns = ["id AS row", "id AS block", "'x' AS passes", "'y' AS `a.b`"]
    left_df = spark.range(6_000).selectExpr(
        *conflicting_columns, "int(nullif(id % 5000 - 100, 7)) AS key"
    )
    right_df = spark.range(20_000).selectExpr(
        "nullif(3 * (id % 19000) - 60, 0) AS key", "id AS value"
    )
    joined_df = bloom_filter_join(left_df, right_df, 20_000, "key", how)
    expected_df = left_df.join(right_df, "key", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(joined_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_bloom_filter_join_shuffles_few_unmatched_rows(
    spark, no_broadcast, settings, how
):
    settings(MAX_BROADCAST_BYTES_CONF, 8_192)
    left_df = spark.range(100_000).selectExpr("id", "repeat(string(id), 9) AS payload")
    joined_df = bloom_filter_join(
        left_df, spark.range(0, 100_000, 20), 5_000, "id", how
    )
    shuffle_record_counts = [
        node.metrics["shuffleRecordsWritten"]
        for node in collect_plan_nodes(joined_df)
        if node.name == "Exchange"
    ]
    assert 5_000 <= max(shuffle_record_counts) < 6_000


@pytest.mark.parametrize(
    ("limit", "most"), [(2**20, 5_000), (8_192, 6_000), (0, 100_000)]
)
def test_bloom_prefilter_keeps_each_matching_row_exactly_once(
    spark, no_broadcast, settings, limit, most
):
    settings(MAX_BROADCAST_BYTES_CONF, limit)
    keys_df = spark.range(0, 100_000, 20)
    candidate_ids = [
        row.id
        for row in bloom_prefilter(
            spark.range(100_000), keys_df.union(keys_df), 10_000, "id"
        ).collect()
    ]
    assert set(candidate_ids) >= set(range(0, 100_000, 20))
    assert len(set(candidate_ids)) == len(candidate_ids) <= most


def test_stored_row_numbers_follow_write_order(spark, settings):
    # File size grows with partition index and Spark scans the largest files first, so scan and write order differ.
    materialized_df = materialize(
        spark.range(0, 40, 1, 8).selectExpr(
            "explode(sequence(id * id + 1, (id + 1) * (id + 1))) n"
        )
    )
    assert materialized_df.collect() != sorted(materialized_df.collect())
    settings("spark.sql.files.maxPartitionBytes", 700)
    assert_same_rows(
        ordering.add_stored_row_number(materialized_df),
        [(n, n) for n in range(1, 1_601)],
    )


def test_stored_row_numbers_follow_input_order_without_full_file_scan(spark):
    descending_df = spark.range(9).orderBy(F.desc("id"))
    assert_same_rows(
        ordering.add_stored_row_number(descending_df), [(n, 9 - n) for n in range(9)]
    )
    filtered_df = materialize(descending_df.coalesce(1)).filter("id % 4 = 0")
    assert_same_rows(
        ordering.add_stored_row_number(filtered_df), [(8, 1), (4, 2), (0, 3)]
    )
    assert ordering.add_stored_row_number(descending_df.limit(0)).collect() == []
