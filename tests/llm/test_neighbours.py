import numpy as np
import pyarrow as pa
import pytest

from curbside.llm import neighbours, queries
from curbside.llm.adaptive_scan import Cell, compute_critical_ratios
from curbside.llm.neighbours import build_index, find_nearest_neighbours, search
from tests.llm.support import read_sample_table, add_conflicting_columns


def embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    vectors = pa.array(list(vectors), pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate every score and rank, then return recall@k against the exact nearest neighbours."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        query_rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [scores[row.vec_id] for row in query_rows], abs=1e-9
        )
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len({row.vec_id for row in query_rows} & set(ground_truth))
    return hits / (k * len(query_ids))


def test_recall_on_sample_table(spark, data_root):
    rows = sorted(
        read_sample_table(data_root, "embeddings", "sf0.1"),
        key=lambda row: row["vec_id"],
    )
    results_df = queries.nearest_embeddings(spark, str(data_root / "sf0.1"))
    assert results_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            results_df.collect(),
            [row["embedding"] for row in rows],
            range(0, len(rows), 20),
            20,
        )
        >= 0.93
    )


def test_recall_with_skewed_norms_split_cells_and_multiple_query_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 150)
    monkeypatch.setattr(neighbours, "LANE_QUERIES", 25)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 40)) * rng.lognormal(size=(1500, 1))
    vectors[::3] = 3 * vectors[0] + 0.05 * rng.normal(size=(500, 40))
    embeddings_df = embeddings(spark, vectors)
    results = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 25 = 0"), k=10
    ).collect()
    assert validate_and_compute_recall(results, vectors, range(0, 1500, 25), 10) >= 0.93


def test_shard_size_does_not_affect_result(spark, monkeypatch, settings):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 40)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    embeddings_df = embeddings(spark, np.random.default_rng(3).normal(size=(900, 24)))
    index = build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    settings("spark.sql.shuffle.partitions", 1)
    single_shard_results = sorted(search(index, queries_df, k=5, probes=4).collect())
    monkeypatch.setattr(neighbours, "TASK_VALUES", 24 * 25)
    assert (
        sorted(search(index, queries_df, k=5, probes=4).collect())
        == single_shard_results
    )
    assert len(single_shard_results) == 45 * 5


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [
        [1, 0],
        [1, 0],
        [1, 0],
        [1, 0],
        [-2, 0],
        [3],
        None,
        [],
        [0, 0],
        [1, None],
        [nan, 1],
        [-inf, 1],
        [9, 9],
    ]
    embeddings_df = add_conflicting_columns(
        embeddings(spark, vectors, [5, 3, 4, 4, 1, 2, 6, 7, 8, 9, 10, 11, None])
    )
    results = search(
        build_index(embeddings_df), embeddings_df, k=20, probes=1
    ).collect()
    assert {row.query_id for row in results} == {1, 2, 3, 4, 5}
    assert sorted(row[1:] for row in results if row.query_id == 4) == [
        (1, 2, 3),
        (2, 3, 1),
        (3, 5, 1),
        (4, 1, -2),
    ]


@pytest.mark.parametrize(
    ("component", "stored_bytes"), [(0.5, 4), (0.1, 8), (1e100, 8)]
)
def test_cell_serialization_is_lossless(component, stored_bytes):
    cell = Cell.of(np.arange(3), np.full((3, 20), component), np.eye(20))
    serialized = pa.table(cell.to_columns())
    assert len(serialized["vectors"][0].as_py()) == 60 * stored_bytes
    deserialized = Cell.from_arrow(serialized, 0)
    assert np.array_equal(deserialized.vectors, cell.vectors)
    assert np.array_equal(np.hstack(deserialized.blocks), np.hstack(cell.blocks))


def test_empty_input(spark):
    embeddings_df = embeddings(spark, [])
    assert find_nearest_neighbours(embeddings_df, embeddings_df, k=3).collect() == []


def test_significance_level_controls_how_many_true_neighbours_are_pruned():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 64))
    query_vectors = rng.normal(size=(50, 64))
    rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    scores = query_vectors @ vectors.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    cell = Cell.of(np.arange(2000), vectors, rotation)

    rows, columns = cell.survivors(
        query_vectors, thresholds, rotation, compute_critical_ratios(64, 0.002), 10
    )
    assert (scores[rows, columns] >= thresholds[rows]).sum() >= 0.98 * 500
    # A significance level of 0.5 must lose many true neighbours, or the hypothesis tests aren't driving the pruning.
    rows, columns = cell.survivors(
        query_vectors, thresholds, rotation, compute_critical_ratios(64, 0.5), 10
    )
    assert (scores[rows, columns] >= thresholds[rows]).sum() < 0.7 * 500


def test_handles_components_whose_squares_overflow_or_underflow(spark):
    rows = [(0, [1e-200, 1e-200]), (1, [1e200, 2.0]), (2, [3.0, 0.0]), (3, [-1.0, 2.0])]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    )
    results = (
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id IN (0, 3)"), k=3
        )
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.vec_id for row in results] == [1, 2, 3, 0, 2, 1]


def test_duplicate_vectors_break_ties_by_smallest_id_excluding_self(spark):
    embeddings_df = spark.range(300).selectExpr(
        "id AS vec_id", "array(2D, IF(id % 3 = 0, 1D, -1D / id)) AS embedding"
    )
    results = (
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id IN (3, 150)"), k=4
        )
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.vec_id for row in results] == [0, 6, 9, 12, 0, 3, 6, 9]
