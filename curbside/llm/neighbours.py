"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with adaptive scans.

Each vector is assigned to the list of its nearest centroid by cosine similarity, and lists are split into
bounded-size cells (see ``adaptive_scan``). Search runs in two passes. The first scans a query's top lists to get its
k-th best score so far. The second uses that lower bound to prune most candidates in the other probed lists early.
Each task scans a shard of consecutive cells, so a query is shuffled once for all the lists it probes in that shard.

Rows have a ``vec_id`` and an ``embedding``. Null ids are ignored, as are vectors that are null, all zero or contain
a null or non-finite component. Shorter vectors are zero-padded, and duplicate rows count once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.llm.adaptive_scan import (
    CELL_SCHEMA,
    Cell,
    as_matrix,
    top_k_per_row,
    compute_critical_ratios,
    normalise_rows,
)
from curbside.llm.tasks import (
    as_batch,
    in_hash_sample,
    map_batches,
    make_sliced_udf,
    cache_per_worker,
    sample_rows,
    shuffle_partitions,
)
from curbside.llm.words import expand_ranges, lengths_to_offsets, run_start_mask
from curbside.operators.ordering import top_n_per_group
from curbside.storage.scratch import materialize, materialize_with_metrics

MAX_LISTS = 2048
CELL_VECTORS = 2048
# Approximate maximum number of vector components in a task's shard of cells, and in its lane (hash bucket) of queries.
TASK_VALUES = 2**22
# Approximate maximum number of queries per lane. Lanes are processed in blocks, which scan each cell one tile at a time.
LANE_QUERIES = 65_536
BLOCK_QUERIES = 2048
TILE_QUERIES = 128

_KMEANS_STEPS = 8
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the ``rotation`` matrix, ``centroids``, list ``sizes``, and ``cells`` keyed by list and part."""

    rotation: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray
    cells: DataFrame


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Build and search an index, tuning the probe count for the target ``recall`` against a brute-force sample."""
    index = build_index(vectors)
    return search(
        index, queries, k, estimate_probes_for_recall(index, queries, k, recall)
    )


def build_index(
    vectors: DataFrame, sample_size: int = 30_000, seed: int = 0
) -> VectorIndex:
    """Index all valid rows. About ``sample_size`` vectors are collected to the driver to fit the centroids."""
    vectors = _filter_valid_vectors(vectors)
    count, dimensions = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample = (
        vectors.where(in_hash_sample(sample_size / max(count, 1), "vec_id"))
        .distinct()
        .toArrow()
        .sort_by("vec_id")
    )
    rng = np.random.default_rng(seed)
    n_lists = min(math.isqrt(count) // 4 + 1, MAX_LISTS)
    centroids = _spherical_k_means(
        normalise_rows(as_matrix(sample["embedding"], dimensions)), n_lists, rng
    )
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    cached = cache_per_worker(
        vectors.sparkSession, dict, {"centroids": centroids, "rotation": rotation}
    )

    assign_list = make_sliced_udf(
        lambda column: (as_matrix(column, dimensions) @ cached()["centroids"].T).argmax(
            axis=1
        ),
        "int",
    )
    assigned = materialize(vectors.withColumn("list", assign_list("embedding")))
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in (
        assigned.groupBy("list").agg(F.count_distinct("vec_id")).collect()
    ):
        sizes[list_id] = size
    schema = StructType.fromDDL(f"list int, part int, {CELL_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def build_cell(rows: pa.Table) -> pa.Table:
        ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        cell = Cell.of(
            ids,
            as_matrix(rows["embedding"].take(first_indices), dimensions),
            cached()["rotation"],
        )
        return pa.table(
            as_batch(
                rows.select(["list", "part"])[:1].to_pydict() | cell.to_columns(),
                arrow_schema,
            )
        )

    part = F.pmod(
        F.xxhash64("vec_id"), F.lit(_count_list_parts(sizes))[F.col("list")]
    ).cast("int")
    cells = (
        assigned.withColumn("part", part)
        .groupBy("list", "part")
        .applyInArrow(build_cell, schema)
    )
    return VectorIndex(rotation, centroids, sizes, materialize(cells))


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 200,
) -> int:
    """Estimate the probe count needed to reach ``recall`` by brute-force search on about ``sample_size`` queries."""
    sample = sample_rows(_filter_valid_vectors(queries), sample_size).toArrow()
    ids = sample["vec_id"].to_numpy()
    vectors = as_matrix(sample["embedding"], len(index.rotation))
    list_ranks = np.argsort(_rank_lists(vectors, index.centroids), axis=1) + 1

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row, list_id in enumerate(batch["list"].to_pylist()):
                cell = Cell.from_arrow(batch, row)
                scores = np.where(
                    ids[:, None] == cell.ids, -np.inf, vectors @ cell.vectors.T
                )
                top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                rows = np.repeat(np.arange(len(ids)), top_k.shape[1])
                columns = top_k.ravel()
                candidates = {
                    "query_id": ids[rows],
                    "vec_id": cell.ids[columns],
                    "score": scores[rows, columns],
                }
                yield candidates | {"place": list_ranks[rows, list_id]}

    ground_truth = _top_k_per_query(
        map_batches(index.cells, search_exact, f"{_RESULT_SCHEMA}, place int").where(
            "query_id != vec_id"
        ),
        k,
    )
    probes_needed = ground_truth.select("place").toArrow()["place"].to_numpy()
    return (
        int(np.quantile(probes_needed, recall, method="higher"))
        if len(probes_needed)
        else 1
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    significance: float = 0.002,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller id, and a query never matches its own id. Scores are exact, in double precision. More
    than ``probes`` lists are scanned if those contain too few vectors. Each pruning test discards a true neighbour
    with probability at most ``significance``.
    """
    queries, metrics = materialize_with_metrics(
        _filter_valid_vectors(queries)
        .withColumnRenamed("vec_id", "query_id")
        .distinct()
    )
    vectors_per_task = TASK_VALUES // len(index.rotation) + 1
    shard_size = min(
        int(index.sizes.sum()) // shuffle_partitions(queries.sparkSession) + 1,
        vectors_per_task,
    )
    n_lanes = metrics["rows"] // min(LANE_QUERIES, vectors_per_task) + 1
    initial_probes = probes // 8 + 1
    critical_ratios = compute_critical_ratios(len(index.rotation), significance)

    def run_pass(pass_queries: DataFrame, after: int, up_to: int) -> DataFrame:
        return _scan_shards(
            index,
            _build_probes(index, pass_queries, k, after, up_to, shard_size),
            shard_size,
            n_lanes,
            critical_ratios,
            k,
        )

    first_pass = materialize(
        _top_k_per_query(
            run_pass(
                queries.withColumn("floor", F.lit(None).cast("double")),
                0,
                initial_probes,
            ),
            k,
        )
    )
    lower_bounds = first_pass.where(F.col("rank") == k).selectExpr(
        "query_id", "score AS floor"
    )
    second_pass = run_pass(
        queries.join(lower_bounds, "query_id", "left"), initial_probes, probes
    )
    return _top_k_per_query(first_pass.drop("rank").unionByName(second_pass), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.select(F.col("vec_id").cast("bigint"), "embedding")


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )


def _count_list_parts(sizes: np.ndarray) -> np.ndarray:
    return -(-sizes // CELL_VECTORS)


def _rank_lists(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each query's list ids, best first. Casting to float32 masks rounding that depends on batch shape."""
    return np.argsort(
        -(normalise_rows(queries) @ centroids.T).astype(np.float32),
        axis=1,
        kind="stable",
    )


def _spherical_k_means(
    unit_vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    if not len(unit_vectors):
        return np.ones((1, unit_vectors.shape[1]))
    centroids = rng.permutation(unit_vectors)[:n_clusters]
    for _ in range(_KMEANS_STEPS):
        # Start from a small multiple of the previous centroids so that empty clusters keep theirs.
        sums = 1e-6 * centroids
        for batch in np.array_split(
            unit_vectors, len(unit_vectors) // CELL_VECTORS + 1
        ):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = normalise_rows(sums)
    return centroids


def _build_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    after: int,
    up_to: int,
    shard_size: int,
) -> DataFrame:
    """Return one row per query and ``shard``, with the ``lists`` added by going from ``after`` to ``up_to`` probes.

    With all lists concatenated, a shard holds the cells that start within the same range of ``shard_size`` vectors.
    """
    centroids = cache_per_worker(queries.sparkSession, np.asarray, index.centroids)
    sizes = index.sizes
    list_offsets = lengths_to_offsets(sizes)[:-1]
    first_shard = list_offsets // shard_size
    shard_counts = (
        (list_offsets + (_count_list_parts(sizes) - 1) * CELL_VECTORS) // shard_size
        - first_shard
        + 1
    )

    def route_to_shards(column: pa.Array) -> pa.Array:
        order = _rank_lists(as_matrix(column, centroids().shape[1]), centroids())
        needed_for_top_k = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
        probe_rank = np.where(needed_for_top_k, 0, np.arange(len(sizes)))
        probed = np.zeros(order.shape, bool)
        np.put_along_axis(
            probed, order, (after <= probe_rank) & (probe_rank < up_to), axis=1
        )
        rows, lists = np.nonzero(probed & (sizes > 0))
        shards = expand_ranges(first_shard[lists], shard_counts[lists])
        rows, lists = np.repeat([rows, lists], shard_counts[lists], axis=1)
        starts = np.flatnonzero(run_start_mask(rows) | run_start_mask(shards))
        fields = [
            shards[starts],
            pa.LargeListArray.from_arrays(np.append(starts, len(rows)), lists),
        ]
        offsets = np.searchsorted(rows[starts], np.arange(len(order) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["shard", "lists"])
        )

    route_udf = make_sliced_udf(
        route_to_shards, "array<struct<shard: bigint, lists: array<smallint>>>"
    )
    return queries.withColumn("visits", route_udf("embedding")).select(
        "query_id", "embedding", "floor", F.inline("visits")
    )


def _scan_shards(
    index: VectorIndex,
    probes: DataFrame,
    shard_size: int,
    n_lanes: int,
    critical_ratios: list[float],
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` per probed shard. Shards are replicated across lanes to avoid query skew."""
    rotation = cache_per_worker(probes.sparkSession, np.asarray, index.rotation)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_block(cells: list[tuple[int, Cell]], block: pa.Table) -> pa.RecordBatch:
        ids = block["query_id"].to_numpy()
        queries = as_matrix(block["embedding"], len(rotation()))
        lower_bounds = block["floor"].fill_null(-np.inf).to_numpy()
        lists = block["lists"].combine_chunks()
        query_rows = np.repeat(np.arange(len(ids)), lists.value_lengths())
        probed = lists.flatten().to_numpy()

        def scan_tile(
            cell: Cell, tile: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows, columns = cell.survivors(
                queries[tile], lower_bounds[tile], rotation(), critical_ratios, k
            )
            not_self_match = ids[tile[rows]] != cell.ids[columns]
            rows = tile[rows[not_self_match]]
            columns = columns[not_self_match]
            scores = cell.exact_scores(queries, rows, columns)
            top_k = top_k_per_row(rows, cell.ids[columns], scores, k)
            return rows[top_k], cell.ids[columns[top_k]], scores[top_k]

        tiles = (
            (cell, tile)
            for list_id, cell in cells
            for tile in _runs(query_rows[probed == list_id], TILE_QUERIES)
        )
        rows, vec_ids, scores = map(np.concatenate, zip(*starmap(scan_tile, tiles)))
        top_k = top_k_per_row(rows, vec_ids, scores, k)
        return as_batch(
            {
                "query_id": ids[rows[top_k]],
                "vec_id": vec_ids[top_k],
                "score": scores[top_k],
            },
            arrow_schema,
        )

    def scan_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
        lists = shard["list"].to_pylist()
        cells = [
            (list_id, Cell.from_arrow(shard, row).contenders(k))
            for row, list_id in enumerate(lists)
        ]
        blocks = _runs(queries, BLOCK_QUERIES) if cells else []
        return pa.Table.from_batches(
            [scan_block(cells, block) for block in blocks], arrow_schema
        )

    offset = (
        F.lit(lengths_to_offsets(index.sizes))[F.col("list")]
        + F.col("part").cast("bigint") * CELL_VECTORS
    )
    cells = (
        index.cells.withColumn("begin", offset)
        .withColumn("shard", F.expr(f"begin DIV {shard_size}"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1))))
    )
    probes = probes.withColumn("lane", F.pmod(F.hash("query_id"), F.lit(n_lanes)))
    return (
        cells.groupBy("shard", "lane")
        .cogroup(probes.groupBy("shard", "lane"))
        .applyInArrow(scan_shard, _RESULT_SCHEMA)
    )


def _runs[T: (np.ndarray, pa.Table)](rows: T, size: int) -> Iterator[T]:
    return (rows[start : start + size] for start in range(0, len(rows), size))
