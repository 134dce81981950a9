"""Maximum inner product search within one index cell, using adaptive dimension sampling to prune early.

After a random rotation, the fraction of a squared distance that falls in the first d of D dimensions follows
a beta distribution for any pair of vectors (Gao and Long, 2023). A candidate beats a query's k-th best score
if and only if it lies within a certain radius of the query. After each block of dimensions, that hypothesis
is tested on the partial distance, and the candidate is pruned if it is rejected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbside.llm.bounds import beta_quantile
from curbside.llm.words import expand_ranges

BLOCK_DIMENSIONS = 16
CELL_SCHEMA = "ids array<bigint>, vectors binary, blocks array<binary>"

# While more than this fraction of pairs remains, a dense matrix product is faster than indexing individual pairs.
_DENSE_FRACTION = 0.05
# Allows for float32 rounding error, so that a tie with the k-th best score is never pruned.
_TOLERANCE = 1e-4
_MAX_BATCH_VALUES = 2**20
_MIN_POSITIVE_DOUBLE = np.finfo(float).smallest_subnormal


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix, truncating or zero-padding each row to ``dimensions``."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row, rescaling first to avoid overflow and underflow."""
    scale = np.abs(vectors).max(axis=1, initial=_MIN_POSITIVE_DOUBLE)
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return vectors / np.maximum(row_norms(vectors), _MIN_POSITIVE_DOUBLE)[:, None]


def compute_critical_ratios(dimensions: int, significance: float) -> list[float]:
    """Compute the critical ratio of partial to total squared distance after each block except the last.

    Each ratio is exceeded with probability ``significance``.
    """
    prefix_sizes = range(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS)
    return [
        beta_quantile(1 - significance, size / 2, (dimensions - size) / 2)
        for size in prefix_sizes
    ]


def top_k_per_row(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores, rows))
    _, starts, counts = np.unique(rows[order], return_index=True, return_counts=True)
    return order[expand_ranges(starts, np.minimum(counts, k))]


@dataclass(frozen=True)
class Cell:
    """An index cell: the original vectors, plus column ``blocks`` of them rotated and scaled into the unit ball."""

    ids: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> "Cell":
        return cls(
            ids,
            vectors,
            _split_column_blocks(vectors / row_norms(vectors).max() @ rotation),
        )

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch, row: int) -> "Cell":
        ids = table["ids"][row].values.to_numpy()
        blocks = [
            np.frombuffer(block, "<f4").reshape(len(ids), -1)
            for block in table["blocks"][row].as_py()
        ]
        vector_bytes = table["vectors"][row].as_py()
        vectors = np.frombuffer(
            vector_bytes,
            f"<f{len(vector_bytes) // sum(block.size for block in blocks)}",
        )
        return cls(ids, vectors.astype(float).reshape(len(ids), -1), blocks)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each original vector."""
        return row_norms(self.vectors)

    def to_columns(self) -> dict:
        """Serialise the cell as one row of ``CELL_SCHEMA``, storing the vectors as float32 if that is lossless."""
        with np.errstate(over="ignore"):
            dtype = (
                "<f4"
                if np.array_equal(self.vectors.astype(np.float32), self.vectors)
                else "<f8"
            )
        blocks = [block.astype("<f4").tobytes() for block in self.blocks]
        return {
            "ids": [self.ids],
            "vectors": [self.vectors.astype(dtype).tobytes()],
            "blocks": [blocks],
        }

    def contenders(self, k: int) -> "Cell":
        """Drop duplicate vectors that cannot reach any query's top ``k``.

        Identical vectors tie, so only the k + 1 smallest ids of each group are kept. The extra one allows for
        the query itself being among them.
        """
        _, group_ids = np.unique(
            self.vectors.view(f"V{self.vectors[0].nbytes}").ravel(), return_inverse=True
        )
        indices = np.sort(
            top_k_per_row(group_ids, self.ids, np.zeros(len(group_ids)), k + 1)
        )
        return Cell(
            self.ids[indices],
            self.vectors[indices],
            [block[indices] for block in self.blocks],
        )

    def exact_scores(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's inner product in float64, summing sequentially so that identical vectors tie exactly."""
        scores = np.empty(len(rows))
        batch_size = _MAX_BATCH_VALUES // queries.shape[1] + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            scores[batch] = np.cumsum(
                queries[rows[batch]] * self.vectors[columns[batch]], axis=1
            )[:, -1]
        return scores

    def survivors(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        rotation: np.ndarray,
        critical_ratios: Sequence[float],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of the pairs left after pruning against each query's score threshold.

        A threshold of ``-inf`` is first initialised by scoring the vectors that rank highest on the first block.
        """
        query_blocks = _split_column_blocks(normalise_rows(queries) @ rotation)
        thresholds = self._first_floors(queries, query_blocks[0], thresholds, k)
        norms = self.lengths
        scaled_thresholds = np.clip(
            thresholds / row_norms(queries) / norms.max(), -1e6, 1e6
        )
        radii = (1 + (norms / norms.max()) ** 2).astype(
            np.float32
        ) - 2 * scaled_thresholds[:, None].astype(np.float32)

        block_tests = list(zip(query_blocks, self.blocks, critical_ratios))
        distances = np.zeros(radii.shape, np.float32)
        is_candidate = np.ones(radii.shape, bool)
        while (
            block_tests
            and np.count_nonzero(is_candidate) > _DENSE_FRACTION * is_candidate.size
        ):
            query_block, cell_block, ratio = block_tests.pop(0)
            distances += (
                (query_block**2).sum(axis=1)[:, None]
                + (cell_block**2).sum(axis=1)
                - 2 * query_block @ cell_block.T
            )
            is_candidate &= distances <= ratio * radii + _TOLERANCE
        rows, columns = np.nonzero(is_candidate)
        distances = distances[is_candidate]
        radii = radii[is_candidate]
        for query_block, cell_block, ratio in block_tests:
            distances += ((query_block[rows] - cell_block[columns]) ** 2).sum(axis=1)
            is_candidate = distances <= ratio * radii + _TOLERANCE
            rows = rows[is_candidate]
            columns = columns[is_candidate]
            distances = distances[is_candidate]
            radii = radii[is_candidate]
        distances += ((query_blocks[-1][rows] - self.blocks[-1][columns]) ** 2).sum(
            axis=1
        )
        return (
            rows[distances <= radii + _TOLERANCE],
            columns[distances <= radii + _TOLERANCE],
        )

    def _first_floors(
        self,
        queries: np.ndarray,
        first_block: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        unset_rows = np.flatnonzero(np.isinf(thresholds))
        num_candidates = 4 * (k + 1)
        if len(self.ids) <= num_candidates:
            return thresholds
        candidates = np.argpartition(
            -first_block[unset_rows] @ self.blocks[0].T, num_candidates, axis=1
        )[:, :num_candidates]
        scores = self.exact_scores(
            queries, np.repeat(unset_rows, num_candidates), candidates.ravel()
        ).reshape(-1, num_candidates)
        thresholds = thresholds.copy()
        # Use the (k + 1)-th best score, since the query itself may be among the candidates.
        thresholds[unset_rows] = np.sort(scores, axis=1)[:, -k - 1]
        return thresholds


def _split_column_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    starts = range(0, vectors.shape[1], BLOCK_DIMENSIONS)
    return [
        np.ascontiguousarray(vectors[:, start : start + BLOCK_DIMENSIONS], np.float32)
        for start in starts
    ]
