"""Shingle sets, and groups of sets stored as a token union plus each member's column indices into it."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbside.llm.words import (
    Words,
    combine_fingerprints,
    distinct,
    expand_ranges,
    fingerprint_windows,
    lengths_to_offsets,
)

# Tokens are compared in chunks so that each dense incidence matrix has at most this many cells.
_MAX_BATCH_CELLS = 2**21


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent``.

    ``links`` accepts scalars, NumPy arrays and Spark columns.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
            )

    def links(self, overlap, size, other_size):
        """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted fingerprints, after ASCII lowercasing.

        A text shorter than ``width`` words has a single shingle of all its words; a text with no words has none.
        """
        words = Words.of(pc.ascii_lower(texts))
        fingerprints = words.fingerprints()
        shingles = fingerprint_windows(fingerprints, self.width)

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start >= self.width:
                return distinct(shingles[start : end - self.width + 1])
            return combine_fingerprints(
                fingerprint_windows(fingerprints[start:end], end - start),
                np.array([end - start]),
            )

        return [
            build_shingle_set(start, end)
            for start, end in pairwise(words.first.tolist())
        ]


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets in sparse form: member ``i`` has ``sizes[i]`` tokens, and ``columns`` indexes ``tokens``."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, token_sets: Sequence[np.ndarray]) -> "TokenGroup":
        tokens, columns = np.unique(
            np.concatenate(token_sets).view(np.int64), return_inverse=True
        )
        return cls(
            ids,
            np.array([len(token_set) for token_set in token_sets]),
            tokens,
            columns.astype(np.int32),
        )

    def links_to(
        self, other: "TokenGroup", similarity: Similarity
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all matching pairs between this group's members (the queries) and those of ``other``.

        A query's overlap with the union of ``other`` is an upper bound on its overlap with any member, and in
        the best case that member has no other tokens. Queries that miss the threshold even at this bound are
        pruned before the pairwise comparison.
        """
        other_positions = np.searchsorted(other.tokens, self.tokens) % len(other.tokens)
        common = np.flatnonzero(other.tokens[other_positions] == self.tokens)
        in_union = np.zeros(len(self.tokens), bool)
        in_union[common] = True
        upper_bounds = np.diff(
            lengths_to_offsets(in_union[self.columns])[lengths_to_offsets(self.sizes)]
        )
        queries = np.flatnonzero(
            similarity.links(
                upper_bounds, self.sizes, np.maximum(upper_bounds, other.sizes.min())
            )
        )
        if not len(queries):
            return self.ids[:0], other.ids[:0]

        members = np.arange(len(other.ids))
        overlap = np.zeros((len(queries), len(members)), np.int64)
        chunk_size = _MAX_BATCH_CELLS // max(overlap.shape)
        for chunk in (
            common[start : start + chunk_size]
            for start in range(0, len(common), chunk_size)
        ):
            overlap += (
                self._incidence(queries, chunk)
                @ other._incidence(members, other_positions[chunk]).T
            ).astype(np.int64)
        query_indices, member_indices = np.nonzero(
            similarity.links(overlap, self.sizes[queries, None], other.sizes)
        )
        return self.ids[queries[query_indices]], other.ids[member_indices]

    def _incidence(self, members: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Build the dense incidence matrix for the given members and token columns."""
        column_map = np.full(len(self.tokens), -1, np.int32)
        column_map[columns] = np.arange(len(columns))
        col_indices = column_map[
            self.columns[
                expand_ranges(
                    lengths_to_offsets(self.sizes)[members], self.sizes[members]
                )
            ]
        ]
        row_indices = np.repeat(np.arange(len(members)), self.sizes[members])
        matrix = np.zeros((len(members), len(columns)), np.float32)
        matrix[row_indices[col_indices >= 0], col_indices[col_indices >= 0]] = 1
        return matrix
