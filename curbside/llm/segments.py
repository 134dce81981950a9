"""Split texts into overlapping segments so that identical word windows always get the same anchor.

A window's anchor is its minimizer: the short phrase (word n-gram) with the lowest hash. Frequent phrases
rank last, so they anchor only windows that contain no other phrase. Adjacent windows usually share an
anchor, and a segment is the text covered by a run of such windows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from curbside.llm.words import (
    Words,
    expand_ranges,
    fingerprint_spans,
    fingerprint_windows,
    run_start_mask,
    text_bytes,
)

# Maximum windows per segment. Repetitive text keeps the same anchor throughout, so long runs are split.
MAX_WINDOWS = 64

_FREQUENT_BIT = np.uint64(1 << 63)


def phrases_of(texts: pa.Array, window: int) -> list[np.ndarray]:
    """Return the fingerprints of each text's candidate anchor phrases, one per occurrence."""
    words = Words.of(texts)
    phrases = _fingerprint_phrases(words, window)
    overlap = _phrase_width(window) - 1
    return [
        phrases[start : max(start, end - overlap)]
        for start, end in pairwise(words.first.tolist())
    ]


@dataclass(frozen=True)
class Segments:
    """The segments of a batch, each with its text index (``owner``), anchor, first word index and word count.

    ``copies`` is the number of times the anchor occurs in the segment. ``frequency`` is the anchor's
    approximate corpus count if it is a frequent phrase, otherwise 0.
    """

    words: Words
    owner: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    length: np.ndarray
    copies: np.ndarray
    frequency: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        window: int,
        get_frequency: Callable[[np.ndarray], np.ndarray],
    ) -> "Segments":
        words = Words.of(texts)
        ranks = _fingerprint_phrases(words, window)
        ranks[get_frequency(ranks) > 0] |= _FREQUENT_BIT
        starts = words.window_starts(window)
        anchors = _sliding_minimum(ranks, window - _phrase_width(window) + 1)[starts]

        row_ids = words.owners()[starts]
        run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(row_ids))
        n_segments = -(-np.diff(run_starts, append=len(starts)) // MAX_WINDOWS)
        splits = np.repeat(run_starts, n_segments) + MAX_WINDOWS * expand_ranges(
            np.zeros_like(n_segments), n_segments
        )
        anchor = anchors[splits]
        first = starts[splits]
        length = np.diff(splits, append=len(starts)) + window - 1

        n_phrases = length - _phrase_width(window) + 1
        is_anchor = ranks[expand_ranges(first, n_phrases)] == np.repeat(
            anchor, n_phrases
        )
        anchor_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_anchor), np.cumsum(n_phrases)), prepend=0
        )
        return cls(
            words,
            row_ids[splits],
            anchor,
            first,
            length,
            anchor_counts,
            get_frequency(anchor & ~_FREQUENT_BIT),
        )

    def texts(self, selected: np.ndarray) -> pa.Array:
        """Return the text of each selected segment, with words joined by single spaces."""
        return self.words.joined(
            expand_ranges(self.first[selected], self.length[selected]),
            self.length[selected],
        )

    def fingerprints(self, selected: np.ndarray) -> np.ndarray:
        """Return a fingerprint of each selected segment's text."""
        data, offsets = text_bytes(self.texts(selected))
        return fingerprint_spans(data, offsets[:-1], offsets[1:])


def _phrase_width(window: int) -> int:
    """Return the words per phrase. Shorter phrases give longer, less overlapping segments but more chance matches."""
    return max(min(window, 5), window // 4)


def _fingerprint_phrases(words: Words, window: int) -> np.ndarray:
    return (
        fingerprint_windows(words.fingerprints(), _phrase_width(window))
        & ~_FREQUENT_BIT
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
