"""Word tokenisation and fingerprinting for a batch of texts, operating directly on its Arrow buffer.

A word is a run of bytes other than ASCII whitespace. Fingerprints are well-distributed 64-bit hashes and are
deterministic across machines.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers into one fingerprint."""
    return mix(
        left.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
        + right.astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets; the inverse of ``text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one list of fingerprints per input array."""
    flat = np.concatenate([np.empty(0, np.uint64), *arrays])
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), flat.view(np.int64)
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on small arrays."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def fingerprint_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Fingerprint each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    fingerprints = mix(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * expand_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        block_lengths = np.minimum(
            np.repeat(lengths[long_spans], n_tail_blocks) - block_offsets, 8
        )
        tail_hashes = combine_fingerprints(
            mix(
                blocks[np.repeat(starts[long_spans], n_tail_blocks) + block_offsets]
                & _LOW_BYTE_MASKS[block_lengths]
            ),
            block_offsets,
        )
        fingerprints[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
        )
    return combine_fingerprints(fingerprints, lengths)


def fingerprint_windows(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` fingerprints by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        fingerprints = combine_fingerprints(fingerprints[:-step], fingerprints[step:])
        current_width += step
    return fingerprints


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` begins at word ``first[t]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = text_bytes(texts)
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return cls(
            data,
            offsets,
            starts,
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of each word."""
        return fingerprint_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        return expand_ranges(self.first[:-1], np.maximum(self.counts() - width + 1, 0))

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words in each text selected by a word-level mask."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.first))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text selected by a byte-level mask."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the selected words into space-separated byte strings, with ``counts[i]`` words in string ``i``."""
        words_and_gaps = binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), words_and_gaps.take(2 * word_indices)
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
