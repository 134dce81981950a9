"""Executor-side SentencePiece tokenization: split texts into pre-tokens and encode them through a cache.

A pre-token is a run of spaces followed by a run of non-space characters. In the supported models no piece
crosses a pre-token boundary, so a text's tokens are the concatenation of its pre-tokens' tokens.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from curbside.llm.tasks import cache_per_worker
from curbside.llm.words import (
    binary_array,
    expand_ranges,
    fingerprint_spans,
    lengths_to_offsets,
    text_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker. The model also treats it as a space in input text.
SPACE_MARK = "\u2581"
# Slots in each worker's cache, and the maximum tokens per cached pre-token: 25 MB in total with 16-bit ids.
CACHE_SLOTS, SLOT_TOKENS = 2**20, 8

# Appending this protobuf to a serialized model overrides one setting: normalizer_spec { add_dummy_prefix: false }.
_WITHOUT_PREFIX = b"\x1a\x02\x18\x00"
_NORMALISATION_PROBE = " A  \uff21\ufb01\te\u0301\n "


def load_model(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "PieceModel"]:
    """Broadcast a model file (by default from ``TOKENIZER_DIR``) and return a getter for tasks to call.

    The model must have byte fallback, use identity normalisation with a dummy prefix, and have no cross-word pieces.
    """
    model_proto = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = SentencePieceProcessor(model_proto=model_proto)
    if model.normalize(_NORMALISATION_PROBE) != f" {_NORMALISATION_PROBE}".replace(
        " ", SPACE_MARK
    ):
        raise ValueError(
            "The model must use identity normalisation with a dummy prefix."
        )
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("The model must have byte fallback.")
    cross_word_pattern = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
    if any(
        map(
            cross_word_pattern.search,
            model.id_to_piece(list(range(model.vocab_size()))),
        )
    ):
        raise ValueError("The model has pieces that join two words.")
    return cache_per_worker(spark, PieceModel, model_proto)


def normalise_text(text: Column | str) -> Column:
    """Normalise text as the model does, using plain spaces. A space is prepended unless the text is empty or null.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prefixed = F.concat(
        F.lit(" "), F.replace(F.make_valid_utf8(text), F.lit(SPACE_MARK), F.lit(" "))
    )
    return F.when(F.octet_length(text) > 0, prefixed).otherwise("")


@dataclass(frozen=True)
class PreTokens:
    """Pre-tokens and their fingerprints for a batch of normalised texts; text ``t`` starts at index ``first[t]``."""

    values: pa.Array
    prints: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PreTokens":
        data, offsets = text_bytes(texts)
        is_space = data == 0x20
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fingerprints = fingerprint_spans(data, boundaries[:-1], boundaries[1:])
        return cls(
            binary_array(data, boundaries),
            fingerprints,
            np.searchsorted(boundaries, offsets),
        )


class PieceModel:
    """A SentencePiece model with a per-worker, direct-mapped cache: a new pre-token evicts the entry in its slot."""

    def __init__(self, model_proto: bytes):
        self._whole = SentencePieceProcessor(model_proto=model_proto)
        self._bare = SentencePieceProcessor(model_proto=model_proto + _WITHOUT_PREFIX)
        self.size = self._whole.vocab_size()
        self._keys = np.zeros(CACHE_SLOTS, np.uint64)
        self._lengths = np.zeros(CACHE_SLOTS, np.uint8)
        self._ids = np.zeros(CACHE_SLOTS * SLOT_TOKENS, np.min_scalar_type(self.size))

    @cached_property
    def surfaces(self) -> pa.Array:
        """The decoded bytes of each token id; null for ids the encoder never emits, such as EOS."""

        def to_bytes(token: int) -> bytes | None:
            piece = self._whole.id_to_piece(token)
            if (
                self._whole.is_control(token)
                or self._whole.is_unknown(token)
                or piece == "<0x20>"
            ):
                return None
            return (
                bytes.fromhex(piece[3:5])
                if self._whole.is_byte(token)
                else piece.replace(SPACE_MARK, " ").encode()
            )

        return pa.array(
            [to_bytes(token) for token in range(self.size)], pa.large_binary()
        )

    @cached_property
    def vocabulary(self) -> frozenset[str]:
        """The set of strings that correspond to a single piece."""
        return frozenset(
            surface.decode(errors="ignore")
            for surface in self.surfaces.drop_null().to_pylist()
        )

    @cached_property
    def widths(self) -> np.ndarray:
        """The character count of each piece. A character split into byte pieces counts towards the first one."""
        data, offsets = text_bytes(self.surfaces)
        return np.diff(lengths_to_offsets(data & 0xC0 != 0x80)[offsets])

    @cached_property
    def scores(self) -> np.ndarray:
        """The model's score for each token id."""
        return np.array([self._whole.get_score(token) for token in range(self.size)])

    def encode_fragment(self, fragment: str) -> list[int]:
        """Encode a fragment of normalised text to token ids, bypassing the cache."""
        return self._bare.encode(fragment)

    def count(self, pretokens: pa.Array, fingerprints: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token."""
        _, lengths = self._look_up(fingerprints)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses], _ = self._encode_and_keep(
            pretokens.take(misses), fingerprints[misses]
        )
        return lengths

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each normalised text to a list of token ids."""
        pretokens = PreTokens.of(texts)
        slots, lengths = self._look_up(pretokens.prints)
        cached_ids = self._ids[expand_ranges(slots * SLOT_TOKENS, lengths)]
        is_miss = lengths == 0
        lengths[is_miss], new_ids = self._encode_and_keep(
            pretokens.values.filter(is_miss), pretokens.prints[is_miss]
        )
        is_new = np.repeat(is_miss, lengths)
        ids = np.empty(len(is_new), np.int32)
        ids[is_new], ids[~is_new] = new_ids, cached_ids
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths)[pretokens.first], ids
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Null lists count as empty; null or out-of-range ids map to the unknown piece."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._whole.unk_id())
        surfaces = self.surfaces.take(ids)
        if not surfaces.null_count:
            data, bounds = text_bytes(surfaces)
            try:
                return pc.replace_substring_regex(
                    binary_array(data, bounds[offsets]).cast(pa.large_string()),
                    "^ ",
                    "",
                )
            except pa.ArrowInvalid:
                pass  # The byte pieces form invalid UTF-8; fall back to SentencePiece, as for special ids.
        id_lists = pa.LargeListArray.from_arrays(offsets, ids).to_pylist()
        return pa.array(
            [self._whole.decode(token_ids) for token_ids in id_lists], pa.large_string()
        )

    def _look_up(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache slot and token count. The count is 0 on a cache miss."""
        slots = fingerprints.view(np.int64) % CACHE_SLOTS
        return slots, np.where(
            self._keys[slots] == fingerprints, self._lengths[slots], 0
        ).astype(np.int64)

    def _encode_and_keep(
        self, pretokens: pa.Array, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct pre-token once and update the cache; return per-input token counts and flattened ids."""
        fingerprints, first_indices, inverse = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        encoded = self._bare.encode(
            pretokens.take(first_indices).to_pylist(), num_threads=1
        )
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        starts = lengths_to_offsets(lengths)[:-1]

        cacheable = np.flatnonzero(lengths <= SLOT_TOKENS)
        slots, first_per_slot = np.unique(
            fingerprints[cacheable].view(np.int64) % CACHE_SLOTS, return_index=True
        )
        idx = cacheable[first_per_slot]
        self._keys[slots], self._lengths[slots] = fingerprints[idx], lengths[idx]
        self._ids[expand_ranges(slots * SLOT_TOKENS, lengths[idx])] = ids[
            expand_ranges(starts[idx], lengths[idx])
        ]
        return lengths[inverse], ids[expand_ranges(starts[inverse], lengths[inverse])]
