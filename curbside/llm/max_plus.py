"""Transfer matrices of text chunks over the max-plus semiring, and the scan that finds the best path through them.

The state at a chunk boundary is the span of the piece covering the first character after it. A chunk's matrix
maps an (entry state, exit state) pair to the total score of the pieces from the entry up to, but excluding, the
exit; missing values are minus infinity. Any contiguous run of pieces in an encoding is the encoding of its own
text, so a value is finite if and only if the text from entry through exit encodes to a sequence that starts with
the entry piece and ends with the exit piece. Under byte-pair encoding, a sequence of pieces is the encoding of its
text if every adjacent pair is, so a finite path through all chunks is the encoding of the whole text.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa

from curbside.llm.pieces import PieceModel
from curbside.llm.words import lengths_to_offsets

State = tuple[int, int]
Matrix = dict[tuple[State, State], float]

# Initial number of pieces to re-encode when the start or end of a segmentation moves.
_INITIAL_OVERLAP_CHARS = 24


@dataclass(frozen=True)
class _Segmentation:
    """The piece boundaries and scores of an encoding of ``text[cuts[0]:cuts[-1]]``."""

    cuts: np.ndarray
    scores: np.ndarray


def transfer_matrix(model: PieceModel, text: str, start: int, end: int) -> Matrix:
    """Compute the transfer matrix of ``text[start:end]``, given one maximum piece length of context on each side.

    At the start or end of the document, the only state is the empty span. The chunk is encoded once; for other
    states only its ends are re-encoded, until they realign with that base encoding.
    """
    entry_states = _covering_piece_spans(model, text, start) if start else {(0, 0)}
    exit_states = (
        _covering_piece_spans(model, text, end) if end < len(text) else {(end, end)}
    )
    base_path = _path(
        model, model.encode(pa.array([text[start:end]])).flatten().to_numpy(), start
    )
    matrix = {}
    for entry_start in {state[0] for state in entry_states}:
        entry_path = _reencode_head(model, text, base_path, entry_start)
        for exit_end in {state[1] for state in exit_states}:
            path = _reencode_tail(model, text, entry_path, exit_end)
            entry_state = (entry_start, int(path.cuts[1])) if start else (0, 0)
            exit_state = (
                (int(path.cuts[-2]), exit_end) if end < len(text) else (end, end)
            )
            if entry_state in entry_states and exit_state in exit_states:
                matrix[entry_state, exit_state] = float(
                    path.scores[: np.searchsorted(path.cuts, exit_state[0])].sum()
                )
    return matrix


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus product: the best score for each pair of states over all intermediate states."""
    successors = defaultdict(list)
    for (middle, last), score in right.items():
        successors[middle].append((last, score))
    product: Matrix = {}
    for (first, middle), score in left.items():
        for last, right_score in successors[middle]:
            product[first, last] = max(
                product.get((first, last), -np.inf), score + right_score
            )
    return product


def best_path(matrices: Sequence[Matrix]) -> list[tuple[State, State]]:
    """Return each chunk's entry and exit states on the highest-scoring path.

    A tree reduction multiplies adjacent matrices until one remains. Backtracking then uses each product's entry
    and exit states to pick its intermediate state.
    """
    if len(matrices) == 1:
        if not matrices[0]:
            raise ValueError(
                "No encoding leads through all chunks; is this a byte-pair model?"
            )
        return [max(matrices[0], key=matrices[0].get)]
    pairs = list(batched(matrices, 2))
    path = []
    for pair, (first, last) in zip(
        pairs, best_path([multiply(*pair) if pair[1:] else pair[0] for pair in pairs])
    ):
        if len(pair) == 1:
            path.append((first, last))
            continue
        left, right = pair
        scores = {
            m: score + right[m, last]
            for (a, m), score in left.items()
            if a == first and (m, last) in right
        }
        middle = max(scores, key=scores.get)
        path += [(first, middle), (middle, last)]
    return path


def _covering_piece_spans(model: PieceModel, text: str, position: int) -> set[State]:
    """Return the spans of all pieces covering ``position``. Byte fallback makes the single character always valid."""
    max_width = int(model.widths.max())
    return {(position, position + 1)} | {
        (start, end)
        for start in range(max(position - max_width + 1, 0), position + 1)
        for end in range(position + 1, min(start + max_width, len(text)) + 1)
        if text[start:end] in model.vocabulary
    }


def _path(model: PieceModel, ids: Sequence[int], start: int) -> _Segmentation:
    widths = model.widths[ids]
    return _Segmentation(
        start + lengths_to_offsets(widths[widths > 0]), model.scores[ids][widths > 0]
    )


def _encode(model: PieceModel, text: str, start: int, end: int) -> _Segmentation:
    return _path(model, model.encode_fragment(text[start:end]), start)


def _reencode_head(
    model: PieceModel, text: str, path: _Segmentation, start: int
) -> _Segmentation:
    """Re-encode from a new ``start``, growing the head until its last piece matches ``path``, and reuse the rest."""
    overlap = _INITIAL_OVERLAP_CHARS
    while overlap < len(path.scores):
        head = _encode(model, text, start, path.cuts[overlap])
        if head.cuts[-2] == path.cuts[overlap - 1]:
            return _Segmentation(
                np.append(head.cuts, path.cuts[overlap + 1 :]),
                np.append(head.scores, path.scores[overlap:]),
            )
        overlap *= 8
    return _encode(model, text, start, path.cuts[-1])


def _reencode_tail(
    model: PieceModel, text: str, path: _Segmentation, end: int
) -> _Segmentation:
    """Re-encode up to a new ``end``, growing the tail until its first piece matches ``path``, and reuse the rest."""
    overlap = _INITIAL_OVERLAP_CHARS
    while overlap < len(path.scores):
        tail = _encode(model, text, path.cuts[-overlap - 1], end)
        if tail.cuts[1] == path.cuts[-overlap]:
            return _Segmentation(
                np.append(path.cuts[: -overlap - 1], tail.cuts),
                np.append(path.scores[:-overlap], tail.scores),
            )
        overlap *= 8
    return _encode(model, text, path.cuts[0], end)
