"""Surface-level text statistics used by the quality rules and the heuristic labelling functions."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from curbside.llm.tasks import make_sliced_udf
from curbside.llm.words import (
    Words,
    binary_array,
    combine_fingerprints,
    coverage_mask,
    fingerprint_windows,
)

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?!\"')"
REPEAT_WINDOW = 5
# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that it for on was with as be
    der die und den von zu das mit des nicht
    de la le et les un du une est pour
    que el en y los se del las por con
""".split()

_OTHER, _CONTINUATION, _SYMBOL, _PUNCTUATION, _CAPITAL, _DIGIT = range(6)
_KIND_OF_BYTE = np.full(256, _OTHER, np.uint8)
_KIND_OF_BYTE[0x80:0xC0] = _CONTINUATION
_KIND_OF_BYTE[list(string.punctuation.encode())] = _PUNCTUATION
_KIND_OF_BYTE[list(SYMBOLS.encode())] = _SYMBOL
_KIND_OF_BYTE[list(string.ascii_uppercase.encode())] = _CAPITAL
_KIND_OF_BYTE[list(string.digits.encode())] = _DIGIT

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_punctuation": "ASCII punctuation characters, symbols included",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of five that the text holds twice or more",
    "n_echo_words": "words that equal one of the two before them",
    "n_stop_words": "words among STOP_WORDS",
    "ends_sentence": "1 if the last word ends in one of SENTENCE_ENDS, else 0",
}


def text_signals(text: Column | str) -> Column:
    """Return a struct column of the ``SIGNALS`` counts over the full text. All are 0 for a null or empty text."""
    return make_sliced_udf(
        _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )(text)


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    fingerprints = words.fingerprints()
    byte_kinds = _KIND_OF_BYTE[words.data]
    # Salt the fingerprints with the row index so that words and windows only match within the same text.
    salted_fingerprints = combine_fingerprints(fingerprints, words.owners())
    symbol_counts = words.count_bytes(byte_kinds == _SYMBOL)
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.first]
    )
    raw_texts = binary_array(words.data, words.offsets).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in raw_texts
    ]
    sentence_ends = tuple(end.encode() for end in SENTENCE_ENDS)
    counts = {
        "n_words": words.counts(),
        "word_chars": word_bytes - words.count_bytes(byte_kinds == _CONTINUATION),
        "n_symbols": symbol_counts,
        "n_punctuation": symbol_counts + words.count_bytes(byte_kinds == _PUNCTUATION),
        "n_capitals": words.count_bytes(byte_kinds == _CAPITAL),
        "n_digits": words.count_bytes(byte_kinds == _DIGIT),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.count_words(
            _in_repeated_window(words, salted_fingerprints)
        ),
        "n_echo_words": words.count_words(_is_repeated_word(salted_fingerprints)),
        "n_stop_words": words.count_words(_in_vocabulary(fingerprints, STOP_WORDS)),
        "ends_sentence": [
            int(text.rstrip().endswith(sentence_ends)) for text in raw_texts
        ],
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in SIGNALS], list(SIGNALS)
    )


def _in_repeated_window(words: Words, fingerprints: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    windows = fingerprint_windows(fingerprints, REPEAT_WINDOW)[starts]
    order = np.argsort(windows)
    duplicates = np.flatnonzero(np.diff(windows[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    return coverage_mask(
        repeated_starts, repeated_starts + REPEAT_WINDOW, len(fingerprints)
    )


def _is_repeated_word(fingerprints: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(fingerprints), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= fingerprints[lag:] == fingerprints[:-lag]
    return is_repeat


def _in_vocabulary(fingerprints: np.ndarray, vocabulary: list[str]) -> np.ndarray:
    return np.logical_or.reduce(
        [fingerprints == word for word in Words.of(pa.array(vocabulary)).fingerprints()]
    )
