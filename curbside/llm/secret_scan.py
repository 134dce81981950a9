"""Detect credentials in text, including those nested under multiple layers of encoding.

The raw text is scanned first. A worklist then decodes each segment that looks encoded, scans the result and
queues any encoded segments within it, until no new content is found. Findings are mapped back through the
layers to code point offsets in the original text. Each text is processed independently, so there is no shuffle.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.decoding import ENCODED_PATTERN, DecodedSegment, Span, unwrap
from curbside.llm.tasks import make_sliced_udf

# Regex for each kind of secret: an assignment to a sensitive name, a cloud access key, a long hexadecimal key.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_VALUE_LENGTH = 6
# Kind reported for a segment that exceeds the decoding budget, such as a compression bomb. It can't be verified safe.
OPAQUE = "opaque"
KINDS = (*PATTERNS, OPAQUE)
# Decoding budget per segment, in characters across all layers: ALLOWANCE + ALLOWANCE_FACTOR * len(text).
ALLOWANCE, ALLOWANCE_FACTOR = 2**25, 64
PLACEHOLDER = "[SECRET]"

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
_PREFILTER_PATTERN = "|".join([*PATTERNS.values(), ENCODED_PATTERN])


class Secret(NamedTuple):
    """A finding at code points [``start``, ``end``), with its encoding ``layers`` listed outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (as returned by ``find_secrets``) for each input row.

    Null and empty texts yield an empty array. Null ids and duplicate rows are passed through.
    """
    secrets_schema = (
        "array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>"
    )
    return docs.select(
        "doc_id",
        _apply_to_candidates(find_secrets, secrets_schema, F.array()).alias("secrets"),
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace each group of overlapping secrets in ``text`` with the placeholder, keeping all rows and columns.

    Null texts and texts without secrets are unchanged.
    """
    return docs.withColumn(
        "text", _apply_to_candidates(redact, "string", F.col("text"))
    )


def find_secrets(text: str) -> list[Secret]:
    """Return a text's secrets sorted by start, kind and end. Among duplicates, keep the one with the fewest layers."""
    findings = {(kind, span): () for kind, span in _find_pattern_matches(text)}
    budget = ALLOWANCE + ALLOWANCE_FACTOR * len(text)
    for segment in unwrap(text, budget):
        for kind, span, path in _search_layers(segment, budget):
            layers = tuple(layer.encoding for layer in path)
            findings[kind, span] = min(
                findings.get((kind, span), layers), layers, key=len
            )
    secrets = [Secret(kind, *span, layers) for (kind, span), layers in findings.items()]
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def redact(text: str) -> str:
    """Return the text with its secrets replaced by the placeholder."""
    parts, end = [], 0
    for secret in find_secrets(text):
        if secret.start >= end:
            parts += [text[end : secret.start], PLACEHOLDER]
        end = max(end, secret.end)
    return "".join(parts) + text[end:]


def _find_pattern_matches(text: str) -> Iterator[tuple[str, Span]]:
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= MIN_VALUE_LENGTH:
                yield kind, match.span()


def _search_layers(
    segment: DecodedSegment, budget: int
) -> Iterator[tuple[str, Span, tuple[DecodedSegment, ...]]]:
    """Scan a decoded segment and its nested layers depth-first. Each worklist entry decodes its layers lazily."""
    worklist: list[tuple[tuple[DecodedSegment, ...], Iterator[DecodedSegment]]] = [
        ((), iter([segment]))
    ]
    seen: set[tuple[str, Span]] = set()
    decoded_chars = 0
    while worklist:
        parent_path, layers = worklist[-1]
        layer = next(layers, None)
        if layer is None:
            worklist.pop()
        elif layer.text:
            path = (*parent_path, layer)
            original_span = _to_original_span(path, (0, len(layer.text)))
            decoded_chars += len(layer.text)
            if decoded_chars > budget:
                yield OPAQUE, segment.locate(0, len(segment.text)), (segment,)
                return
            # Skip content already reached from the same span, through a different decoding order or a cycle.
            if (layer.text, original_span) not in seen:
                seen.add((layer.text, original_span))
                yield from (
                    (kind, _to_original_span(path, span), path)
                    for kind, span in _find_pattern_matches(layer.text)
                )
                worklist.append((path, unwrap(layer.text, budget)))


def _to_original_span(path: tuple[DecodedSegment, ...], span: Span) -> Span:
    for layer in reversed(path):
        span = layer.locate(*span)
    return span


def _apply_to_candidates(
    func: Callable[[str], object], result_type: str, default: Column
) -> Column:
    """Apply ``func`` to texts that match a single prefilter regex for secrets or encodings; others get ``default``."""

    def process_batch(texts: pa.Array) -> list:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        candidates = texts.filter(candidate_mask).cast(pa.large_binary()).to_pylist()
        results = (func(raw.decode(errors="replace")) for raw in candidates)
        return [
            next(results) if is_candidate else None
            for is_candidate in candidate_mask.to_pylist()
        ]

    return F.coalesce(make_sliced_udf(process_batch, result_type)("text"), default)
