"""Exact substring deduplication of a corpus, using sharded Aho-Corasick automata.

All documents are split into segments (see ``segments``). A segment with a unique anchor cannot contain a
duplicate. The rest are partitioned by anchor, so a shard receives every occurrence of its passages and no
document has to be matched against all the automata. Each shard verifies which passages repeat, compiles them
into an automaton and scans its segments with it. To avoid skew, the segments of a hot anchor are distributed
across shards by text and salt; their passages are verified beforehand by counting windows across shards.
"""

from collections.abc import Callable
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.frequencies import with_frequencies
from curbside.llm.segments import Segments, phrases_of
from curbside.llm.tasks import map_groups, map_slices
from curbside.llm.words import (
    Words,
    combine_fingerprints,
    coverage_mask,
    expand_ranges,
    fingerprint_windows,
    lengths_to_offsets,
    run_start_mask,
)
from curbside.storage.scratch import materialize

# An anchor is salted across one additional shard per this many occurrences.
OCCURRENCES_PER_SHARD = 2_000

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs elsewhere, in any document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans`` (zero-based,
    end exclusive) and ``text``, the remaining words joined by single spaces. All occurrences are removed,
    including the first, and duplicates are detected on the original input only. A null text has no words.
    Identical rows count as duplicates of each other; rows with a null id are treated like any other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    docs, frequencies = with_frequencies(docs, partial(phrases_of, window=window))

    def segment_batch(batch: pa.RecordBatch) -> tuple[Segments, np.ndarray, np.ndarray]:
        segments = Segments.of(batch["text"], window, partial(frequencies, batch))
        num_shards = segments.frequency // OCCURRENCES_PER_SHARD + 1
        is_hot = num_shards > 1
        routes = segments.anchor.copy()
        salts = batch["key"].to_numpy()[segments.owner] % num_shards
        routes[is_hot] = combine_fingerprints(
            segments.fingerprints(is_hot), salts[is_hot]
        )
        return segments, is_hot, routes

    # Both joins below use the same join key, so Spark shuffles these rows once and reuses the exchange.
    keyed_docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    anchors = materialize(_list_anchors(keyed_docs, segment_batch))
    routed = _route_segments(
        keyed_docs.join(_find_singleton_anchors(anchors), "key", "left"), segment_batch
    )
    routed = routed.unionByName(
        _find_hot_anchor_passages(anchors, window), allowMissingColumns=True
    )
    schema = "key bigint, doc_id bigint, start int, end int"
    matches = map_groups(
        routed, "route", lambda shard: _search_shard(shard, window), schema
    )
    spans = matches.groupBy("key").agg(
        F.collect_set(F.struct("doc_id", "start", "end")).alias("found")
    )
    docs_with_spans = keyed_docs.join(spans, "key", "left").selectExpr(
        "doc_id", "text", "filter(found, f -> f.doc_id <=> doc_id) found"
    )
    return map_slices(
        docs_with_spans,
        _remove_spans,
        f"doc_id bigint, n_words bigint, n_removed bigint, spans {_SPANS_TYPE}, text string",
    )


def _list_anchors(keyed_docs: DataFrame, segment_batch: Callable) -> DataFrame:
    """Return one row per segment, with ``route`` and ``text`` populated only for hot anchors."""

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        segments, is_hot, routes = segment_batch(batch)
        return {
            "key": batch["key"].take(segments.owner),
            "anchor": segments.anchor,
            "copies": segments.copies,
            "route": pa.array(routes.view(np.int64), mask=~is_hot),
            "text": segments.texts(is_hot).take(
                pa.array(np.cumsum(is_hot) - 1, mask=~is_hot)
            ),
        }

    return map_slices(
        keyed_docs,
        extract_anchors,
        "key bigint, anchor bigint, copies int, route bigint, text binary",
    )


def _find_singleton_anchors(anchors: DataFrame) -> DataFrame:
    """Return each document's anchors that occur only once in the corpus. Selecting these avoids hot keys."""
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("copies").alias("copies"), F.min("key").alias("key")
    )
    return (
        anchor_counts.filter("copies = 1")
        .repartition("key")
        .groupBy("key")
        .agg(F.collect_list("anchor").alias("lone"))
    )


def _find_hot_anchor_passages(anchors: DataFrame, window: int) -> DataFrame:
    """Return the repeated passages in each hot-anchor route's single text, with weight 2 so they count as duplicates."""

    def list_windows(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        starts = words.window_starts(window)
        row_indices = words.owners()[starts]
        return {
            "print": fingerprint_windows(words.fingerprints(), window)[starts],
            "route": batch["route"].take(row_indices),
            "start": starts - words.first[row_indices],
            "count": batch["count"].take(row_indices),
        }

    def extract_repeated_passages(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        singleton_starts = (
            words.first[batch["lone"].value_parent_indices().to_numpy()]
            + batch["lone"].flatten().to_numpy()
        )
        passages, row_indices = _merge_windows_into_passages(
            words,
            np.setdiff1d(
                words.window_starts(window), singleton_starts, assume_unique=True
            ),
            window,
        )
        return {
            "route": batch["route"].take(row_indices),
            "weight": np.full(len(row_indices), 2),
            "text": passages,
        }

    hot_segments = materialize(
        anchors.filter("route IS NOT NULL").groupBy("route", "text").count()
    )
    singleton_windows = (
        map_slices(
            hot_segments,
            list_windows,
            "print bigint, route bigint, start int, count bigint",
        )
        .groupBy("print")
        .agg(
            F.sum("count").alias("count"),
            F.min("route").alias("route"),
            F.min("start").alias("start"),
        )
        .filter("count = 1")
        .groupBy("route")
        .agg(F.collect_list("start").alias("lone"))
    )
    return map_slices(
        hot_segments.join(singleton_windows, "route", "left"),
        extract_repeated_passages,
        "route bigint, weight bigint, text binary",
    )


def _route_segments(rows: DataFrame, segment_batch: Callable) -> DataFrame:
    """Return segments that may contain a duplicate. Hot-anchor segments are already counted, so they get weight 0."""

    def route_batch(batch: pa.RecordBatch) -> dict:
        segments, is_hot, routes = segment_batch(batch)
        candidates = np.flatnonzero(
            ~np.isin(segments.anchor.view(np.int64), batch["lone"].flatten().to_numpy())
        )
        row_indices = segments.owner[candidates]
        return {
            "route": routes[candidates],
            "key": batch["key"].take(row_indices),
            "doc_id": batch["doc_id"].take(row_indices),
            "first": segments.first[candidates] - segments.words.first[row_indices],
            "weight": (~is_hot[candidates]).astype(np.int64),
            "text": segments.texts(candidates),
        }

    return map_slices(
        rows,
        route_batch,
        "route bigint, key bigint, doc_id bigint, first int, weight bigint, text binary",
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> dict:
    """Return the document-relative word spans of the repeated passages in a shard's segments."""
    encoded = shard["text"].dictionary_encode()
    routes = np.cumsum(run_start_mask(shard["route"].to_numpy()))
    # Deduplicate by (route, text) so identical segments are verified and searched only once.
    dedup_keys = routes * len(encoded.dictionary) + encoded.indices.to_numpy()
    _, unique_indices, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    texts = shard["text"].take(unique_indices)
    weights = np.bincount(inverse, shard["weight"].to_numpy())

    automaton = _build_automaton(
        _verify_repeated_passages(texts, routes[unique_indices], weights, window)
    )
    matches = [_find_passage_spans(automaton, text) for text in texts.to_pylist()]

    counts = np.array([len(text_spans) for text_spans in matches])
    spans = np.array(
        [span for text_spans in matches for span in text_spans], np.int64
    ).reshape(-1, 2)
    keyed_indices = np.flatnonzero(
        shard["key"].is_valid().to_numpy(zero_copy_only=False)
    )
    spans = spans[
        expand_ranges(
            lengths_to_offsets(counts)[inverse[keyed_indices]],
            counts[inverse[keyed_indices]],
        )
    ]
    matched_rows = shard.select(["key", "doc_id", "first"]).take(
        np.repeat(keyed_indices, counts[inverse[keyed_indices]])
    )
    word_offsets = matched_rows["first"].to_numpy()
    return {
        "key": matched_rows["key"],
        "doc_id": matched_rows["doc_id"],
        "start": word_offsets + spans[:, 0],
        "end": word_offsets + spans[:, 1],
    }


def _verify_repeated_passages(
    texts: pa.Array, routes: np.ndarray, weights: np.ndarray, window: int
) -> list[bytes]:
    """Return the distinct maximal passages of these segments in which every window occurs at least twice."""
    words = Words.of(texts)
    starts = words.window_starts(window)
    text_indices = words.owners()[starts]
    fingerprints = combine_fingerprints(
        fingerprint_windows(words.fingerprints(), window)[starts], routes[text_indices]
    )
    _, inverse = np.unique(fingerprints, return_inverse=True)
    passages, _ = _merge_windows_into_passages(
        words, starts[np.bincount(inverse, weights[text_indices])[inverse] > 1], window
    )
    return passages.unique().to_pylist()


def _merge_windows_into_passages(
    words: Words, starts: np.ndarray, window: int
) -> tuple[pa.Array, np.ndarray]:
    """Merge consecutive windows and return the passages with their text indices. ``starts`` must be ascending."""
    text_indices = words.owners()[starts]
    run_starts = np.flatnonzero(
        run_start_mask(starts - np.arange(len(starts))) | run_start_mask(text_indices)
    )
    lengths = np.diff(run_starts, append=len(starts)) + window - 1
    return (
        words.joined(expand_ranges(starts[run_starts], lengths), lengths),
        text_indices[run_starts],
    )


def _build_automaton(passages: list[bytes]) -> ahocorasick.Automaton:
    """Build an automaton mapping each passage to its word count. Padding with spaces ensures whole-word matches."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage in passages:
        automaton.add_word(f" {passage.decode('latin-1')} ", passage.count(b" ") + 1)
    automaton.make_automaton()
    return automaton


def _find_passage_spans(
    automaton: ahocorasick.Automaton, segment: bytes
) -> list[tuple[int, int]]:
    """Return the word spans that the automaton matches in a segment, merging any that overlap."""
    spans: list[tuple[int, int]] = []
    if len(automaton):
        text = f" {segment.decode('latin-1')} "
        for last_char_index, length in automaton.iter(text):
            end = text.count(" ", 0, last_char_index)
            start = end - length
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
    return spans


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    matches = batch["found"].flatten()
    word_offsets = words.first[batch["found"].value_parent_indices().to_numpy()]
    is_removed = coverage_mask(
        word_offsets + matches.field("start").to_numpy(),
        word_offsets + matches.field("end").to_numpy(),
        len(words.starts),
    )
    n_removed = words.count_words(is_removed)

    removed_indices = np.flatnonzero(is_removed)
    row_indices = words.owners()[removed_indices]
    run_starts = np.flatnonzero(
        run_start_mask(removed_indices - np.arange(len(removed_indices)))
        | run_start_mask(row_indices)
    )
    starts = removed_indices[run_starts] - words.first[row_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(removed_indices))],
        ["start", "end"],
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts(),
        "n_removed": n_removed,
        "spans": pa.LargeListArray.from_arrays(
            np.searchsorted(removed_indices[run_starts], words.first), spans
        ),
        "text": words.joined(
            np.flatnonzero(~is_removed), words.counts() - n_removed
        ).view(pa.large_string()),
    }
