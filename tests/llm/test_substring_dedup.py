import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from curbside.llm import frequencies, queries, substring_dedup
from curbside.llm.segments import Segments
from curbside.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    read_sample_table,
    add_conflicting_columns,
    split_words,
)


def assert_equals_brute_force(spark, texts, window):
    results = collect_by_id(
        remove_repeated_passages(
            add_conflicting_columns(documents(spark, texts)), window
        )
    )
    for doc_id, (text, expected_words) in enumerate(
        zip(texts, brute_force.remove_duplicate_spans(texts, window))
    ):
        row, words = results[doc_id], split_words(text)
        assert (row["n_words"], row["n_removed"], row["text"]) == (
            len(words),
            len(words) - len(expected_words),
            " ".join(expected_words),
        )
        removed_indices = {
            index
            for span in row["spans"]
            for index in range(span["start"], span["end"])
        }
        assert [
            word for index, word in enumerate(words) if index not in removed_indices
        ] == expected_words


def test_matches_brute_force_on_sample_table(spark, data_root):
    rows = read_sample_table(data_root, "documents")
    results = collect_by_id(queries.repeated_passages(spark, str(data_root / "sf0.01")))
    for row, expected_words in zip(
        rows, brute_force.remove_duplicate_spans([row["text"] for row in rows], 35)
    ):
        num_words = len(split_words(row["text"]))
        digest = hashlib.sha256(" ".join(expected_words).encode()).hexdigest()
        assert list(results[row["doc_id"]].values())[1:] == [
            num_words,
            num_words - len(expected_words),
            digest,
        ]


def test_removes_window_length_duplicates_and_keeps_shorter_ones(spark):
    long = generate_random_words("long", 35)
    short = generate_random_words("short", 34)
    self_repeated = generate_random_words("own", 35)
    word_lists = [
        ["a", *long, "b", *short],
        [*short, "c", *long],
        [*self_repeated, "d", *self_repeated],
        [*long[:-1], long[-1].upper()],
    ]
    results = collect_by_id(
        remove_repeated_passages(
            documents(
                spark, [sep.join(words) for sep, words in zip(" \n\t ", word_lists)]
            )
        )
    )
    spans = [
        [tuple(span.values()) for span in results[doc_id]["spans"]]
        for doc_id in range(4)
    ]
    assert spans == [[(1, 36)], [(35, 70)], [(0, 35), (36, 71)], []]
    assert results[2]["text"] == "d"


@pytest.mark.parametrize("window", [1, 9, 14])
def test_matches_brute_force_on_small_vocabulary_and_edge_cases(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "aa"], k=rng.randint(0, 60))) for _ in range(60)
    ]
    assert_equals_brute_force(
        spark,
        [*texts, *EDGE_CASE_TEXTS, "p q " * 8, "z " * (window + 1), "y " * window],
        window,
    )


def test_segments_do_not_cross_document_boundaries_with_same_anchor():
    segments = Segments.of(pa.array(["b a", "a a"]), 1, np.zeros_like)
    assert (segments.owner.tolist(), segments.length.tolist()) == ([0, 0, 1], [1, 1, 2])


def test_sharding_frequent_passages_does_not_change_results(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(substring_dedup, "OCCURRENCES_PER_SHARD", 3)
    monkeypatch.setattr(frequencies, "MAX_BROADCAST", 60)
    monkeypatch.setattr(frequencies, "MIN_JOINED_FREQUENCY", 8)
    rng = random.Random(0)
    common_words = generate_random_words("common", 120)
    texts = []
    for doc_id in range(90):
        start = rng.randint(0, 80)
        texts.append(
            " ".join(
                [
                    *generate_random_words(doc_id, 20),
                    *common_words[start : start + rng.randint(20, 37)],
                    str(doc_id),
                ]
            )
        )
    assert_equals_brute_force(
        spark, [*texts, *[" ".join(generate_random_words("copy", 50))] * 40], 35
    )


def test_handles_duplicate_rows_duplicate_ids_null_ids_and_empty_input(spark):
    first, second, third = (
        " ".join(generate_random_words(seed, 40)) for seed in range(3)
    )
    deduplicated_df = remove_repeated_passages(
        documents(spark, [first, first, second, first, third], [1, 1, 1, None, None])
    )
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert sorted(actual, key=repr) == sorted(
        [(1, ""), (1, ""), (1, second), (None, ""), (None, third)], key=repr
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_two_word_vocabulary_does_not_cause_shard_skew(spark, monkeypatch):
    shard_sizes = []
    original_map_groups = substring_dedup.map_groups
    rng = random.Random(7)

    def spy_map_groups(sharded_df, key, *args):
        shard_sizes.extend(
            row["count"] for row in sharded_df.groupBy(key).count().collect()
        )
        return original_map_groups(sharded_df, key, *args)

    monkeypatch.setattr(substring_dedup, "map_groups", spy_map_groups)
    monkeypatch.setattr(substring_dedup, "OCCURRENCES_PER_SHARD", 20)
    texts = [" ".join(rng.choices("01", k=300)) for _ in range(400)]
    texts += [texts[0][100:300]] * 200 + [f"{text[:99]} 1 0 1" for text in texts[:50]]
    results = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [
        results[doc_id]["text"].split() for doc_id in range(len(texts))
    ] == brute_force.remove_duplicate_spans(texts, 35)
    assert max(shard_sizes) <= 40
