import random

import numpy as np
import pytest

from curbside.llm import frequencies, jaccard_join, queries
from curbside.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from curbside.llm.token_groups import Similarity, TokenGroup
from curbside.operators.joins import MAX_BROADCAST_BYTES_CONF
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    read_sample_table,
    add_conflicting_columns,
)


def generate_near_duplicates(seed, count):
    """Generate texts by making small edits to a few base texts, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_random_words((seed, length), length) for length in (7, 30, 90, 200)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.choice([0, len(words), rng.randrange(len(words))])
        words[position : position + rng.randint(0, 2)] = generate_random_words(
            (seed, "edit", len(texts)), rng.randint(1, 3)
        )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_DOCUMENTS", 6)


@pytest.fixture
def visits(monkeypatch):
    """Record, for each join, how many times a document is sent to probe a group other than its own."""
    counts = []
    original_open_groups = jaccard_join._open_groups

    def spy_open_groups(members_df, assignments_df, *args):
        counts.append(
            assignments_df.filter(assignments_df.role == jaccard_join._VISITOR).count()
        )
        return original_open_groups(members_df, assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_open_groups", spy_open_groups)
    return counts


def assert_equals_brute_force(actual_df, texts, threshold_pct=80):
    labels = brute_force.near_duplicate_clusters(texts, threshold_pct)
    expected = [
        (doc_id, len(brute_force.shingles(texts[doc_id])), labels[doc_id])
        for doc_id in sorted(texts)
    ]
    assert sorted(actual_df.collect()) == expected


def test_sample_table_matches_brute_force(spark, data_root):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(data_root, "documents")
    }
    assert_equals_brute_force(
        queries.near_duplicates(spark, str(data_root / "sf0.01")), texts
    )


def test_large_clusters_split_into_groups_without_broadcasts(
    spark, small_groups, no_broadcast
):
    texts = [*generate_near_duplicates(1, 300), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    assert_equals_brute_force(
        similarity_components(documents(spark, texts)), dict(enumerate(texts))
    )


@pytest.mark.parametrize("joined_from", [10, 10_000])
def test_token_frequency_threshold_does_not_affect_result(
    spark, small_groups, monkeypatch, joined_from
):
    monkeypatch.setattr(frequencies, "MAX_BROADCAST", 20)
    monkeypatch.setattr(frequencies, "MIN_JOINED_FREQUENCY", joined_from)
    texts = generate_near_duplicates(2, 200)
    components_df = similarity_components(
        documents(spark, texts), Similarity(percent=90)
    )
    assert_equals_brute_force(components_df, dict(enumerate(texts)), 90)


@pytest.mark.parametrize("percent", [50, 80])
def test_finds_all_similar_pairs_between_representatives(spark, small_groups, percent):
    texts = generate_near_duplicates(3, 250)
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, [*texts, texts[7].upper()]), Similarity(percent=percent)
    )
    assert set(pairs_df.collect()) == brute_force.near_duplicate_pairs(
        dict(enumerate(texts)), percent
    )
    assert membership_df.filter("doc_id != representative").collect() == [(250, 7)]


def test_templated_pages_probe_only_groups_with_near_duplicates(
    spark, small_groups, visits
):
    template = generate_random_words("template", 200)
    pages = [
        [*template, *(f"{page}-{word}" for word in range(28 + page % 12))]
        for page in range(240)
    ]
    texts = [" ".join(words) for words in pages + [page[:-1] for page in pages[:10]]]
    assert_equals_brute_force(
        similarity_components(documents(spark, texts)), dict(enumerate(texts))
    )
    assert visits[0] <= 10


@pytest.mark.parametrize("sampled", [4, 30, 2_000])
def test_finds_pairs_among_templated_pages_near_threshold(
    spark, small_groups, monkeypatch, sampled
):
    monkeypatch.setattr(frequencies, "SAMPLE_AT_LEAST", sampled)
    rng = random.Random(5)
    texts = generate_near_duplicates(sampled, 150)
    for page in range(150):
        words = generate_random_words("template", 120)[: rng.randint(105, 120)]
        words[rng.randrange(100)] = f"page{page}"
        texts.append(
            " ".join(
                words
                + generate_random_words(("pair", page // 2), 24)[: rng.randint(0, 24)]
            )
        )
    pairs_df, _ = find_similar_pairs(documents(spark, texts))
    assert set(pairs_df.collect()) == brute_force.near_duplicate_pairs(
        dict(enumerate(texts))
    )


def test_threshold_boundary_case_folding_and_short_texts(spark):
    words = generate_random_words(1, 14)
    other_words = generate_random_words(2, 104)
    at_threshold = [words, words[:12]]
    below_threshold = [other_words, other_words[:83]]
    texts = [
        *map(" ".join, at_threshold + below_threshold),
        "A b C",
        "a\nB  c",
        "a b b c",
        "É",
        "é",
        "",
        "",
        None,
    ]
    rows_by_id = collect_by_id(
        similarity_components(add_conflicting_columns(documents(spark, texts)))
    )
    assert [rows_by_id[doc_id]["component_id"] for doc_id in range(12)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
    ]
    assert [rows_by_id[doc_id]["n_shingles"] for doc_id in range(12)] == [
        10,
        8,
        100,
        79,
        1,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_prunes_group_when_token_union_rules_out_query(monkeypatch):
    group = TokenGroup.of(np.array([1, 2]), [np.arange(10), np.arange(5, 15)])
    assert TokenGroup.of(np.array([3]), [np.arange(9)]).links_to(group, Similarity())[
        1
    ].tolist() == [1]
    monkeypatch.delattr(TokenGroup, "_incidence")
    assert (
        TokenGroup.of(np.array([3]), [np.arange(8, 18)])
        .links_to(group, Similarity())[1]
        .tolist()
        == []
    )


def test_keeps_one_row_per_component(spark):
    words = generate_random_words(1, 100)
    original = " ".join(words)
    edited = " ".join([*words, "more"])
    unrelated = " ".join(generate_random_words(2, 50))
    docs_df = documents(
        spark,
        [edited, original, original, unrelated, unrelated, None, None],
        [3, 2, 2, None, 5, 6, 7],
    )
    deduplicated_df = drop_near_duplicates(add_conflicting_columns(docs_df))
    assert deduplicated_df.columns == add_conflicting_columns(docs_df).columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=repr) == [
        2,
        5,
        6,
        7,
        None,
    ]


def test_keeps_longest_text_per_id_with_special_characters_in_column_names(spark):
    docs_df = documents(spark, ["bb", None, "c", "aa", "other"], [1, 1, 1, 1, 2])
    docs_df = docs_df.selectExpr(
        "map('key', doc_id) AS `a.b`", "text AS `back``tick`", "doc_id", "text"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert deduplicated_df.orderBy("doc_id").collect() == [
        ({"key": 1}, "bb", 1, "bb"),
        ({"key": 2}, "other", 2, "other"),
    ]


def test_deduplicates_when_only_id_filter_fits_broadcast_limit(
    spark, no_broadcast, settings
):
    settings(MAX_BROADCAST_BYTES_CONF, 4_096)
    texts = [*generate_near_duplicates(4, 150) * 3, *EDGE_CASE_TEXTS]
    docs_df = add_conflicting_columns(
        documents(spark, [*texts, texts[0], texts[0]], [*range(len(texts)), 0, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = {
        *brute_force.near_duplicate_clusters(dict(enumerate(texts))).values(),
        None,
    }
    assert sorted(deduplicated_df.collect(), key=repr) == sorted(
        {r for r in docs_df.collect() if r.doc_id in expected_ids}, key=repr
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
