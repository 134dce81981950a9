from collections import Counter

import pytest

import corpus_pipeline
from curbside.llm.curriculum import assign_schedules_round_robin, plan_mix
from curbside.llm.piece_codec import decode_documents
from curbside.llm.tables import read_documents
from curbside.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_table,
    add_conflicting_columns,
)


def run_pipeline_stages(spark, docs_df, data_dir):
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1] if stage_dfs else docs_df, data_dir))
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


def test_each_stage_produces_expected_output(spark, data_root, folder):
    *stage_dfs, encoded_df = run_pipeline_stages(
        spark, read_documents(spark, folder), folder
    )
    filtered, deduplicated, redacted, mixed = (
        [(row.doc_id, row.text) for row in df.collect()] for df in stage_dfs
    )

    quality_counts = Counter(
        row["quality"]
        for row in read_sample_table(data_root, "labels")
        if row["doc_id"] in dict(filtered)
    )
    assert quality_counts[0] <= 0.02 * quality_counts[1]
    assert not any(brute_force.base_counts(text)["base_failed"] for _, text in filtered)
    assert sorted(doc_id for doc_id, _ in deduplicated) == sorted(
        set(brute_force.near_duplicate_clusters(dict(filtered)).values())
    )
    changed_ids = {doc_id for doc_id, _ in set(deduplicated) - set(redacted)}
    assert (
        changed_ids
        == {
            doc_id
            for doc_id, text in deduplicated
            if brute_force.find_plaintext_secrets(text)
        }
        != set()
    )
    assert len(redacted) == len(deduplicated) and not any(
        brute_force.find_plaintext_secrets(text) for _, text in redacted
    )
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(map(tuple, decode_documents(encoded_df).collect())) == Counter(mixed)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        encoded_df.collect()
    )


@pytest.mark.parametrize("stored", [True, False])
def test_encoded_rows_have_planned_training_positions(spark, folder, settings, stored):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [prose(seed, 9000 if seed % 40 == 0 else 20 + seed) for seed in range(120)]
    docs_df = documents(spark, texts, sources=["a", "a", "a", "b", "c", None] * 20)
    docs_df = docs_df.selectExpr(
        "*", "'mine' AS position", "'mine' AS _metadata", "'mine' AS _file"
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, folder)
    encoded_df = corpus_pipeline.encode(
        spark, materialize(mixed_df) if stored else mixed_df, folder
    )
    expected_df = plan_mix(docs_df, assign_schedules_round_robin(docs_df)).selectExpr(
        "explode(positions)", "doc_id"
    )
    assert sorted(encoded_df.select("position", "doc_id").collect()) == sorted(
        expected_df.collect()
    )


def test_all_stages_handle_edge_case_rows(spark, folder):
    texts = [prose(1), prose(1), prose(2), prose(3, 9000), *EDGE_CASE_TEXTS]
    ids = [-1, -1, None, *range(5000, 5001 + len(EDGE_CASE_TEXTS))]
    docs_df = documents(
        spark, texts, ids, langs=[None] * len(texts), sources=[None] * len(texts)
    )
    encoded_rows = run_pipeline_stages(spark, add_conflicting_columns(docs_df), folder)[
        -1
    ].collect()
    # Only the edge-case text with the whitespace marker (U+2581) passes the filter, which requires ten words.
    # It fails the round trip because the marker decodes to a space.
    round_trip_results = sorted(
        ((row.doc_id, row.round_trip) for row in encoded_rows), key=repr
    )
    assert round_trip_results == [(-1, True), (5000, True), (5008, False), (None, True)]


def test_empty_input(spark, folder):
    assert all(
        df.isEmpty() for df in run_pipeline_stages(spark, documents(spark, []), folder)
    )
