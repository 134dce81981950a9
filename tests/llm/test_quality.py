import random

import numpy as np
import pyarrow as pa
import pytest

from curbside.llm import queries
from curbside.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from curbside.llm.quality_classifier import train_quality_classifier
from curbside.llm.quality_rules import (
    STRICTNESS_LEVELS,
    RiskLimit,
    calibrate_cutoffs,
    drop_rejected,
    evaluate_documents,
)
from curbside.llm.signals import text_signals
from curbside.llm.tables import read_documents, read_labels
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    prose,
    read_sample_table,
    add_conflicting_columns,
)


def labels(spark, qualities):
    columns = {
        "doc_id": pa.array(range(len(qualities)), pa.int64()),
        "quality": pa.array(qualities, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_text_with_symbols(seed, symbol_ratio):
    """Return 40 ten-character words with the given fraction of characters replaced by symbols."""
    characters = list(
        "".join(word.ljust(10, "x")[:10] for word in generate_random_words(seed, 40))
    )
    for index in random.Random(seed).sample(range(400), round(400 * symbol_ratio)):
        characters[index] = "#"
    return " ".join(
        "".join(characters[start : start + 10]) for start in range(0, 400, 10)
    )


def test_counts_match_brute_force(spark, data_root):
    short_doc = generate_random_words(1, 10)
    long_doc = generate_random_words(2, 45)
    boundary_texts = [
        " ".join(words)
        for words in (
            short_doc[:9],
            short_doc,
            long_doc + long_doc[:5],
            long_doc[:44] + long_doc[:5],
        )
    ]
    multiline_text = "a b\n\n\na b\na b \n \n \na b\r\na b\r\n"
    texts = [
        *boundary_texts,
        multiline_text,
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_table(data_root, "documents")),
    ]
    results = collect_by_id(
        evaluate_documents(
            add_conflicting_columns(documents(spark, texts)), labels(spark, [])
        )
    )
    assert [results[doc_id]["base_failed"] for doc_id in range(4)] == [
        True,
        False,
        False,
        True,
    ]
    for doc_id, text in enumerate(texts):
        assert brute_force.base_counts(text).items() <= results[doc_id].items()
        assert results[doc_id]["kept"] is not results[doc_id]["base_failed"]


def test_rules_generalize_to_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    results = collect_by_id(
        evaluate_documents(
            read_documents(spark, data_dir),
            read_labels(spark, data_dir).filter("doc_id % 2 = 0"),
        )
    )
    held_out = [
        row
        for row in read_sample_table(data_root, "labels", "sf0.1")
        if row["doc_id"] % 2
    ]
    passed_base = [row for row in held_out if not results[row["doc_id"]]["base_failed"]]
    keep_rates = {
        q: np.mean(
            [
                results[row["doc_id"]]["kept"]
                for row in passed_base
                if row["quality"] == q
            ]
        )
        for q in (0, 1)
    }
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.05


def test_cutoffs_are_relaxed_for_stratum_prone_to_false_rejections(spark):
    rng = random.Random(0)
    rows = [("en", 1, rng.uniform(0, 0.02)) for _ in range(400)]
    rows += [("en", 0, rng.uniform(0.1, 0.6)) for _ in range(9000)]
    rows += [("code", 1, rng.uniform(0.1, 0.4)) for _ in range(200)]
    rows += [(rare_lang, 1, 0) for rare_lang in ("fi", None) for _ in range(80)]
    langs, qualities, symbol_ratios = map(list, zip(*rows))
    docs = documents(
        spark,
        [make_text_with_symbols(*args) for args in enumerate(symbol_ratios)],
        langs=langs,
    )
    signals_df = docs.select(
        "doc_id", docs.lang.alias("stratum"), text_signals("text").alias("s")
    )

    cutoffs = calibrate_cutoffs(
        signals_df.select("doc_id", "stratum", "s.*"),
        labels(spark, qualities),
        RiskLimit(),
    )
    strata = collect_by_id(cutoffs.strata, "stratum")
    assert cutoffs.strictest["symbols"] < 0.1
    assert strata["code"]["rung"] < strata["en"]["rung"] == STRICTNESS_LEVELS
    assert [name for name, row in strata.items() if not row["pooled"]] in (
        ["en", "code"],
        ["code", "en"],
    )
    assert strata["fi"]["trials"] == strata[None]["trials"] > 80
    assert all(row["bound"] <= 0.05 for row in strata.values())
    # With zero rejections the bound has a closed form; alpha is split across the four strata (Bonferroni).
    assert strata["en"]["bound"] == pytest.approx(
        1 - (0.05 / 4) ** (1 / strata["en"]["trials"])
    )

    evaluated_df = evaluate_documents(docs, labels(spark, qualities))
    assert evaluated_df.filter("stratum = 'code' AND NOT kept").count() <= 10
    assert evaluated_df.filter("stratum = 'en' AND kept").count() == 400


def test_drop_rejected_preserves_columns_duplicate_rows_and_null_ids(spark):
    texts = [prose(1), prose(1), prose(2), None, "too short"]
    doc_ids = [0, 0, None, 1, 2]
    docs = add_conflicting_columns(
        documents(spark, texts, doc_ids, langs=["en", "en", None, None, "de"])
    )
    filtered_df = drop_rejected(docs, labels(spark, [1, None, 7]))
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.collect(), key=repr) == sorted(
        docs.filter("length(text) > 50").collect(), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert evaluate_documents(docs, labels(spark, [1])).collect() == []
    assert train_quality_classifier(docs).score(docs).collect() == []


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    is_good = rng.random(40_000) < 0.8
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    votes = np.where(
        is_good[:, None] == (rng.random((40_000, 5)) < accuracies), GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean(majority_vote == is_good) + 0.03
    )


def test_classifier_agrees_with_held_out_labels(spark, data_root):
    scores_by_id = collect_by_id(
        queries.quality_scores(spark, str(data_root / "sf0.01"))
    )
    label_rows = read_sample_table(data_root, "labels")
    keep_rates = {
        q: np.mean(
            [
                scores_by_id[row["doc_id"]]["kept"]
                for row in label_rows
                if row["quality"] == q
            ]
        )
        for q in (0, 1)
    }
    assert keep_rates[1] >= 0.98
    assert keep_rates[0] <= 0.1


def test_classifier_handles_edge_cases_and_out_of_sample_texts(spark):
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in generate_random_words(seed, 60))
        for seed in range(30)
    ]
    texts = [*map(prose, range(120)), *low_quality_texts, *EDGE_CASE_TEXTS, prose(0)]
    docs = add_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 1), None])
    )
    scores_by_id = collect_by_id(
        train_quality_classifier(docs, sample_size=80).score(docs)
    )
    assert [scores_by_id[doc_id]["kept"] for doc_id in range(150)] == [True] * 120 + [
        False
    ] * 30
    assert [scores_by_id[doc_id]["score"] for doc_id in (150, 151, 152)] == [0, 0, 0]
    assert scores_by_id[None]["score"] == scores_by_id[0]["score"]


def test_classifier_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [prose(seed, 12 + seed) for seed in range(200)])
    assert train_quality_classifier(docs).score(docs).filter("NOT kept").count() == 0
