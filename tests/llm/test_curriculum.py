from collections import Counter

import pytest

from curbside.llm import queries
from curbside.llm.curriculum import (
    Budget,
    assign_schedules_round_robin,
    mix_documents,
    plan_mix,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    read_sample_table,
    add_conflicting_columns,
    split_words,
)

WEIGHT_SCHEDULE_SCHEMA = "source string, weights array<double>"


def make_corpus(spark, counts_by_source):
    """Build a corpus with the given number of two-word documents per source."""
    sources = list(Counter(counts_by_source).elements())
    return documents(spark, ["two words"] * len(sources), sources=sources)


def get_training_order(plan):
    return [
        row
        for _, row in sorted(
            (position, row) for row in plan for position in row.positions
        )
    ]


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark, either_way):
    # In code point order the weights are B 1, a 2, é 3, null 1. Of 1,400 words, é is capped at 60, then a at 600.
    docs_df = make_corpus(spark, {"a": 100, "B": 300, "é": 10, None: 290})
    plan = (
        plan_mix(docs_df, assign_schedules_round_robin(docs_df))
        .groupBy("source", "source_size", "target")
        .sum("taken")
        .collect()
    )
    assert set(plan) == {
        ("a", 200, 600, 600),
        ("B", 600, 370, 370),
        ("é", 20, 60, 60),
        (None, 580, 370, 370),
    }


def test_each_training_interval_follows_weight_schedules(spark):
    schedules_df = spark.createDataFrame(
        [("early", [2.0, 0.0, 0.0]), ("late", [0.0, 2.0, 2.0])], WEIGHT_SCHEDULE_SCHEMA
    )
    plan = plan_mix(
        make_corpus(spark, {"early": 400, "late": 400, "unlisted": 200}),
        schedules_df,
        Budget(share=0.8),
    ).collect()
    training_order = get_training_order(plan)
    assert sorted(position for row in plan for position in row.positions) == list(
        range(1, 801)
    )
    # The early source's share decays from 1 to 0 over the first half, averaging 7/8, 5/8, 3/8 and 1/8 per interval.
    early_counts = [
        sum(row.source == "early" for row in training_order[start : start + 100])
        for start in range(0, 800, 100)
    ]
    assert early_counts == pytest.approx([87.5, 62.5, 37.5, 12.5, 0, 0, 0, 0], abs=1.5)
    late_ids = [row.doc_id for row in training_order if row.source == "late"]
    assert len(set(late_ids[:400])) == 400
    assert late_ids[400:] == late_ids[:200]


def test_sample_table_plan_meets_targets_and_is_deterministic(
    spark, data_root, settings
):
    plan = collect_by_id(queries.source_mix(spark, str(data_root / "sf0.01")))
    rows = [
        plan[row["doc_id"]] | row for row in read_sample_table(data_root, "documents")
    ]
    assert all(
        row["size"] == len(split_words(row["text"]))
        and row["taken"] / row["size"] in (0, 1, 2, 3)
        for row in rows
    )
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    settings("spark.sql.shuffle.partitions", 7)
    assert collect_by_id(queries.source_mix(spark, str(data_root / "sf0.01"))) == plan


def test_mix_preserves_columns_and_follows_planned_order(spark):
    texts = [
        None,
        "",
        "a b c",
        "a b c",
        "d",
        "word " * 30_000,
        *[f"text number {n}" for n in range(30)],
    ]
    sources = ["empty", "empty", "x", "x", None, "long", *["y", "z"] * 15]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 2, None, *range(3, 34)], sources=sources)
    )
    schedules_df = assign_schedules_round_robin(docs_df)
    plan = plan_mix(docs_df, schedules_df).collect()
    mixed_df = mix_documents(docs_df, schedules_df)
    assert len(plan) == len(texts)
    assert [
        (row.size, row.target, row.taken) for row in plan if row.source == "empty"
    ] == [(0, 0, 0)] * 2
    assert mixed_df.columns == docs_df.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in get_training_order(plan)
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_schedules_round_robin(docs_df)).collect() == []
