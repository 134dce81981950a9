import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm import frequencies, tasks
from curbside.llm.bounds import beta_cdf, rate_upper_bound
from curbside.llm.fingerprint_table import FingerprintTable
from curbside.llm.token_groups import Similarity
from curbside.llm.words import Words, fingerprint_windows
from tests.llm.support import documents, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\t\x00\x1cé\xa0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    joined = words.joined(np.arange(len(words.starts)), words.counts())
    assert [text.decode() for text in joined.to_pylist()] == [
        " ".join(split_words(text)) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("a\x00", min_size=1, max_size=20), max_size=40), st.integers(1, 7)
)
def test_fingerprints_are_equal_iff_windows_are_equal(words, width):
    fingerprints = fingerprint_windows(
        Words.of(pa.array([" ".join(words)])).fingerprints(), width
    ).tolist()
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert len(fingerprints) == len(windows)
    assert (
        len(set(fingerprints))
        == len(set(windows))
        == len(set(zip(fingerprints, windows)))
    )


def test_fingerprint_table_handles_slot_collisions():
    keys = np.arange(200, dtype=np.uint64) << np.uint64(32)
    table = FingerprintTable.build(keys[:100], np.arange(1, 101) * 1000)
    assert table.lookup(keys).tolist() == [*range(1000, 101_000, 1000), *[0] * 100]
    assert FingerprintTable.build(keys[:0], np.zeros(0, int)).lookup(keys).sum() == 0


@pytest.mark.parametrize(
    ("joined_from", "expected"), [(4, [6, 5, 0, 0, 0]), (3, [6, 5, 3, 3, 0])]
)
def test_frequent_shingles_beyond_broadcast_limit_fall_back_to_join(
    spark, monkeypatch, joined_from, expected
):
    monkeypatch.setattr(frequencies, "MAX_BROADCAST", 2)
    monkeypatch.setattr(frequencies, "MIN_JOINED_FREQUENCY", joined_from)
    extract_unigrams = Similarity(width=1).shingle_sets
    docs = documents(spark, ["a b c d"] * 3 + ["a b"] * 2 + ["a e"])
    df, lookup_frequencies = frequencies.with_frequencies(docs, extract_unigrams)
    (batch,) = df.toArrow().combine_chunks().to_batches()
    assert (
        lookup_frequencies(
            batch, np.concatenate(extract_unigrams(pa.array(list("abcde"))))
        ).tolist()
        == expected
    )


def test_groups_are_never_split_across_slices_or_batches(spark, settings, monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(300).selectExpr("bigint(sqrt(id)) AS key", "'abc' AS text")

    def count_rows_per_key(batch):
        return dict(
            zip(["key", "size"], np.unique(batch["key"].to_numpy(), return_counts=True))
        )

    actual = tasks.map_groups(
        df, "key", count_rows_per_key, "key bigint, size bigint"
    ).collect()
    assert sorted(actual) == sorted(df.groupBy("key").count().collect())


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 59), (3, 100), (40, 200), (199, 200)]
)
def test_binomial_tail_at_upper_bound_equals_alpha(events, trials):
    rate = rate_upper_bound(events, trials, 0.05)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert tail_probability == pytest.approx(0.05, abs=1e-8)


def test_upper_bound_and_beta_cdf_edge_cases():
    assert rate_upper_bound(5, 5, 0.05) == 1
    assert rate_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01 + 1.645 * math.sqrt(0.0099 / 1e9), rel=1e-5
    )
    assert (beta_cdf(0, 2, 3), beta_cdf(0.5, 8, 8), beta_cdf(1, 2, 3)) == (
        0,
        pytest.approx(0.5),
        1,
    )
