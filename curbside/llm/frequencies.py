"""Provide tasks with corpus phrase frequencies so that frequent phrases don't become hot keys.

Frequencies are estimated from a sample. They only affect how work is partitioned, never the results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.fingerprint_table import FingerprintTable
from curbside.llm.tasks import in_hash_sample, map_slices
from curbside.storage.scratch import materialize, materialize_with_metrics

# Fraction of documents to sample, and the minimum sample size.
SAMPLE_SHARE, SAMPLE_AT_LEAST = 1 / 64, 2_000
# Maximum number of phrases to broadcast, most frequent first (a 24 MB table).
MAX_BROADCAST = 2**19
# Phrases that don't fit are joined to their documents if at least this frequent; rarer ones cause no harmful skew.
MIN_JOINED_FREQUENCY = 4096

# Minimum occurrences in the sample for a reliable frequency estimate.
_MIN_OCCURRENCES = 3

# Returns the phrase fingerprints of each text.
PhraseExtractor = Callable[[pa.Array], Sequence[np.ndarray]]
# Returns the estimated frequency of each phrase from a batch, or 0 for infrequent phrases.
FrequencyLookup = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def with_frequencies(
    docs: DataFrame, extract_phrases: PhraseExtractor
) -> tuple[DataFrame, FrequencyLookup]:
    """Return the ``doc_id`` and ``text`` rows and a per-batch frequency lookup, adding any column the lookup needs."""
    fraction = min(1.0, max(SAMPLE_SHARE, SAMPLE_AT_LEAST / max(docs.count(), 1)))
    sample = docs.filter(in_hash_sample(fraction, "doc_id")).select("text")
    occurrences = map_slices(
        sample,
        lambda batch: {"phrase": np.concatenate(extract_phrases(batch["text"]))},
        "phrase bigint",
    )
    counts = (
        occurrences.groupBy("phrase").count().filter(F.col("count") >= _MIN_OCCURRENCES)
    )
    frequency = F.least(F.col("count") / fraction, F.lit(2**31 - 1)).cast("int")
    frequent_phrases, metrics = materialize_with_metrics(
        counts.select("phrase", frequency.alias("frequency"))
    )

    cutoff = (
        _broadcast_frequency_cutoff(frequent_phrases)
        if metrics["rows"] > MAX_BROADCAST
        else 0
    )
    get_table = _build_fingerprint_table(
        frequent_phrases.filter(F.col("frequency") > cutoff).toArrow()
    ).broadcast(docs.sparkSession)
    if cutoff < MIN_JOINED_FREQUENCY:
        return docs, lambda _batch, fingerprints: get_table().lookup(fingerprints)

    def lookup_frequencies(
        batch: pa.RecordBatch, fingerprints: np.ndarray
    ) -> np.ndarray:
        batch_table = _build_fingerprint_table(
            pa.Table.from_struct_array(batch["frequent"].flatten())
        )
        return get_table().lookup(fingerprints) + batch_table.lookup(fingerprints)

    overflow_phrases = frequent_phrases.filter(
        F.col("frequency").between(MIN_JOINED_FREQUENCY, cutoff)
    )
    return _join_phrases(docs, extract_phrases, overflow_phrases), lookup_frequencies


def _broadcast_frequency_cutoff(frequent_phrases: DataFrame) -> int:
    """Return the highest frequency at which the phrases no longer fit in the broadcast table."""
    histogram = frequent_phrases.groupBy("frequency").count()
    cumulative_counts = histogram.withColumn(
        "count", F.sum("count").over(Window.orderBy(F.desc("frequency")))
    )
    return (
        cumulative_counts.filter(F.col("count") > MAX_BROADCAST)
        .agg(F.max("frequency"))
        .first()[0]
    )


def _build_fingerprint_table(frequent_phrases: pa.Table) -> FingerprintTable:
    fingerprints, first_indices = np.unique(
        frequent_phrases["phrase"].to_numpy(), return_index=True
    )
    return FingerprintTable.build(
        fingerprints.view(np.uint64),
        frequent_phrases["frequency"].to_numpy()[first_indices],
    )


def _join_phrases(
    docs: DataFrame, extract_phrases: PhraseExtractor, frequent_phrases: DataFrame
) -> DataFrame:
    """Add each row's ``frequent`` phrases. No join key is hot, since many other phrases are more frequent than these."""

    def explode_phrases(batch: pa.RecordBatch) -> dict:
        phrases = extract_phrases(batch["text"])
        return {
            "row": np.repeat(batch["row"].to_numpy(), list(map(len, phrases))),
            "phrase": np.concatenate(phrases),
        }

    keyed_docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    matches = map_slices(
        keyed_docs.select("row", "text"), explode_phrases, "row bigint, phrase bigint"
    ).join(frequent_phrases, "phrase")
    phrases_by_row = matches.groupBy("row").agg(
        F.collect_set(F.struct("phrase", "frequency")).alias("frequent")
    )
    return keyed_docs.join(materialize(phrases_by_row), "row", "left").drop("row")
