"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. A label model (see ``label_model``) weights
their votes by accuracies estimated from the whole corpus. Its posteriors serve as soft labels for training a
logistic regression over hashed word and word-shape features. That model scores all documents, including those
on which the labelling functions abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from curbside.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from curbside.llm.signals import text_signals
from curbside.llm.tasks import (
    map_slices,
    make_sliced_udf,
    cache_per_worker,
    sample_rows,
)
from curbside.llm.words import (
    Words,
    combine_fingerprints,
    lengths_to_offsets,
    run_start_mask,
)
from curbside.storage.files import delete_on_exit
from curbside.storage.scratch import new_scratch_path

# (bad condition, good condition) per labelling function; bad takes precedence. See ``signals`` for the columns.
LABELLING_FUNCTIONS = {
    "symbols": (
        "n_symbols > 0.05 * word_chars",
        "n_words > 0 AND n_symbols <= 0.002 * word_chars",
    ),
    "punctuation": (
        "n_punctuation > 0.12 * word_chars AND n_words >= 10",
        "n_punctuation < 0.08 * word_chars",
    ),
    "capitals": (
        "n_capitals > 0.3 * word_chars AND n_words >= 3",
        "n_capitals < 0.1 * word_chars",
    ),
    "stop_words": (
        "n_stop_words < 0.02 * n_words AND n_words >= 20",
        "n_stop_words > 0.1 * n_words",
    ),
    "repeats": (
        "n_repeat_words > 0.6 * n_words",
        "n_repeat_words < 0.1 * n_words AND n_words >= 50",
    ),
    "echoes": ("n_echo_words > 0.3 * n_words", "n_echo_words < 0.1 * n_words"),
    "ending": ("ends_sentence = 0", "ends_sentence = 1"),
}
WORD_BUCKETS, SHAPE_BUCKETS = 2**15, 2**12
REGULARISATION, TRAINING_STEPS = 1e-4, 30

_NUM_FEATURES = WORD_BUCKETS + SHAPE_BUCKETS
# Word-shape class of each byte: lowercase (including non-ASCII), uppercase or digit. Other bytes map to themselves.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.int64)
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[0x80:] = ord("a")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression ``weights`` and ``intercept``, and the labelling functions' estimated ``accuracies``."""

    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``kept`` (``score >= threshold``) for each input row.

        Null texts and texts with no words score 0. Null ids and duplicate rows are passed through.
        """
        get_weights = cache_per_worker(docs.sparkSession, np.asarray, self.weights)
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> np.ndarray:
            rows, buckets, values = _hashed_features(texts)
            margins = intercept + np.bincount(
                rows, get_weights()[buckets] * values, len(texts)
            )
            return np.where(
                np.bincount(rows, minlength=len(texts)) > 0,
                1 / (1 + np.exp(-margins)),
                0.0,
            )

        scored = docs.select(
            "doc_id", make_sliced_udf(score_batch, "double")("text").alias("score")
        )
        return scored.withColumn("kept", F.col("score") >= threshold)


def train_quality_classifier(
    docs: DataFrame, sample_size: int = 10_000
) -> QualityClassifier:
    """Fit the label model on all documents' votes, then the classifier on about ``sample_size`` distinct texts.

    The driver collects one count per vote pattern, at most 3 ** len(LABELLING_FUNCTIONS) rows. If the
    training sample has no words, the classifier scores every text that has words as 0.5.
    """
    pattern_counts = sorted(_with_votes(docs).groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in pattern_counts], np.int64).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = LabelModel.fit(
        votes, np.array([row["count"] for row in pattern_counts])
    )
    accuracies = dict(zip(LABELLING_FUNCTIONS, label_model.accuracies().tolist()))

    examples = _build_soft_labelled_examples(
        _with_votes(sample_rows(docs.select("text"), sample_size)), label_model
    )
    if examples.isEmpty():
        return QualityClassifier(np.zeros(_NUM_FEATURES), 0.0, accuracies)
    # Represent soft labels by emitting each example once per class, weighted by the probability of that class.
    weighted = examples.selectExpr(
        "features", "stack(2, 1D, good, 0D, 1 - good) AS (label, weight)"
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=REGULARISATION,
        maxIter=TRAINING_STEPS,
        standardization=False,
        family="binomial",
    ).fit(weighted)
    return QualityClassifier(
        lr_model.coefficients.toArray(), lr_model.intercept, accuracies
    )


def _with_votes(docs: DataFrame) -> DataFrame:
    def vote(bad_condition: str, good_condition: str) -> Column:
        return (
            F.when(F.expr(bad_condition), BAD)
            .when(F.expr(good_condition), GOOD)
            .otherwise(ABSTAIN)
        )

    signals_df = docs.select("text", text_signals("text").alias("signals")).select(
        "text", "signals.*"
    )
    votes = F.array(*[vote(*conditions) for conditions in LABELLING_FUNCTIONS.values()])
    return signals_df.filter("n_words > 0").select("text", votes.alias("votes"))


def _build_soft_labelled_examples(
    votes_df: DataFrame, label_model: LabelModel
) -> DataFrame:
    """Return each text's ``features`` vector and its posterior probability of being ``good``."""

    def featurize(batch: pa.RecordBatch) -> dict:
        rows, buckets, values = _hashed_features(batch["text"])
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        sparse_vector = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), _NUM_FEATURES),
            "indices": pa.LargeListArray.from_arrays(offsets, buckets),
            "values": pa.LargeListArray.from_arrays(offsets, values),
        }
        return {
            "features": pa.StructArray.from_arrays(
                list(sparse_vector.values()), list(sparse_vector)
            ),
            "good": label_model.posterior(
                batch["votes"].flatten().to_numpy().reshape(len(batch), -1)
            ),
        }

    # Write features in VectorUDT's storage schema so they read back as vectors without per-row Python conversion.
    path = new_scratch_path(votes_df.sparkSession, "examples")
    map_slices(
        votes_df,
        featurize,
        f"features {VectorUDT.sqlType().simpleString()}, good double",
    ).write.parquet(path)
    delete_on_exit(votes_df.sparkSession, path)
    schema = StructType().add("features", VectorUDT()).add("good", DoubleType())
    return votes_df.sparkSession.read.schema(schema).parquet(path)


def _hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (rows, buckets, values), where a value is sqrt(bucket count / text's word count).

    Each word is hashed into one word bucket and one shape bucket. The shape consists of the classes of its
    first two and last two bytes, and whether it repeats the previous word.
    """
    words = Words.of(texts)
    fingerprints = words.fingerprints()
    row_ids = words.owners()
    shapes = (~run_start_mask(fingerprints) & ~run_start_mask(row_ids)).astype(np.int64)
    last = words.ends - 1
    for position in (
        words.starts,
        np.minimum(words.starts + 1, last),
        np.maximum(last - 1, words.starts),
        last,
    ):
        shapes = shapes * 256 + _SHAPE_OF_BYTE[words.data[position]]
    word_buckets = fingerprints.view(np.int64) % WORD_BUCKETS
    shape_buckets = (
        WORD_BUCKETS
        + combine_fingerprints(shapes, shapes).view(np.int64) % SHAPE_BUCKETS
    )
    keys = np.sort(
        np.concatenate(
            [
                row_ids * _NUM_FEATURES + word_buckets,
                row_ids * _NUM_FEATURES + shape_buckets,
            ]
        )
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    rows, buckets = np.divmod(keys[run_starts], _NUM_FEATURES)
    return (
        rows,
        buckets,
        np.sqrt(np.diff(run_starts, append=len(keys)) / words.counts()[rows]),
    )
