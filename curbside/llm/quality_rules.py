"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule rejects a document when a ratio, such as symbols to characters, exceeds a cutoff. The labelled
documents are split into a design set and a holdout set. The design set is used to propose the cutoff that best
separates good from bad documents for each rule. Strictness levels (the ``rung`` column) interpolate from
"reject nothing" to those cutoffs. On the holdout set, each stratum gets the highest level at which the exact
binomial upper bound on its false rejection rate, across all rules, stays within the limit. Fixed-sequence testing
needs no correction for the number of levels; a Bonferroni correction makes the guarantee hold jointly for all strata.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.bounds import rate_upper_bound
from curbside.llm.signals import text_signals
from curbside.llm.tasks import in_hash_sample
from curbside.operators.joins import join_lookup, null_safe_join
from curbside.operators.screening import bloom_prefilter
from curbside.storage.scratch import materialize, materialize_with_metrics

# Documents matching this predicate are always rejected, regardless of labels.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# The (numerator, denominator) signal columns of each rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "echoes": ("n_echo_words", "n_words"),
}
STRICTNESS_LEVELS = 50
DESIGN_FRACTION = 0.25
# Cost of rejecting a good document relative to keeping a bad one, used when proposing cutoffs.
FALSE_REJECTION_COST = 20

_GRID_SIZE = 1000


@dataclass(frozen=True)
class RiskLimit:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``.

    The guarantee covers good documents that pass the base rule. ``stratum`` is the column to stratify by.
    """

    stratum: str = "lang"
    false_rejection: float = 0.05
    confidence: float = 0.95


@dataclass(frozen=True)
class Cutoffs:
    """The strictest cutoffs, and each labelled ``stratum``'s certified level (``rung``) with its test statistics."""

    strictest: dict[str, float]
    strata: DataFrame


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the signals, ``base_failed``, ``broken_rules`` and ``kept`` for each input row.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good, 0 is bad, anything else is unknown). Conflicting labels
    resolve to good. Null and empty texts fail the base rule. A ratio equal to its cutoff passes. Null is a valid
    stratum. Strata with too few labels for their own bound are pooled; strata with no labels are checked against
    the base rule only. Duplicate rows get the same result and count once in calibration.
    """
    signals_df = materialize(_with_signals(docs, limit))
    return _apply_cutoffs(signals_df, calibrate_cutoffs(signals_df, labels, limit))


def drop_rejected(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, with all their original columns.

    Texts are never shuffled. Signals are computed for labelled rows to calibrate cutoffs, then for all rows to filter.
    """
    labelled = bloom_prefilter(docs, labels, labels.count(), "doc_id")
    cutoffs = calibrate_cutoffs(_with_signals(labelled, limit), labels, limit)
    return (
        _apply_cutoffs(_with_signals(docs, limit, F.struct("*").alias("row")), cutoffs)
        .filter("kept")
        .select("row.*")
    )


def calibrate_cutoffs(
    signals_df: DataFrame, labels: DataFrame, limit: RiskLimit
) -> Cutoffs:
    """Calibrate cutoffs on all labelled documents. ``signals_df`` has ``doc_id``, ``stratum`` and the text signals."""
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(quality) = 1 AS good"))
    )
    labelled = materialize(
        signals_df.filter(f"NOT ({BASE_FAILED})")
        .join(valid_labels, "doc_id")
        .distinct()
    )
    is_design = in_hash_sample(DESIGN_FRACTION, "doc_id")
    strictest = _propose_cutoffs(labelled.filter(is_design))
    return Cutoffs(
        strictest,
        _certify_strictness_levels(
            labelled.filter(~is_design & F.col("good")), strictest, limit
        ),
    )


def _with_signals(docs: DataFrame, limit: RiskLimit, *extra_cols: Column) -> DataFrame:
    df = docs.select(
        "doc_id",
        F.col(limit.stratum).alias("stratum"),
        *extra_cols,
        text_signals("text").alias("signals"),
    )
    return df.select("*", "signals.*").drop("signals")


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _violates_rule(rule: str, strictest: float, level: Column) -> Column:
    return (
        _rule_ratio(rule)
        > strictest + (1 - strictest) * (STRICTNESS_LEVELS - level) / STRICTNESS_LEVELS
    )


def _propose_cutoffs(design_df: DataFrame) -> dict[str, float]:
    """Return each rule's maximum-gain cutoff (the median on ties), or 1 (reject nothing) if no gain is positive."""
    steps = F.posexplode(
        F.array(*[F.ceil(_rule_ratio(rule) * _GRID_SIZE) for rule in RULES])
    ).alias("rule", "step")
    gain = F.sum(F.when(F.col("good"), -FALSE_REJECTION_COST).otherwise(1))
    gains = np.zeros((len(RULES), _GRID_SIZE + 1))
    for rule, step, value in (
        design_df.select("good", steps).groupBy("rule", "step").agg(gain).collect()
    ):
        gains[rule, step] = value
    gain_by_cutoff = gains.sum(axis=1, keepdims=True) - gains.cumsum(axis=1)
    best_steps = [
        np.flatnonzero(row == row.max()) if row.max() > 0 else [_GRID_SIZE]
        for row in gain_by_cutoff
    ]
    return {
        rule: float(cutoffs[len(cutoffs) // 2]) / _GRID_SIZE
        for rule, cutoffs in zip(RULES, best_steps)
    }


def _certify_strictness_levels(
    good_df: DataFrame, strictest: dict[str, float], limit: RiskLimit
) -> DataFrame:
    """Return each stratum's highest level (``rung``) within the limit, with ``trials``, ``rejected`` and ``bound``."""

    def passes_rules(level: Column) -> Column:
        return ~F.greatest(
            *[_violates_rule(rule, cutoff, level) for rule, cutoff in strictest.items()]
        )

    levels = F.sequence(F.lit(1), F.lit(STRICTNESS_LEVELS))
    histogram = materialize(
        good_df.groupBy(
            "stratum", F.size(F.filter(levels, passes_rules)).alias("survives")
        ).count()
    )
    sizes, metrics = materialize_with_metrics(
        histogram.groupBy("stratum").agg(F.sum("count").alias("size"))
    )
    alpha = (1 - limit.confidence) / max(metrics["rows"], 1)
    # With fewer trials than this, the bound exceeds the limit even with zero rejections.
    min_trials = math.log(alpha) / math.log1p(-limit.false_rejection)
    test_groups = sizes.select(
        "stratum",
        F.when(F.col("size") >= min_trials, F.struct("stratum")).alias("test"),
    )

    @F.arrow_udf("double")
    def upper_bound(rejected: pa.Array, trials: pa.Array) -> pa.Array:
        counts = zip(rejected.to_pylist(), trials.to_pylist())
        return pa.array(
            [rate_upper_bound(events, size, alpha) for events, size in counts],
            pa.float64(),
        )

    # Rejections never decrease with strictness, so the levels within the limit form a prefix of the sequence.
    certified = (
        null_safe_join(histogram, test_groups, ["stratum"])
        .withColumn("rung", F.explode(levels))
        .groupBy("test", "rung")
        .agg(
            F.expr("sum(count) AS trials"),
            F.expr("sum(IF(survives < rung, count, 0)) AS rejected"),
        )
        .withColumn("bound", upper_bound.asNondeterministic()("rejected", "trials"))
        .filter(F.col("bound") <= limit.false_rejection)
        .groupBy("test")
        .agg(F.max(F.struct("rung", "trials", "rejected", "bound")).alias("top"))
    )
    return null_safe_join(test_groups, certified, ["test"]).select(
        "stratum", F.isnull("test").alias("pooled"), "top.*"
    )


def _apply_cutoffs(signals_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    df = join_lookup(
        signals_df,
        cutoffs.strata.select("stratum", "rung"),
        ["stratum"],
        "doc_id",
        "left",
    )
    violated = [
        F.when(_violates_rule(rule, cutoff, F.col("rung")), rule)
        for rule, cutoff in cutoffs.strictest.items()
    ]
    return (
        df.withColumns(
            {
                "base_failed": F.expr(BASE_FAILED),
                "broken_rules": F.array_compact(F.array(*violated)),
            }
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop("rung")
    )
