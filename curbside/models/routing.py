"""Rule-based classifier that predicts a request's agency from the caller's description.

The model is a list of rules that a dispatcher can read: a feature (``cue``), its most frequent agency, and
a confidence. Features are the complaint type, the descriptor's subject, and every word of both, so a request
with a misspelt or missing type is still routed by its other words. The highest-confidence rule is applied.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import ascii_lower, subject, extract_words
from curbside.models.holdout import (
    MODEL_DIR,
    PREDICTIONS_DATASET,
    is_training,
    report_model_metrics,
)
from curbside.operators.joins import join_lookup
from curbside.schema import KEY
from curbside.storage.outputs import VersionedOutput

# Pseudocounts added to the confidence denominator, as if this many more requests had gone to other agencies.
# Single words are smoothed more heavily, because callers' notes contain many that correlate by chance.
LABEL_SMOOTHING = 1
WORD_SMOOTHING = 10

_TEXT_COLUMNS = ("complaint_type", "descriptor")


def learn_rules(requests: DataFrame) -> DataFrame:
    """Learn one rule per feature from the requests with a known agency."""
    agency_counts = (
        requests.filter("agency IS NOT NULL")
        .groupBy(*_TEXT_COLUMNS, "agency")
        .count()
        .withColumn("cue", F.explode(_extract_features()))
        .groupBy("cue", "agency")
        .agg(F.sum("count").alias("votes"))
    )
    smoothing = F.when(F.col("cue").startswith("word "), WORD_SMOOTHING).otherwise(
        LABEL_SMOOTHING
    )
    return agency_counts.groupBy("cue").agg(
        F.expr("min_by(agency, struct(-votes, agency)) AS agency"),
        (F.max("votes") / (F.sum("votes") + smoothing)).alias("confidence"),
    )


def apply_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suggested_agency`` and ``confidence``. Each distinct text is scored only once."""
    # Each text explodes to one row per word, so key those rows by a hash instead of repeating the full text.
    hashed_requests = requests.withColumn(
        "text", F.unhex(F.sha2(F.to_json(F.struct(*_TEXT_COLUMNS)), 256))
    )
    features = (
        hashed_requests.select("text", *_TEXT_COLUMNS)
        .distinct()
        .select("text", F.explode(_extract_features()).alias("cue"))
    )
    suggestions = (
        join_lookup(features, rules, ["cue"], spread_by="text")
        .groupBy("text")
        .agg(
            F.expr("min_by(agency, struct(-confidence, agency)) AS suggested_agency"),
            F.expr("max(confidence) AS confidence"),
        )
    )
    return join_lookup(
        hashed_requests, suggestions, ["text"], spread_by=KEY, how="left"
    ).drop("text")


def suggest_agencies(
    requests: DataFrame, holdout_start: date, output: VersionedOutput
) -> DataFrame:
    """Return the suggested and actual agency for each request created on or after ``holdout_start``."""
    with output.new_edition() as version:
        rules = version.write(
            learn_rules(requests.filter(is_training(holdout_start))), MODEL_DIR
        )
        routed = apply_rules(requests.filter(~is_training(holdout_start)), rules)
        predictions = version.write(
            routed.select(KEY, "agency", "suggested_agency", "confidence"),
            PREDICTIONS_DATASET,
        )
        accuracy = predictions.selectExpr(
            "count(agency) AS requests",
            "avg(double(agency = suggested_agency)) AS accuracy",
        )
        report_model_metrics(version, "agency routing", accuracy)
    return predictions


def _extract_features() -> Column:
    """Return a request's distinct features, always including ``any``, which falls back to the most frequent agency."""

    def build_feature(prefix: str, text: Column | str) -> Column:
        return F.concat(F.lit(f"{prefix} "), ascii_lower(text))

    labels = F.array(
        F.lit("any"),
        build_feature("type", "complaint_type"),
        build_feature("subject", subject()),
    )
    return F.array_union(
        F.array_compact(labels),
        F.transform(
            extract_words(*_TEXT_COLUMNS), lambda word: build_feature("word", word)
        ),
    )
