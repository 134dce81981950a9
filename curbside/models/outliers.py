"""Outlier detection for requests whose fields are individually valid but unlikely in combination.

The model is a set of conditional frequency tables, such as agency given complaint type. A value's
score is its surprisal, in bits, relative to the most frequent value in the same context. Contexts
with a near-uniform distribution or very few observations therefore produce no outliers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import has_location, is_resolved, notes, subject
from curbside.functions.times import hours_between
from curbside.operators.joins import join_lookup
from curbside.operators.ordering import add_global_row_number
from curbside.operators.screening import bloom_filter_join
from curbside.schema import KEY
from curbside.storage.scratch import materialize, materialize_with_metrics

# A value is an outlier if the most common value in its context is at least 2^5 times as frequent.
OUTLIER_THRESHOLD_BITS = 5.0
CELLS_PER_DEGREE = 64

# Each (value, context) pair scores one feature of a request conditioned on another.
FEATURE_PAIRS = {
    "agency_for_type": ("agency", "type"),
    "type_for_subject": ("type", "subject"),
    "type_for_notes": ("type", "notes"),
    "borough_for_place": ("borough", "place"),
    "borough_for_zip": ("borough", "zip"),
    "time_of_day_for_type": ("time_of_day", "type"),
    "duration_for_type": ("duration", "type"),
}

_OUTPUT_COLUMNS = (KEY, "created_date", "agency", "complaint_type", "borough")


def rank_unusual_requests(requests: DataFrame) -> DataFrame:
    """Return each outlier request with its ``score`` in bits, its ``rank`` by score, and the ``reasons``.

    Text columns are read once and hashed to one integer per feature. The original columns are joined
    back for outliers only.
    """
    observations = _explode_feature_pairs(materialize(_hash_features(requests)))
    counts = observations.groupBy("aspect", "context", "value").count()
    mode_counts = counts.groupBy("aspect", "context").agg(F.max("count").alias("usual"))
    rare_values = (
        counts.join(mode_counts, ["aspect", "context"])
        .selectExpr("aspect", "context", "value", "log2(usual / count) AS bits")
        .filter(F.col("bits") >= OUTLIER_THRESHOLD_BITS)
    )
    scored, metrics = materialize_with_metrics(
        join_lookup(
            observations, rare_values, ["aspect", "context", "value"], spread_by=KEY
        )
        .groupBy(KEY)
        .agg(
            *[
                F.expr(f"max(IF(aspect = {index}, bits, NULL)) AS {name}")
                for index, name in enumerate(FEATURE_PAIRS)
            ]
        )
    )
    pair_scores = F.array(
        *[
            F.expr(f"IF({name} IS NULL, NULL, ({name} AS bits, '{name}' AS aspect))")
            for name in FEATURE_PAIRS
        ]
    )
    outliers = (
        bloom_filter_join(
            requests.select(*_OUTPUT_COLUMNS), scored, metrics["rows"], KEY
        )
        .select(
            *_OUTPUT_COLUMNS,
            F.sort_array(F.array_compact(pair_scores), asc=False).alias("findings"),
        )
        .withColumn(
            "score",
            F.expr("aggregate(findings.bits, 0D, (total, bits) -> total + bits)"),
        )
    )
    ranked = add_global_row_number(outliers, [F.desc("score"), F.asc(KEY)])
    return ranked.selectExpr(
        "position AS rank", *_OUTPUT_COLUMNS, "score", "findings.aspect AS reasons"
    )


def _hash_features(requests: DataFrame) -> DataFrame:
    """Return each request's key and a 64-bit hash per feature, null where the feature is missing or empty."""
    grid_cell = F.expr(
        f"concat(floor(latitude * {CELLS_PER_DEGREE}), ' ', floor(longitude * {CELLS_PER_DEGREE}))"
    )
    log2_duration_bucket = F.floor(
        F.log2(1 + hours_between("created_date", "closed_date"))
    )
    features = {
        "agency": F.lower("agency"),
        "type": F.lower("complaint_type"),
        "subject": F.lower(subject()),
        "notes": F.lower(notes()),
        "borough": F.lower("borough"),
        "zip": F.col("incident_zip"),
        "place": F.when(has_location(), grid_cell),
        "time_of_day": F.expr("hour(created_date) DIV 3"),
        "duration": F.when(is_resolved(), log2_duration_bucket),
    }
    string_features = requests.select(
        KEY, *[feature.cast("string").alias(name) for name, feature in features.items()]
    )
    return string_features.select(
        KEY,
        *[F.when(F.col(name) != "", F.xxhash64(name)).alias(name) for name in features],
    )


def _explode_feature_pairs(features_df: DataFrame) -> DataFrame:
    """Return one row per request and feature pair (indexed by ``aspect``) with non-null ``context`` and ``value``."""
    pair_structs = [
        F.struct(
            F.lit(index).alias("aspect"),
            F.col(context).alias("context"),
            F.col(value).alias("value"),
        )
        for index, (value, context) in enumerate(FEATURE_PAIRS.values())
    ]
    return features_df.select(KEY, F.inline(F.array(*pair_structs))).dropna(
        subset=["context", "value"]
    )
