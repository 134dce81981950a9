"""Models that predict at intake how long a request will stay open.

Both are linear models over hashed categorical features and the hashed words of the full descriptor, so their
size is fixed and scoring needs no join. They are trained on one weighted row per distinct feature combination.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import is_open, is_resolved, subject, extract_words
from curbside.functions.times import hours_between
from curbside.models.holdout import (
    PREDICTIONS_DATASET,
    is_training,
    report_model_metrics,
    save_and_reload_model,
)
from curbside.operators.calendar import latest_created_time
from curbside.schema import KEY
from curbside.storage.outputs import VersionedOutput
from curbside.storage.scratch import materialize_with_metrics

SLOW_HOURS = 72
NUM_HASHED_FEATURES = 2**15
ITERATIONS = 20
SCORE_BINS = 10_000

# Features available at intake.
CATEGORIES = ("complaint_type", "subject", "agency", "borough")
FEATURES = (*CATEGORIES, "descriptor")

# Regularisation strength, expressed as a number of requests. Shrinks rare categories towards the mean.
_PRIOR_REQUESTS = 1.0
# Durations are binned in steps of about 5%, so each median covers at most a few hundred distinct values.
_LOG_BIN_WIDTH = 0.05
# Caps predictions to prevent overflow; longer than any real resolution time.
_MAX_LOG_HOURS = 20.0


def slow_label(requests: DataFrame) -> Column:
    """Return whether a request stayed open for over three days, or null if it is still open and too recent to label."""
    threshold = F.expr(f"INTERVAL {SLOW_HOURS} HOURS")
    is_overdue = is_open() & (
        latest_created_time(requests) - F.col("created_date") > threshold
    )
    return F.when(is_resolved(), F.expr("closed_date - created_date") > threshold).when(
        is_overdue, True
    )


def predict_slow_closure(
    requests: DataFrame, cutoff_date: date, output: VersionedOutput
) -> DataFrame:
    """Predict the probability that each request from ``cutoff_date`` onwards stays open for more than three days."""
    labelled = _with_feature_columns(requests).withColumn("slow", slow_label(requests))
    weighted_rows = (
        labelled.filter(is_training(cutoff_date) & F.col("slow").isNotNull())
        .groupBy(*FEATURES, F.col("slow").cast("double").alias("label"))
        .agg(F.expr("double(count(*)) AS weight"))
    )
    training, params = _prepare_training_data(weighted_rows)

    with output.new_edition() as version:
        model = save_and_reload_model(
            LogisticRegression(**params).fit(training), version
        )
        scored = model.transform(
            _hash_features(labelled.filter(~is_training(cutoff_date)))
        )
        probability = vector_to_array("probability")[1].alias("probability")
        predictions = version.write(
            scored.select(KEY, "slow", probability), PREDICTIONS_DATASET
        )
        report_model_metrics(version, "slow closure", _compute_auc(predictions))
    return predictions


def predict_resolution_hours(
    requests: DataFrame, cutoff_date: date, output: VersionedOutput
) -> DataFrame:
    """Predict the typical resolution time in hours for each request from ``cutoff_date`` onwards.

    Durations are long-tailed, so the model is fitted to the median log duration of each feature combination.
    """
    hours = F.when(is_resolved(), hours_between("created_date", "closed_date"))
    labelled = _with_feature_columns(requests).withColumn("actual_hours", hours)
    weighted_rows = (
        labelled.filter(is_training(cutoff_date) & is_resolved())
        .groupBy(
            *FEATURES,
            (F.rint(F.log1p("actual_hours") / _LOG_BIN_WIDTH) * _LOG_BIN_WIDTH).alias(
                "log_hours"
            ),
        )
        .count()
        .groupBy(*FEATURES)
        .agg(
            F.expr("percentile(log_hours, 0.5, count) AS label"),
            F.expr("double(sum(count)) AS weight"),
        )
    )
    training, params = _prepare_training_data(weighted_rows)

    with output.new_edition() as version:
        model = save_and_reload_model(
            LinearRegression(**params, solver="l-bfgs").fit(training), version
        )
        scored = model.transform(
            _hash_features(labelled.filter(~is_training(cutoff_date)))
        )
        prediction_expr = f"expm1(least(greatest(prediction, 0D), {_MAX_LOG_HOURS}D)) AS predicted_hours"
        predictions = version.write(
            scored.selectExpr(KEY, "actual_hours", prediction_expr), PREDICTIONS_DATASET
        )
        metrics = predictions.selectExpr(
            "count(actual_hours) AS requests",
            "avg(abs(log1p(predicted_hours) - log1p(actual_hours))) AS mean_log_error",
        )
        report_model_metrics(version, "resolution hours", metrics)
    return predictions


def _with_feature_columns(requests: DataFrame) -> DataFrame:
    return requests.withColumn("subject", subject()).withColumns(
        {name: F.lower(name) for name in FEATURES}
    )


def _hash_features(df: DataFrame) -> DataFrame:
    """Add a ``features`` vector that hashes each categorical value (including nulls) and each descriptor word."""
    category_terms = F.array(
        *[F.concat_ws("=", F.lit(f"[{name}]"), name) for name in CATEGORIES]
    )
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(
        df.withColumn("terms", F.concat(category_terms, extract_words("descriptor")))
    )


def _prepare_training_data(weighted_rows: DataFrame) -> tuple[DataFrame, dict]:
    """Return the training data and estimator params. Two dummy rows with null features allow fitting on empty input."""
    prior = weighted_rows.sparkSession.sql(
        "VALUES (0D, 0.5D), (1D, 0.5D) AS prior(label, weight)"
    )
    # Sort so the fit doesn't depend on input row order.
    df = weighted_rows.sortWithinPartitions(*FEATURES, "label").unionByName(
        prior, allowMissingColumns=True
    )
    training, metrics = materialize_with_metrics(df, F.expr("sum(weight) AS weight"))
    reg_param = _PRIOR_REQUESTS / metrics["weight"]
    params = {
        "weightCol": "weight",
        "regParam": reg_param,
        "standardization": False,
        "maxIter": ITERATIONS,
    }
    return _hash_features(training), params


def _compute_auc(predictions: DataFrame) -> DataFrame:
    """Approximate the area under the ROC curve using a fixed number of score bins."""
    bins = (
        predictions.filter("slow IS NOT NULL")
        .groupBy(F.expr(f"floor(probability * {SCORE_BINS}) AS bin"))
        .agg(
            F.expr("double(count_if(slow)) AS slow"),
            F.expr("double(count_if(NOT slow)) AS quick"),
        )
        .selectExpr("*", "sum(quick) OVER (ORDER BY bin) - quick / 2 AS outscored")
    )
    return bins.selectExpr(
        "bigint(coalesce(sum(slow + quick), 0)) AS requests",
        "try_divide(sum(slow * outscored), sum(slow) * sum(quick)) AS area_under_roc",
    )
