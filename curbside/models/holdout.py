"""Helpers for time-based train/holdout splits, model persistence and holdout metrics."""

import logging
from datetime import date, datetime, time

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.times import time_literal
from curbside.storage.outputs import OutputVersion

log = logging.getLogger(__name__)

DEFAULT_HOLDOUT_START = date(2024, 3, 25)

# Contents of a model's output version. Predictions are persisted so that computing metrics doesn't rerun scoring.
MODEL_DIR = "model"
PREDICTIONS_DATASET = "predictions"


def is_training(holdout_start: date) -> Column:
    """Return a predicate that is true for requests created before the holdout period."""
    return F.col("created_date") < time_literal(
        datetime.combine(holdout_start, time.min)
    )


def save_and_reload_model(model: Model, version: OutputVersion) -> Model:
    """Save a fitted model and reload it, so that evaluation uses the same artifact as downstream jobs."""
    model.save(f"{version.path}/{MODEL_DIR}")
    return type(model).load(f"{version.path}/{MODEL_DIR}")


def report_model_metrics(
    version: OutputVersion, model_name: str, metrics_df: DataFrame
) -> None:
    """Log a single-row metrics DataFrame and store it under ``quality`` in the output version's ``notes``."""
    version.notes["quality"] = metrics_df.first().asDict()
    log.info("%s on held-out requests: %s", model_name, version.notes["quality"])
