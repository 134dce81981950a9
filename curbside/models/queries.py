"""Entry points that train and apply each model on the requests table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbside.models import borough, closure, forecast, outliers, routing
from curbside.models.holdout import DEFAULT_HOLDOUT_START
from curbside.sources.tables import read_requests
from curbside.storage.outputs import VersionedOutput
from curbside.storage.scratch import new_scratch_path


def _create_model_output(spark: SparkSession) -> VersionedOutput:
    return VersionedOutput(spark, new_scratch_path(spark, "model"))


def predict_slow_closure(
    spark: SparkSession, data_dir: str, holdout_start: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each holdout request stays open for more than three days."""
    return closure.predict_slow_closure(
        read_requests(spark, data_dir), holdout_start, _create_model_output(spark)
    )


def predict_resolution_hours(
    spark: SparkSession, data_dir: str, holdout_start: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Predict how many hours each holdout request will take to close."""
    return closure.predict_resolution_hours(
        read_requests(spark, data_dir), holdout_start, _create_model_output(spark)
    )


def infer_borough_from_location(
    spark: SparkSession, data_dir: str, holdout_start: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Infer the borough from coordinates for holdout requests and for earlier ones without a valid borough."""
    return borough.infer_boroughs(
        read_requests(spark, data_dir), holdout_start, _create_model_output(spark)
    )


def suggest_agency(
    spark: SparkSession, data_dir: str, holdout_start: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Suggest, for each holdout request, the agency that usually handles similar requests."""
    return routing.suggest_agencies(
        read_requests(spark, data_dir), holdout_start, _create_model_output(spark)
    )


def forecast_borough_volume(
    spark: SparkSession,
    data_dir: str,
    holdout_start: date = DEFAULT_HOLDOUT_START,
    horizon: int = forecast.HORIZON_DAYS,
) -> DataFrame:
    """Forecast each borough's daily volume, two weeks ahead by default, alongside the actuals."""
    return forecast.forecast_volume(
        read_requests(spark, data_dir),
        holdout_start,
        _create_model_output(spark),
        horizon,
    )


def flag_unusual_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with unusual combinations of agency, type, location and timing, ranked by outlier score."""
    return outliers.rank_unusual_requests(read_requests(spark, data_dir))
