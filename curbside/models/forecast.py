"""Daily request volume forecasts for each borough.

Spark aggregates the table to one count per borough and day; the model fits all those counts, weighted by recency.
Medians keep the forecast robust to outliers such as storm days and days lost during ingestion.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import has_valid_borough
from curbside.models.holdout import PREDICTIONS_DATASET, report_model_metrics
from curbside.schema import BOROUGHS
from curbside.storage.outputs import VersionedOutput
from curbside.storage.scratch import create_local_df

HORIZON_DAYS = 14
# Half-life of the exponentially decaying weekly weights. Growth is estimated over the same span.
HALF_LIFE_WEEKS = 6

# Prevents overflow when growth is compounded from an erroneous date centuries in the past.
_MAX_LOG_GROWTH = 50
_SCHEMA = "borough string, request_date date, actual_requests bigint, forecast_requests double, last_week bigint"


def forecast_volume(
    requests: DataFrame,
    cutoff_date: date,
    output: VersionedOutput,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily counts from ``cutoff_date`` onwards using the preceding weeks, and return them with the actuals.

    The error is reported alongside that of a seasonal naive baseline, which repeats the last week.
    """
    history, actual = _daily_counts(requests, cutoff_date, horizon)
    forecast = extrapolate_counts(history, horizon)
    last_week = history[:, -7:]
    rows = [
        (
            borough,
            cutoff_date + timedelta(day),
            actual[i, day],
            forecast[i, day],
            last_week[i, day % 7],
        )
        for i, borough in enumerate(BOROUGHS)
        for day in range(horizon)
    ]
    with output.new_edition() as version:
        predictions = version.write(
            create_local_df(requests.sparkSession, rows, _SCHEMA), PREDICTIONS_DATASET
        )
        metrics = predictions.selectExpr(
            "sum(abs(forecast_requests - actual_requests)) AS absolute_error",
            "sum(abs(last_week - actual_requests)) AS last_week_absolute_error",
        )
        report_model_metrics(version, "borough volume", metrics)
    return predictions.drop("last_week")


def extrapolate_counts(history: np.ndarray, horizon: int) -> np.ndarray:
    """Extrapolate whole weeks of daily counts (one row per borough) as citywide weekday level * growth * borough share."""
    if not history.any():
        return np.zeros((len(history), horizon))
    weeks = history.sum(axis=0).reshape(-1, 7).astype(float)
    first_week_with_requests = np.flatnonzero(weeks.any(axis=1))[0]
    weeks = weeks[first_week_with_requests:]
    ages = np.arange(len(weeks), 0, -1)
    # Treat a week with no requests as missing data rather than zero demand.
    has_data = weeks.any(axis=1)
    weights = has_data * 0.5 ** (
        np.maximum(ages - ages[has_data].min(), 0) / HALF_LIFE_WEEKS
    )

    growth = _estimate_weekly_growth(
        weeks, weights, lag=min(max(len(weeks) // 2, 1), HALF_LIFE_WEEKS)
    )
    trend_adjusted = (
        weeks
        * np.exp(np.minimum(ages * np.log(growth), _MAX_LOG_GROWTH))[:, np.newaxis]
    )
    next_week = np.array(
        [
            _weighted_median(weekday_counts, weights)
            for weekday_counts in trend_adjusted.T
        ]
    )
    days = np.arange(horizon)
    shares = history[:, -weeks.size :] @ np.repeat(weights, 7)
    return np.outer(shares / shares.sum(), next_week[days % 7] * growth ** (days // 7))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _estimate_weekly_growth(weeks: np.ndarray, weights: np.ndarray, lag: int) -> float:
    """Return the weighted median weekly growth factor between days ``lag`` weeks apart, or 1 with under 14 valid pairs."""
    earlier, later = weeks[:-lag], weeks[lag:]
    weights = np.broadcast_to(weights[lag:, np.newaxis], later.shape)
    comparable = (earlier > 0) & (later > 0) & (weights > 0)
    if comparable.sum() < 2 * 7:
        return 1.0
    return _weighted_median(
        later[comparable] / earlier[comparable], weights[comparable]
    ) ** (1 / lag)


def _daily_counts(
    requests: DataFrame, cutoff_date: date, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each borough's daily counts for all weeks before ``cutoff_date`` and for ``horizon`` days starting on it."""
    day = F.datediff(F.to_date("created_date"), F.lit(cutoff_date))
    daily_rows = (
        requests.filter(has_valid_borough() & (day < horizon))
        .groupBy("borough", day)
        .count()
        .collect()
    )
    history_days = -7 * min([-1, *(day // 7 for _, day, _ in daily_rows)])
    counts = np.zeros((len(BOROUGHS), history_days + horizon), dtype=np.int64)
    for borough, day, count in daily_rows:
        counts[BOROUGHS.index(borough), history_days + day] = count
    return counts[:, :history_days], counts[:, history_days:]
