"""Evaluate the models on held-out requests against simple baselines and check for data leakage."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbside.models import borough, closure, forecast, outliers, routing
from curbside.schema import BOROUGHS
from curbside.sources.tables import read_requests
from curbside.storage.outputs import VersionedOutput
from tests.support import assert_same_rows, make_dataframe, request, collect_rows

TEST_START_DATE = date(2024, 3, 25)
IS_TEST_PERIOD = "created_date >= TIMESTAMP_NTZ '2024-03-25 00:00:00'"


@pytest.fixture(scope="module")
def requests(spark, data_root):
    """Return the stored table plus test-period requests with missing, unseen and very long values."""
    edge_cases = [
        request(-1, "2024-04-01"),
        request(
            -2,
            "2024-04-01",
            complaint_type="Unseen",
            descriptor="zz " * 9_000,
            latitude=-90.0,
            longitude=180.0,
        ),
        request(
            -3,
            "2024-04-01",
            complaint_type="",
            descriptor="",
            borough="",
            latitude=float("nan"),
            longitude=1.0,
        ),
    ]
    return read_requests(spark, str(data_root / "sf0.01")).unionByName(
        make_dataframe(spark, "service_requests", edge_cases)
    )


@pytest.fixture(scope="module")
def table(requests):
    pdf = requests.toArrow().to_pandas().set_index("unique_key")
    resolution_hours = (pdf.closed_date - pdf.created_date).dt.total_seconds() / 3600
    age_hours = (pdf.created_date.max() - pdf.created_date).dt.total_seconds() / 3600
    pdf["hours"] = resolution_hours.where(
        (pdf.status == "Closed") & (resolution_hours >= 0)
    )
    is_overdue = pdf.status.notna() & (pdf.status != "Closed") & (age_hours > 72)
    pdf["is_slow"] = (
        (pdf.hours > 72)
        .astype(float)
        .where(pdf.hours.notna(), np.where(is_overdue, 1.0, np.nan))
    )
    pdf["is_later"] = pdf.created_date >= pd.Timestamp(TEST_START_DATE)
    return pdf


@pytest.fixture
def output(spark, tmp_path):
    return VersionedOutput(spark, str(tmp_path))


def quality(output):
    return output.current().notes["quality"]


def join_predictions(predictions_df, labels_pdf):
    return (
        predictions_df.toArrow()
        .to_pandas()
        .set_index("unique_key")
        .join(labels_pdf, rsuffix="_stored")
    )


def compute_roc_auc(scores, labels):
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    return (
        scores.rank()[labels == 1].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)


def mask_test_outcomes(requests):
    mask_exprs = {
        "status": "'Open'",
        "closed_date": "NULL",
        "loaded_at": "created_date",
    }
    return requests.withColumns(
        {
            name: F.expr(f"IF({IS_TEST_PERIOD}, {expr}, {name})")
            for name, expr in mask_exprs.items()
        }
    )


def test_slow_closure(requests, table, output):
    predictions_df = closure.predict_slow_closure(requests, TEST_START_DATE, output)
    eval_pdf = join_predictions(predictions_df, table)
    train_pdf = table[~table.is_later]
    assert (
        len(eval_pdf) == table.is_later.sum()
        and eval_pdf.probability.between(0, 1).all()
    )
    assert eval_pdf.slow.astype(float).fillna(-1).equals(eval_pdf.is_slow.fillna(-1))

    eval_pdf = eval_pdf.dropna(subset="is_slow")
    slow_rate_by_type = train_pdf.groupby("complaint_type").is_slow.mean()
    baseline = eval_pdf.complaint_type.map(slow_rate_by_type).fillna(
        train_pdf.is_slow.mean()
    )
    auc = compute_roc_auc(eval_pdf.probability, eval_pdf.is_slow)
    assert auc > compute_roc_auc(baseline, eval_pdf.is_slow) - 0.01
    assert quality(output) == {
        "requests": len(eval_pdf),
        "area_under_roc": pytest.approx(auc, abs=0.002),
    }
    assert Path(output.current().path, "model").is_dir()

    masked_pdf = join_predictions(
        closure.predict_slow_closure(
            mask_test_outcomes(requests), TEST_START_DATE, output
        ),
        table,
    )
    assert np.allclose(
        masked_pdf.probability[eval_pdf.index], eval_pdf.probability, rtol=0, atol=1e-9
    )


def test_resolution_hours(requests, table, output):
    predictions_df = closure.predict_resolution_hours(requests, TEST_START_DATE, output)
    eval_pdf = join_predictions(predictions_df, table)
    train_pdf = table[~table.is_later]
    assert len(eval_pdf) == table.is_later.sum()
    assert (
        np.isfinite(eval_pdf.predicted_hours).all()
        and (eval_pdf.predicted_hours >= 0).all()
    )
    assert np.allclose(eval_pdf.actual_hours, eval_pdf.hours, equal_nan=True)

    median_hours_by_type = train_pdf.groupby("complaint_type").hours.median()
    baseline = eval_pdf.complaint_type.map(median_hours_by_type).fillna(
        train_pdf.hours.median()
    )
    model_error = (
        (np.log1p(eval_pdf.predicted_hours) - np.log1p(eval_pdf.hours)).abs().mean()
    )
    baseline_error = (np.log1p(baseline) - np.log1p(eval_pdf.hours)).abs().mean()
    assert model_error < baseline_error
    assert quality(output)["mean_log_error"] == pytest.approx(model_error)

    masked_pdf = join_predictions(
        closure.predict_resolution_hours(
            mask_test_outcomes(requests), TEST_START_DATE, output
        ),
        table,
    )
    assert np.allclose(
        masked_pdf.predicted_hours[eval_pdf.index], eval_pdf.predicted_hours, rtol=1e-9
    )


def test_borough_from_location(requests, table, output):
    eval_pdf = join_predictions(
        borough.infer_boroughs(requests, TEST_START_DATE, output), table
    )
    geocoded_pdf = table.query(
        "abs(latitude) <= 90 and abs(longitude) <= 180 and (latitude != 0 or longitude != 0)"
    )
    train_pdf = geocoded_pdf[
        ~geocoded_pdf.is_later & geocoded_pdf.borough.isin(BOROUGHS)
    ]
    assert set(eval_pdf.index) == set(geocoded_pdf.index) - set(train_pdf.index)
    assert eval_pdf.predicted_borough.isin(BOROUGHS).all()
    assert (
        eval_pdf.groupby(["latitude", "longitude"]).predicted_borough.nunique().max()
        == 1
    )

    eval_pdf, centers = (
        eval_pdf[eval_pdf.borough.isin(BOROUGHS)],
        train_pdf.groupby("borough")[["latitude", "longitude"]].median(),
    )
    distances = pd.DataFrame(
        {
            name: np.hypot(
                eval_pdf.latitude - center.latitude,
                eval_pdf.longitude - center.longitude,
            )
            for name, center in centers.iterrows()
        }
    )
    accuracy = (eval_pdf.predicted_borough == eval_pdf.borough).mean()
    assert accuracy > (distances.idxmin(axis=1) == eval_pdf.borough).mean() - 0.01
    assert quality(output)["accuracy"] == pytest.approx(accuracy)


def test_agency_routing(requests, table, output):
    predictions_df = routing.suggest_agencies(requests, TEST_START_DATE, output)
    eval_pdf = join_predictions(predictions_df, table)
    train_pdf = table[~table.is_later].dropna(subset="agency")
    assert (
        len(eval_pdf) == table.is_later.sum()
        and eval_pdf.confidence.between(0, 1).all()
    )
    assert eval_pdf.suggested_agency.isin(train_pdf.agency).all()

    eval_pdf = eval_pdf.dropna(subset="agency")
    top_agency_by_type = train_pdf.groupby("complaint_type").agency.agg(
        lambda agencies: agencies.mode()[0]
    )
    accuracy = (eval_pdf.suggested_agency == eval_pdf.agency).mean()
    assert (
        accuracy
        > (
            eval_pdf.complaint_type.map(top_agency_by_type).fillna(
                train_pdf.agency.mode()[0]
            )
            == eval_pdf.agency
        ).mean()
    )
    assert quality(output)["accuracy"] == pytest.approx(accuracy)

    text_columns = ("complaint_type", "descriptor")
    mixed_case_df = requests.withColumns(
        {name: F.translate(name, "aeiost", "AEIOST") for name in text_columns}
    )
    assert_same_rows(
        routing.suggest_agencies(mixed_case_df, TEST_START_DATE, output), predictions_df
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(requests, output):
    forecast_df = forecast.forecast_volume(requests, TEST_START_DATE, output)
    metrics = quality(output)
    assert (
        forecast_df.count() == 70
        and metrics["absolute_error"] < metrics["last_week_absolute_error"]
    )
    train_only_forecast_df = forecast.forecast_volume(
        requests.where(f"NOT {IS_TEST_PERIOD}"), TEST_START_DATE, output, horizon=14
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_requests"),
        forecast_df.drop("actual_requests"),
    )


def test_forecast_captures_trend_and_weekly_seasonality_despite_spikes_and_gaps():
    days = np.arange(12 * 7 + 10)
    true_counts = np.outer(
        [3, 1], np.where(days % 7 < 5, 1_000, 600) * 1.02 ** (days // 7)
    )
    history = true_counts[:, :-10].copy()
    history[:, -2] *= 3
    history[:, -9] = 0
    history[:, :14] = 0
    assert np.allclose(forecast.extrapolate_counts(history, 10), true_counts[:, -10:])


def test_forecast_uses_history_regardless_of_age(spark, tmp_path):
    days = [TEST_START_DATE - timedelta(days_ago) for days_ago in range(701, 729)]
    rows = [
        request(key, str(day), borough="BRONX")
        for key, day in enumerate([*days, "0001-01-01"])
    ]
    requests_df = make_dataframe(spark, "service_requests", rows)
    forecast_df = forecast.forecast_volume(
        requests_df, TEST_START_DATE, VersionedOutput(spark, str(tmp_path))
    )
    assert collect_rows(
        forecast_df.where("forecast_requests > 0")
        .groupBy("borough", "forecast_requests")
        .count()
    ) == [("BRONX", 1.0, 14)]


def test_models_use_descriptor_text_after_first_colon(spark, tmp_path):
    def make_closed_request(key, note, resolution_hours):
        created_date = datetime(2024, 3, 1) + timedelta(key % 40)
        fields = {
            "descriptor": f"Pipe: {note}",
            "complaint_type": note,
            "status": "Closed",
        }
        return request(
            key,
            str(created_date),
            closed_date=created_date + timedelta(hours=resolution_hours),
            **fields,
        )

    rows = [
        make_closed_request(key, *[("burst", 1), ("dripping", 200)][key % 2])
        for key in range(200)
    ]
    null_type_df = make_dataframe(
        spark, "service_requests", [row | {"complaint_type": None} for row in rows]
    )
    predictions_df = closure.predict_slow_closure(
        null_type_df, TEST_START_DATE, VersionedOutput(spark, str(tmp_path))
    )
    assert predictions_df.where("slow != (probability > 0.5)").isEmpty()
    mislabeled_row = make_closed_request(0, "burst", 200) | {
        "complaint_type": "dripping"
    }
    mislabeled_df = make_dataframe(
        spark, "service_requests", [*rows[1:], mislabeled_row]
    )
    flagged_df = outliers.rank_unusual_requests(mislabeled_df).select(
        "unique_key", "reasons"
    )
    assert collect_rows(flagged_df) == [(0, ["type_for_notes"])]


def test_anomalous_value_combinations_rank_first(spark):
    def make_typical_request(key, **overrides):
        columns = (
            "complaint_type",
            "agency",
            "borough",
            "incident_zip",
            "latitude",
            "longitude",
        )
        templates = [
            ("Leak", "B", "QUEENS", "11001", 40.7, -73.8),
            ("Noise", "A", "BRONX", "10001", 40.9, -73.9),
        ]
        created_date = datetime(2024, 1, 1, 22) + timedelta(key % 50)
        return (
            request(key, str(created_date))
            | dict(zip(columns, templates[key % 2]))
            | overrides
        )

    injected_outliers = [
        make_typical_request(1_001, agency="B", borough="QUEENS"),
        make_typical_request(1_002, agency="A"),
    ]
    rare_inliers = [
        make_typical_request(1_004, complaint_type="New", agency="C"),
        request(-1),
    ]
    requests_df = make_dataframe(
        spark,
        "service_requests",
        [*map(make_typical_request, range(200)), *injected_outliers, *rare_inliers],
    )
    ranked_rows = sorted(
        collect_rows(
            outliers.rank_unusual_requests(requests_df).select(
                "rank", "unique_key", "reasons"
            )
        )
    )
    assert [(rank, key, sorted(reasons)) for rank, key, reasons in ranked_rows] == [
        (1, 1_001, ["agency_for_type", "borough_for_place", "borough_for_zip"]),
        (2, 1_002, ["agency_for_type"]),
    ]
