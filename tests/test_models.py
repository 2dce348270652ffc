"""Evaluate the models on held-out data."""

from datetime import date, datetime, timedelta
from pathlib import Path
from statistics import mean

import pytest

from claimpost.plans.models.denials import denial_request_model
from claimpost.plans.models.forecast import request_volume_forecast
from claimpost.plans.models.makes import compute_accuracy, vehicle_make_prediction
from tests.support import as_multiset, run_sql, run_statement, write_tables

MONDAY = datetime(2024, 1, 1, 9)


def request(request_id, letter_type, timestamp=MONDAY, number="C"):
    return request_id, timestamp, number, letter_type, None, None, None, timestamp


def test_denial_scores_meet_auc_and_calibration_thresholds(spark, sample_data, out_dir):
    data_dir = str(sample_data / "sf0.1")
    scores = denial_request_model(spark, data_dir, out_dir).toPandas()
    assert dict(zip(scores.claim_id, scores.denied)) == {
        claim["claim_id"]: claim["denied"]
        for claim in run_statement(data_dir, "denials_by_claim")
        if (claim["loss_date"] or date.max) >= date(2024, 7, 1)
    }
    positive_count = scores.denied.sum()
    negative_count = (~scores.denied).sum()
    area_under_roc = (
        scores.score.rank()[scores.denied].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert area_under_roc >= 0.65
    assert scores.score.between(0, 1).all()
    assert scores.score.mean() == pytest.approx(scores.denied.mean(), abs=0.05)
    assert len(list(Path(out_dir).glob("model-*/metadata"))) == 1


def test_held_out_denials_do_not_leak_into_scores(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        claims=[
            (1, "A", "P", date(2023, 1, 1)),
            (2, "B", "P", date(2025, 1, 1)),
            (3, "C"),
        ],
        vehicles=[(2, "V", -(2**31))],
        coverages=[("P", "V", "BI", -5)],
        letter_requests=[
            request(1, "denial", number="B"),
            request(2, "denial", number="C"),
        ],
    )
    assert as_multiset(denial_request_model(spark, data_dir)) == as_multiset(
        [(2, True, 0.0), (3, True, 0.0)]
    )


def test_makes_are_predicted_for_unseen_vins(spark, sample_data):
    predictions_df = vehicle_make_prediction(spark, str(sample_data / "sf0.01"))
    test_rows = predictions_df.where("role = 'test'").collect()
    accuracy = mean(row.predicted_make == row.known_make for row in test_rows)
    assert len(test_rows) >= 1_000 and accuracy >= 0.9
    assert compute_accuracy(predictions_df) == pytest.approx(accuracy)


def test_predictive_vin_substring_is_learned_from_training_rows_only(spark, tmp_path):
    def build_vin(code, suffix):
        return f"QQQQQQQQ{code}QQQQQ{suffix}"

    train_rows = [
        (1, build_vin(code, suffix), 0, code)
        for code in ("AAA", "BBB")
        for suffix in "XYZ"
    ]
    test_rows = [
        (1, build_vin("BBB", "1").lower(), 0, make)
        for make in ("z", "Y ", "", "", None, None)
    ]
    other_rows = [
        (1, build_vin("AAA", "W"), 0, " "),
        (1, "UNKNOWN", 0, "AAA"),
        (1, None, 0, "AAA"),
    ]
    data_dir = write_tables(tmp_path, vehicles=train_rows + test_rows + other_rows)
    assert as_multiset(
        vehicle_make_prediction(spark, data_dir).where("role != 'train'")
    ) == as_multiset(
        [
            (build_vin("BBB", "1"), "test", "Y", "BBB"),
            (build_vin("AAA", "W"), "unlabeled", None, "AAA"),
        ]
    )


def test_forecast_outperforms_trailing_average_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = (
        request_volume_forecast(spark, data_dir)
        .where("letter_type != 'denial'")
        .collect()
    )
    first_day = min(row.day for row in rows)
    _, [(baseline,)] = run_sql(
        data_dir,
        f"""
        SELECT count(DISTINCT request_id) / 56 FROM letter_requests
        WHERE upper(rtrim(letter_type, ' ')) = 'ACKNOWLEDGMENT'
            AND DATE '{first_day}' - requested_at::DATE BETWEEN 1 AND 56
        """,
    )
    forecast_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert forecast_error <= 0.6 * sum(abs(baseline - row.actual) for row in rows)


def test_forecast_learns_weekly_seasonality_without_leakage(spark, tmp_path):
    mondays = [
        request(week, "Denial ", MONDAY + timedelta(weeks=week)) for week in range(8)
    ]
    last_day = MONDAY + timedelta(weeks=11, days=6)
    burst = [request(100 + n, "denial", last_day - timedelta(days=1)) for n in range(9)]
    requests = [*mondays, *mondays, *burst, request(99, "other", last_day)]
    data_dir = write_tables(tmp_path, letter_requests=requests)
    rows = request_volume_forecast(spark, data_dir).collect()

    assert len(rows) == 56 and max(row.day for row in rows) == last_day.date()
    assert sum(row.actual for row in rows) == 9
    for row in rows:
        is_monday_denial = row.letter_type == "denial" and row.day.weekday() == 0
        assert row.forecast == pytest.approx(1.0 if is_monday_denial else 0.0)


def test_forecast_is_zero_without_history(spark, tmp_path):
    data_dir = write_tables(tmp_path, letter_requests=[request(1, "denial")])
    assert as_multiset(
        request_volume_forecast(spark, data_dir).select("forecast")
    ) == as_multiset([(0.0,)] * 56)
