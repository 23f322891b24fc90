"""Tests comparing drift metrics with a reference implementation."""

import random
from statistics import mean

import pytest

from tests.support import assert_same_rows, day, create_df, create_series_df
from tillwise.operators import monitoring, running_drift
from tillwise.scratch import materialize

FORECAST_LOG_SCHEMA = "series_id string, ds date, created_at int, yhat double"
ERRORS_SCHEMA = "series_id string, model_version string, ds date, abs_error double"
ACTUAL = 10.0


def expected_drift(series_id, forecasts):
    ordered = sorted(forecasts)
    recent, reference = (
        (ordered[-14:], ordered[:-14]) if len(ordered) >= 28 else (ordered, ordered)
    )
    recent_mae, reference_mae = (
        mean(abs(ACTUAL - yhat) for *_, yhat in window)
        for window in (recent, reference)
    )
    ratios = recent_mae / (reference_mae + 1e-9), 10 * recent_mae / (
        10 * reference_mae + 1e-9
    )
    return (
        series_id,
        len(forecasts),
        recent[0][0],
        recent[-1][0],
        recent_mae,
        10 * recent_mae,
        reference_mae,
        10 * reference_mae,
        *ratios,
    )


def test_drift_handles_short_history_boundary_duplicates_and_zero_reference_error(
    spark,
):
    rng = random.Random(2)
    step_change = [(day(n), 0, 11.0 if n < 14 else 13.0) for n in range(28)]
    cases = {
        "worsened": step_change,
        "one short": step_change[:-1],
        "single": step_change[:1],
        "copies": step_change + [(day(20), 0, 17.5)] * 500,
        "all copies": [(day(3), 0, 4.0)] * 40,
        "was perfect": [
            (day(n), 0, ACTUAL if n < 20 else rng.uniform(0, 1e6)) for n in range(34)
        ],
        "reruns": [
            (day(rng.randrange(6)), rng.randrange(3), float(rng.randrange(4)))
            for _ in range(90)
        ],
    }
    actuals = create_series_df(
        spark, **dict.fromkeys([*cases, "no forecasts"], [ACTUAL] * 40)
    )
    log_rows = [
        (series_id, *forecast)
        for series_id, forecasts in cases.items()
        for forecast in forecasts
    ] + [("worsened", day(99), 0, 0.0)]
    expected = [
        expected_drift(series_id, forecasts) for series_id, forecasts in cases.items()
    ]
    assert_same_rows(
        monitoring.compute_drift(
            actuals, create_df(spark, FORECAST_LOG_SCHEMA, log_rows)
        ),
        expected,
    )


def test_drift_history_splits_into_recent_and_reference_windows_at_28_rows(spark):
    errors_df = create_series_df(spark, 2, A=[1] * 14 + [3] * 14).withColumnRenamed(
        "y", "abs_error"
    )
    *_, previous, last = (
        monitoring.compute_drift_history(errors_df).orderBy("ds").collect()
    )
    assert previous[2:] == pytest.approx((27, 53 / 27, 53 / 27, 1))
    assert last[2:] == pytest.approx((28, 3, 1, 3))


def test_incremental_state_matches_full_recompute_after_late_data_and_corrections(
    spark,
):
    rng, latest_errors, states_df = (
        random.Random(5),
        {},
        create_df(spark, running_drift.STATE_SCHEMA, []),
    )
    for batch_size in (10, 25, 3, 30):
        batch = {
            (series_id, "m", day(n)): rng.random()
            for series_id in "AB"
            for n in rng.sample(range(50), batch_size)
        }
        rows = [(*key, error, latest_errors.get(key)) for key, error in batch.items()]
        changes_df = create_df(spark, f"{ERRORS_SCHEMA}, old_error double", rows)
        states_df, latest_errors = (
            materialize(running_drift.update_states(states_df, changes_df)),
            latest_errors | batch,
        )
    errors_df = create_df(
        spark, ERRORS_SCHEMA, [(*key, error) for key, error in latest_errors.items()]
    )
    history_df = monitoring.compute_drift_history(errors_df, running_drift.KEYS)
    latest_rows = {row.series_id: row for row in history_df.orderBy("ds").collect()}
    metrics_df = running_drift.compute_drift_metrics(states_df).withColumnRenamed(
        "window_end", "ds"
    )
    assert_same_rows(metrics_df.select(history_df.columns), latest_rows.values())


def test_model_selection_uses_only_common_dates_and_prefers_baseline_on_tie(spark):
    log_rows = [
        ("A", day(0), 0, 9.0, "baseline_v1"),
        ("A", day(0), 0, 11.0, "xgb_v1"),
        ("A", day(1), 0, 10.0, "xgb_v1"),
    ]
    best_model_df = monitoring.select_best_model(
        create_series_df(spark, A=[ACTUAL] * 2),
        create_df(spark, f"{FORECAST_LOG_SCHEMA}, model_version string", log_rows),
    )
    assert best_model_df.collect() == [("A", 1, 1.0, 1.0, "baseline_v1")]
