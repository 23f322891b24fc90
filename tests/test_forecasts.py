"""Tests for forecasts, folds and backtests on series with hand-computable results."""

import random

import pytest

from tests.support import assert_same_rows, day, create_df, create_series_df
from tillwise.models.linear import LinearForecaster
from tillwise.operators import backtests, forecast_views, forecasts
from tillwise.operators.features import drop_warmup, build_series_features
from tillwise.operators.forecasts import Forecaster
from tillwise.plans.forecast_reports import LINEAR_BLEND_MODEL


class RecursiveBlendModel(Forecaster):
    """Linear blend without the single-expression fast path, so it runs the stepwise loop used by trained models."""

    def predict(self, features):
        return LINEAR_BLEND_MODEL.predict(features)


def linear_series(length):
    return range(1, length + 1)


def test_fold_counts_at_boundary_series_lengths(spark):
    expected = {43: 0, 44: 1, 120: 6, 121: 4, 1218: 82}
    folds = backtests.baseline_fold_errors(
        create_series_df(spark, **{str(n): linear_series(n) for n in expected})
    )
    assert_same_rows(
        folds.groupBy("series_id").count(),
        [(str(n), count) for n, count in expected.items() if count],
    )


def test_baseline_is_constant_within_fold(spark):
    (fold,) = backtests.baseline_fold_errors(
        create_series_df(spark, 2, A=linear_series(44))
    ).collect()
    assert (fold.fold, fold.window_start, fold.window_end, fold.mae) == (
        0,
        day(60),
        day(86),
        10.5,
    )
    assert fold.mape == pytest.approx(27.150382)


def test_time_split_rounds_train_size_down(spark):
    df = create_series_df(spark, A=linear_series(1218), B=[5])
    assert backtests.time_split_sizes(df).collect() == [(974, 245)]
    split_counts = backtests.time_split(df).groupBy("series_id", "split").count()
    assert_same_rows(
        split_counts, [("A", "train", 974), ("A", "valid", 244), ("B", "valid", 1)]
    )


def test_only_folds_fully_within_train_split_are_in_sample(spark):
    features = drop_warmup(
        build_series_features(create_series_df(spark, A=linear_series(107)))
    )
    folds = (
        backtests.backtest_one_step(features, LinearForecaster({"lag_1": 1.0}))
        .orderBy("fold")
        .collect()
    )
    assert [(fold.in_sample, fold.mae) for fold in folds] == [(True, 1.0)] * 3 + [
        (False, 1.0)
    ] * 2


def test_baseline_forecast_starts_after_last_date_of_each_series(spark):
    expected = [("A", day(10 + n), 7.0) for n in range(14)] + [
        ("B", day(3 + n), 2.0) for n in range(14)
    ]
    assert_same_rows(
        forecasts.baseline_forecast(
            create_series_df(spark, A=linear_series(10), B=linear_series(3))
        ),
        expected,
    )


def test_features_fall_back_to_mean_for_short_history(spark):
    features = forecasts.build_next_step_features(
        create_series_df(spark, A=linear_series(3))
    )
    assert features.collect() == [("A", day(3), 3.0, 2.0, 2.0, 2.0, 5, False)]


def test_recursive_forecast_feeds_predictions_back_as_lags(spark):
    forecast = forecasts.recursive_forecast(
        create_series_df(spark, A=linear_series(10)),
        LinearForecaster({"lag_7": 1.0}),
        9,
    )
    assert [row.yhat for row in forecast.orderBy("step").collect()] == [
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        4,
        5,
    ]


def test_stepwise_loop_matches_single_expression_across_checkpoint(spark):
    rng = random.Random(5)
    actuals = create_series_df(
        spark,
        one=[-3],
        short=linear_series(5),
        long=[rng.uniform(-50, 500) for _ in range(40)],
    )
    assert_same_rows(
        *[
            forecasts.recursive_forecast(actuals, model, 16)
            for model in (RecursiveBlendModel(), LINEAR_BLEND_MODEL)
        ]
    )


@pytest.mark.parametrize("horizon", [3, 30])
def test_recursive_backtest_fold_matches_forecast_from_its_cutoff(spark, horizon):
    rng = random.Random(horizon)
    history_length = max(30, horizon + 7)
    values = [rng.uniform(1, 500) for _ in range(history_length + horizon)]
    (fold,) = backtests.backtest_recursive(
        create_series_df(spark, A=values), LINEAR_BLEND_MODEL, horizon
    ).collect()
    forecast_rows = (
        forecasts.recursive_forecast(
            create_series_df(spark, A=values[:history_length]),
            LINEAR_BLEND_MODEL,
            horizon,
        )
        .orderBy("step")
        .collect()
    )
    assert fold.mae == pytest.approx(
        sum(abs(y - row.yhat) for y, row in zip(values[history_length:], forecast_rows))
        / horizon
    )


def test_linear_forecaster_rejects_unknown_features():
    with pytest.raises(ValueError, match="lag_2"):
        LinearForecaster({"lag_2": 1.0})


def test_timeline_preserves_gaps_and_accepts_any_version_name(spark):
    schema = (
        "series_id string, ds date, yhat double, model_version string, created_at int"
    )
    log_rows = [
        ("A", day(4), 9.0, "v1.0", 1),
        ("A", day(5), 9.0, "v1.0", 1),
        ("A", day(5), 1.0, "v1.0", 2),
        ("A", day(5), 2.0, "v1.0", 2),
        ("A", day(7), 3.0, "other", 1),
        ("A", day(8), 9.0, "other", 1),
        ("no actuals", day(5), 9.0, "other", 1),
    ]
    timeline = forecast_views.build_timeline(
        create_series_df(spark, A=linear_series(5)),
        create_df(spark, schema, log_rows),
        1,
        3,
        ["v1.0", "other"],
    )
    assert timeline.columns == ["series_id", "ds", "actual", "yhat_v1.0", "yhat_other"]
    assert_same_rows(
        timeline.drop("series_id"),
        [
            (day(3), 4.0, None, None),
            (day(4), 5.0, None, None),
            (day(5), None, 2.0, None),
            (day(7), None, None, 3.0),
        ],
    )
