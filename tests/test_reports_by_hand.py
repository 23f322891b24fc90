"""Test monitoring and customer reports on hand-computed cases and synthetic data with known patterns."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, day, create_df, create_series_df
from tillwise.operators import evaluation, experiment, monitoring
from tillwise.operators.reconciliation import reconcile
from tillwise.operators.stability import compute_psi
from tillwise.sources import schemas

CREATED_AT = datetime(2023, 12, 31)


def create_constant_forecasts(spark, series_ids, days):
    return create_df(
        spark,
        schemas.FORECASTS,
        [
            (series_id, day(n), 100.0, "m", CREATED_AT)
            for series_id in series_ids
            for n in range(days)
        ],
    )


@pytest.mark.parametrize("days", [30, 200])
def test_bias_score_detects_offset_with_few_false_positives(spark, days):
    rng = np.random.default_rng(days)
    actuals = {f"fair{n}": rng.normal(100, 10, days) for n in range(100)} | {
        "high": rng.normal(90, 10, days)
    }
    bias_df = monitoring.compute_bias(
        create_series_df(spark, **actuals),
        create_constant_forecasts(spark, actuals, days),
    )
    scores = dict(bias_df.select("series_id", "bias_score").collect())
    assert scores.pop("high") > 3
    assert sum(abs(score) > 3 for score in scores.values()) <= 2


def test_prediction_intervals_cover_about_80_percent_of_future_actuals(spark):
    rng = np.random.default_rng(1)
    actuals = {f"s{n}": 100 + rng.exponential(1 + n, 114) for n in range(60)}
    history_df = create_series_df(
        spark, **{series_id: values[:100] for series_id, values in actuals.items()}
    )
    rows = monitoring.with_prediction_intervals(
        history_df, create_constant_forecasts(spark, actuals, 114)
    ).collect()
    covered = [
        row.yhat_lower
        <= actuals[row.series_id][(row.ds - day(0)).days]
        <= row.yhat_upper
        for row in rows
    ]
    assert (len(covered), np.mean(covered)) == (60 * 14, pytest.approx(0.8, abs=0.05))


def test_level_shift_is_measured_in_standard_errors(spark):
    actuals_df = create_series_df(
        spark,
        rose=[999] + [9, 11] * 28 + [19, 21] * 7,
        calm=[9, 11] * 35,
        short=[1] * 69,
    )
    expected = [
        ("rose", day(70), 20.0, 10.0, 10 / math.sqrt(1 / 13 + 1 / 55)),
        ("calm", day(69), 10.0, 10.0, 0.0),
    ]
    assert_same_rows(monitoring.detect_level_shifts(actuals_df), expected)


def test_covariate_balance_reports_standardized_mean_difference(spark):
    rows = [
        (float(n + 2 * arm), float(n), arm, 0) for arm in (0, 1) for n in range(3)
    ] + [(99.0, 99.0, 2, 0)]
    balance_df = experiment.compute_covariate_balance(
        create_df(spark, "f0 double, f1 double, treatment int, conversion int", rows)
    )
    assert_same_rows(balance_df, [("f0", 3.0, 1.0, 2.0), ("f1", 1.0, 1.0, 0.0)])


def test_calibration_bins(spark):
    users_df = create_df(
        spark,
        "churned boolean, p double",
        [(False, 0.0), (True, 0.25), (False, 0.5), (True, 1.0)],
    )
    calibration_df = evaluation.compute_calibration(
        users_df, col("churned"), {"m": "p"}, bands=2
    )
    assert_same_rows(
        calibration_df,
        [("m", 1, 2, 0.125, 0.5, 0.28125), ("m", 2, 2, 0.75, 0.5, 0.125)],
    )


def test_qini_curve_from_precomputed_scores(spark, many_ranges):
    rows = [
        (9, 1, 1, 0.9),
        (1, 0, 1, 0.5),
        (2, 1, 1, 0.5),
        (3, 0, 0, -0.1),
        (0, 1, 0, None),
        (4, 2, 1, 1.0),
    ]
    scored_df = create_df(
        spark, "exposure_id long, treatment int, conversion int, mine double", rows
    )
    curve_df = experiment.compute_qini_curve(scored_df, "mine")
    expected_points = [(1, 0, 1.0), (1, 1, 0.0), (2, 1, 0.0), (2, 2, 1.0), (3, 2, 0.5)]
    assert_same_rows(
        curve_df,
        [(n + 1, *rows[n], *expected_points[n], (n + 1) / 10, 0.04) for n in range(5)],
    )


def test_population_stability_index(spark):
    rows = [(True, float(n), "a") for n in (1, 2, 3, 4)] + [
        (False, 2.0, "a"),
        (False, math.nan, ""),
    ]
    df = create_df(spark, "known boolean, x double, plan string", rows)
    empty_bin_psi = (0.5 - 1e-4) * math.log(0.5 / 1e-4)
    expected = [
        ("x", 4, 2, 1, 2 * empty_bin_psi),
        ("plan", 4, 2, 1, empty_bin_psi + 0.5 * math.log(2)),
    ]
    assert_same_rows(compute_psi(df, col("known"), ["known"], bins=2), expected)
    no_baseline_df = compute_psi(df, lit(False), ["known"])
    assert_same_rows(no_baseline_df, [(name, 0, 6, 6, None) for name in ("x", "plan")])


def test_reconciliation_matches_weighted_least_squares(spark):
    leaves = [("N", "a"), ("N", "b"), ("S", "a"), ("S", "c"), ("ALL", "c")]
    hierarchy = {
        ("total", "ALL", "ALL"): leaves,
        **{("region_category", *leaf): [leaf] for leaf in leaves},
    }
    hierarchy |= {
        ("region", name, "ALL"): [leaf for leaf in leaves if leaf[0] == name]
        for name in ("N", "S", "ALL", "bare")
    }
    hierarchy |= {
        ("category", "ALL", name): [leaf for leaf in leaves if leaf[1] == name]
        for name in "abcd"
    }
    base_forecasts = np.random.default_rng(2).normal(3, 9, len(hierarchy))
    summing_matrix = np.array(
        [[leaf in node_leaves for leaf in leaves] for node_leaves in hierarchy.values()]
    )
    sqrt_weights = np.maximum(abs(base_forecasts), 1) ** -0.5
    fitted = (
        summing_matrix
        @ np.linalg.lstsq(
            summing_matrix * sqrt_weights[:, None], base_forecasts * sqrt_weights
        )[0]
    )
    rows = [(*key, value) for key, value in zip(hierarchy, base_forecasts.tolist())]
    df = create_df(
        spark,
        "grain string, sales_region string, category string, base_yhat double",
        rows,
    )
    assert_same_rows(
        reconcile(df), [(*row, value) for row, value in zip(rows, fitted.tolist())]
    )
    assert_same_rows(reconcile(df.filter("grain = 'total'")), [(*rows[0], 0.0)])
    with pytest.raises(ValueError, match="max_regions"):
        reconcile(df, max_regions=3)
