"""Tests for named queries with no SQL equivalent, using small synthetic tables with a known signal and edge cases."""

import math
import random
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, localtimestamp

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    average_precision,
    day,
    roc_auc,
    create_series_df,
)
from tillwise.models.training import CHURN_BOOSTING, SALES_BOOSTING, ForestParams
from tillwise.operators.features import drop_warmup, build_series_features
from tillwise.plans import customer_trials, forecast_trials, sales_reports
from tillwise.sources import schemas

SINGLE_TREE_BOOSTING = replace(SALES_BOOSTING, trees=1, depth=3, feature_sampling=1)
SINGLE_STUMP_BOOSTING = replace(CHURN_BOOSTING, trees=1, depth=1, feature_sampling=1)
SMALL_FOREST = ForestParams(trees=10, depth=4, bins=32)
SERIES_SCALES = {"GLOBAL": 10_000, "kiosk": 1}
LAST_DAY = 139

_rng = random.Random(8)
HOLDOUT = [
    (n, n % 3 == 0, _rng.random() / 2 + (n % 3 == 0) / 4, _rng.choice([0.0, 0.5, 1.0]))
    for n in range(90)
]


def synthetic_sales(series_id, day_index):
    """Return a series' sales for the given day, doubled on weekends."""
    return SERIES_SCALES[series_id] * (200.0 if day_index % 7 > 4 else 100.0)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("planted")
    daily_df = create_series_df(
        spark,
        **{
            name: [synthetic_sales(name, n) for n in range(LAST_DAY + 1)]
            for name in SERIES_SCALES
        },
        closed=[0] * 29,
    )
    features = drop_warmup(build_series_features(daily_df)).where(col("ds") >= day(28))
    features.withColumn("updated_at", localtimestamp()).write.parquet(
        f"{output_dir}/feature_store.parquet"
    )

    def make_order_line(day_index):
        return {
            "order_date": f"{day(day_index):%d-%m-%Y}",
            "sales_amount": str(synthetic_sales("GLOBAL", day_index)),
        }

    def make_subscriber(customer_id):
        plan, churn = (
            ("Monthly", "Yes")
            if customer_id % 4 == 0
            else ("Yearly" if customer_id % 5 else None, "No")
        )
        return {
            "customer_id": customer_id,
            "total_charges": "10",
            "plan_type": plan,
            "churn": churn,
        }

    def make_invoice_line(
        customer_id, invoice, price, invoice_date="2024-01-01 10:00:00"
    ):
        return {
            "customer_id": customer_id,
            "invoice": invoice,
            "quantity": 1,
            "price": price,
            "invoice_date": invoice_date,
        }

    def make_exposure(exposure_id):
        """Build an exposure: users with positive features convert only in treatment, all others only in control."""
        treatment = exposure_id % 2
        is_persuadable = exposure_id // 2 % 2
        features = {
            f"f{index}": "1" if is_persuadable else "n/a" for index in range(12)
        }
        return {
            "exposure_id": exposure_id,
            "treatment": treatment,
            "conversion": int(treatment == is_persuadable),
            **features,
        }

    tables = {
        "order_lines": (
            schemas.ORDER_LINES,
            [*map(make_order_line, range(110, 160)), {"order_date": "soon"}],
        ),
        "forecast_log": (
            schemas.FORECASTS,
            [("GLOBAL", day(100), -1.0, "xgb_v1", datetime(2024, 1, 1))] * 2,
        ),
        "metric_log": (schemas.METRICS, []),
        "subscribers": (
            schemas.SUBSCRIBERS,
            [make_subscriber(n) for n in range(100)]
            + [
                {**make_subscriber(100), "plan_type": "New", "churn": "yes"},
                {"customer_id": 101},
            ],
        ),
        "invoice_lines": (
            schemas.INVOICE_LINES,
            [
                make_invoice_line(n, str(line // 2), 1.1**n)
                for n in range(60)
                for line in range(4)
            ]
            + [
                make_invoice_line(-1, "A1", -50.0),
                make_invoice_line(-2, "", math.nan, "pending"),
                {},
            ],
        ),
        "exposures": (
            schemas.EXPOSURES,
            [*map(make_exposure, range(200)), {"exposure_id": 200, "conversion": 2}],
        ),
        "churn_feed": (
            "user_id bigint, p_churn double",
            [(n, n / 20) for n in range(20)],
        ),
        "clv_feed": (
            "user_id bigint, clv double",
            [(n, n % 4 * 50.0) for n in range(100, 115)],
        ),
        "uplift_feed": (
            "user_id bigint, uplift double",
            [(-n, n % 3 * 0.1 - 0.1) for n in range(30)],
        ),
        "holdout_scores": (
            "user_id bigint, churned boolean, logit_score double, xgb_score double",
            HOLDOUT,
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "settings", "rows"),
    [
        (forecast_trials.forecaster_train, SINGLE_TREE_BOOSTING, 2 * 112),
        (forecast_trials.per_series_forecaster, SALES_BOOSTING, 2 * 112),
        (forecast_trials.walk_forward_backtest, SINGLE_TREE_BOOSTING, 2 * 42),
    ],
)
def test_forecasters_learn_weekend_seasonality_at_every_scale(
    spark, planted, query, settings, rows
):
    predictions = (
        query(spark, planted, settings=settings)
        .where("series_id != 'closed'")
        .collect()
    )
    assert len(predictions) == rows
    assert [row.yhat for row in predictions] == pytest.approx(
        [row.y for row in predictions], rel=1e-3
    )


def test_backtest_error_is_zero_for_trained_model_and_nonzero_for_baseline(
    spark, planted
):
    folds = forecast_trials.forecaster_backtest(
        spark, planted, SINGLE_TREE_BOOSTING
    ).collect()
    expected = [(name, fold, fold < 4) for name in SERIES_SCALES for fold in range(5)]
    assert_same_rows(
        [(row.series_id, row.fold, row.in_sample) for row in folds], expected
    )
    assert max(row.mape for row in folds) < 1e-6

    comparison = forecast_trials.forecaster_fair_backtest(
        spark, planted, 7, SINGLE_TREE_BOOSTING
    ).collect()
    assert_same_rows(
        [row[:3] for row in comparison],
        [(name, 2, scale * 2000 / 49) for name, scale in SERIES_SCALES.items()],
    )
    assert max(row.model_mae for row in comparison) < 1e-3


def test_batch_forecast_continues_weekly_pattern(spark, planted):
    rows = forecast_trials.batch_forecast(
        spark, planted, 7, SINGLE_TREE_BOOSTING
    ).collect()
    future_days = range(LAST_DAY + 1, LAST_DAY + 8)
    expected = [
        (name, day(n), scale * 900 / 7, synthetic_sales(name, n))
        for name, scale in SERIES_SCALES.items()
        for n in future_days
    ]
    assert_same_rows([row for row in rows if row.series_id != "closed"], expected)
    assert [
        math.isfinite(row.model_yhat) for row in rows if row.series_id == "closed"
    ] == [True] * 7


def test_scheduled_retraining_triggers_on_new_sales(spark, planted):
    runs_df = forecast_trials.scheduled_retraining(
        spark, planted, 7, SINGLE_TREE_BOOSTING
    ).where("series_id = 'GLOBAL'")
    assert_same_rows(
        runs_df.select("data_until", "trigger", "forecast_sales"),
        [(day(LAST_DAY), "first_model", 9e6), (day(159), "new_sales", 9e6)],
    )


def test_churn_model_selection_prefers_logistic_regression_on_tie(spark, planted):
    rows = customer_trials.churn_train_select(
        spark, planted, SINGLE_STUMP_BOOSTING
    ).toPandas()
    assert rows[rows.split == "test"].label.value_counts().to_dict() == {0: 15, 1: 5}
    assert (
        roc_auc(rows.label, rows.logit_score)
        == roc_auc(rows.label, rows.xgb_score)
        == 1
    )
    assert set(rows.chosen_model) == {"logit"}


def test_churn_scoring_handles_invalid_label_and_unseen_plan(spark, planted):
    *labeled_rows, unlabeled_row = (
        customer_trials.churn_score(spark, planted, SINGLE_STUMP_BOOSTING)
        .orderBy("row_index")
        .collect()
    )
    assert [row.p_churn > 0.5 for row in labeled_rows] == [
        customer_id % 4 == 0 for customer_id in range(100)
    ]
    assert unlabeled_row.customer_id == 100
    assert 0 < unlabeled_row.p_churn < 1


def test_customers_with_invalid_purchases_are_excluded_from_clv_training_but_scored(
    spark, planted
):
    predictions = customer_trials.clv_train(spark, planted, SMALL_FOREST).toPandas()
    assert sorted(predictions.customer_id) == list(range(60))
    assert (predictions.label - predictions.prediction)[
        predictions.split == "test"
    ].abs().mean() < 0.3
    clv_by_id = dict(
        customer_trials.clv_score(spark, planted, SMALL_FOREST)
        .select("customer_id", "clv")
        .collect()
    )
    assert (
        -1
        < max(clv_by_id[-1], clv_by_id[-2])
        < clv_by_id[20]
        < clv_by_id[40]
        < clv_by_id[59]
    )


def test_uplift_model_recovers_known_treatment_effect(spark, planted):
    predictions_df = customer_trials.uplift_train(spark, planted, SMALL_FOREST).select(
        "exposure_id", "p_treated", "p_control"
    )
    assert_same_rows(
        predictions_df, [(n, float(n // 2 % 2), 1.0 - n // 2 % 2) for n in range(200)]
    )
    scored_df = customer_trials.uplift_score(spark, planted, SMALL_FOREST).select(
        "exposure_id", "uplift_segment"
    )
    assert_same_rows(
        scored_df,
        [(n, "Persuadable" if n // 2 % 2 else "Do-Not-Disturb") for n in range(201)],
    )


def test_qini_curve_peaks_at_last_persuadable_user(spark, planted):
    curve = (
        customer_trials.uplift_qini_curve(spark, planted, SMALL_FOREST)
        .orderBy("uplift_rank")
        .toPandas()
    )
    persuadables = curve[curve.uplift > 0]
    assert curve.uplift_rank.tolist() == list(range(1, 41))
    assert (
        curve.qini.max() == persuadables.qini.iloc[-1] == persuadables.conversion.sum()
    )
    assert curve.qini_score.unique() == pytest.approx(
        [(curve.qini - curve.random_qini).mean() / 40]
    )


def test_reconciled_forecasts_sum_consistently_over_common_horizon(spark, tiny_dir):
    reconciled = sales_reports.region_category_reconciled(spark, tiny_dir).toPandas()
    base = sales_reports.region_category_forecast(spark, tiny_dir).toPandas()
    totals = reconciled.groupby(["ds", "grain"]).yhat.sum()
    assert totals.tolist() == pytest.approx([totals.iloc[0]] * 14 * 4)
    assert set(reconciled.ds) == set(base[base.grain == "total"].ds)
    assert sorted(reconciled.base_yhat) == pytest.approx(sorted(base.yhat))


def test_aligned_users_are_ranked_by_sampled_scores(spark, planted):
    users = customer_trials.master_users_aligned(spark, planted).collect()
    sorted_users = sorted(
        users,
        key=lambda user: (-user.p_churn * user.clv * max(user.uplift, 0), user.user_id),
    )
    assert [user.target_rank for user in sorted_users] == list(range(1, 16))
    assert {user.clv_source for user in users} == set(range(100, 115))
