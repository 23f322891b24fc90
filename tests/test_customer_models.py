"""Tests for feature encoding and the churn, lifetime value and uplift models, evaluated on holdout data."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, average_precision, create_df, roc_auc
from tillwise.jobs import customer_models
from tillwise.models.churn import churn_trainer, load_churn_model
from tillwise.models.encoding import Encoder
from tillwise.models.training import CHURN_BOOSTING, CONVERSION_FOREST, VALUE_FOREST
from tillwise.models.uplift import UpliftModel
from tillwise.operators import subscribers
from tillwise.plans import customer_trials
from tillwise.plans.inputs import read_exposures, read_subscribers, stored

SMALL_CHURN_BOOSTING = replace(CHURN_BOOSTING, trees=3, depth=3, rate=0.3)
SMALL_VALUE_FOREST = replace(VALUE_FOREST, trees=20)
SMALL_CONVERSION_FOREST = replace(CONVERSION_FOREST, trees=20)


def test_encoder_handles_missing_constant_and_unseen_values(spark, folder):
    schema = "plan string, x double, constant int, unknown double"
    encoder = Encoder.fit(
        create_df(
            spark,
            schema,
            [("b", 1.0, 5, None), ("a", 2.0, 5, None), (None, 3.0, 5, None)],
        ),
        [],
    )
    encoder.save(spark, f"{folder}/encoder.json")
    test_df = create_df(
        spark,
        schema,
        [("a", 1.0, 5, 9.0), ("z", math.nan, 7, None), (None, None, None, None)],
    )
    assert_same_rows(
        [
            row[0]
            for row in test_df.select(
                Encoder.load(spark, f"{folder}/encoder.json").encode()
            ).collect()
        ],
        [
            [-math.sqrt(1.5), 0.0, 0.0, 1.0, 0.0, 0.0],
            [0.0, 2.0, 0.0, 0.0, 0.0, 0.0],
            [0.0, 0.0, 0.0, 0.0, 0.0, 1.0],
        ],
    )


def test_encoder_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="email takes the model beyond 10 inputs"):
        Encoder.fit(
            spark.range(50).selectExpr("string(id) AS email"), [], max_inputs=10
        )


def test_logistic_regression_matches_newtons_method(spark, data_dir):
    features_df = customer_trials.churn_feature_matrix(spark, data_dir)
    pdf = (
        customer_trials.churn_logistic(spark, data_dir)
        .join(features_df.drop("label"), "customer_id")
        .toPandas()
    )
    features = np.c_[np.stack(pdf.features), np.ones(len(pdf))]
    labels = pdf.label.to_numpy()
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    l2_penalty = np.diag([1.0] * (features.shape[1] - 1) + [0.0])
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        probability = 1 / (1 + np.exp(-features @ coefficients))
        gradient = (
            features.T @ (weights * (probability - labels)) + l2_penalty @ coefficients
        )
        coefficients -= np.linalg.solve(
            features.T * (weights * probability * (1 - probability)) @ features
            + l2_penalty,
            gradient,
        )
    assert np.abs(pdf.p_churn - probability).max() < 1e-5


def test_churn_training_requires_both_classes(spark):
    single_class_df = spark.range(5).selectExpr(
        "id AS customer_id", "id AS tenure", "0 AS label"
    )
    with pytest.raises(ValueError, match="0 rows churned"), churn_trainer(
        single_class_df
    ):
        pass


def test_best_churn_model_is_saved_and_scores_all_subscribers(spark, data_dir, folder):
    subscribers_df = read_subscribers(spark, data_dir)
    result = customer_models.train_churn(
        spark, stored(subscribers_df), f"{folder}/model", SMALL_CHURN_BOOSTING
    )
    pdf = result.rows.toPandas().set_index("customer_id")
    test_pdf = pdf[pdf.split == "test"]
    assert len(test_pdf) == math.ceil(len(pdf) / 5)
    assert abs(test_pdf.label.sum() - pdf.label.mean() * len(test_pdf)) <= 1
    avg_precision = {
        name: average_precision(test_pdf.label, test_pdf[f"{name}_score"])
        for name in ("logit", "xgb")
    }
    for metrics in result.report["test"]:
        assert metrics["roc_auc"] == pytest.approx(
            roc_auc(test_pdf.label, test_pdf[f"{metrics['model_name']}_score"])
        )
        assert metrics["roc_auc"] > 0.7
    best_model = max(avg_precision, key=avg_precision.get)
    assert set(pdf.chosen_model) == {best_model}

    scores = customer_models.score_churn(
        spark,
        stored(subscribers_df.drop("churn")),
        f"{folder}/model",
        f"{folder}/scores",
    )
    scores = scores.rows.toPandas().set_index("customer_id").sort_index()
    assert scores.row_index.tolist() == list(range(subscribers_df.count()))
    assert scores.p_churn.between(0, 1).all()
    assert np.allclose(scores.p_churn[pdf.index], pdf[f"{best_model}_score"])


def test_boosted_churn_model_save_load_round_trip(spark, tiny_dir, folder):
    labelled_df = subscribers.filter_labelled(read_subscribers(spark, tiny_dir))
    with churn_trainer(labelled_df) as trainer:
        model = trainer.fit_boosted(SMALL_CHURN_BOOSTING)
    model.save(spark, folder)
    assert_same_rows(
        load_churn_model(spark, folder).score(labelled_df), model.score(labelled_df)
    )


def test_boosted_churn_fits_all_trees_and_converges_to_class_balanced_odds(spark):
    columns = (
        "id AS customer_id",
        "id % 2 AS calls",
        "int(id < 100 + id % 2 * 200) AS label",
    )
    labelled_df = spark.range(1_000).selectExpr(*columns)
    with churn_trainer(labelled_df) as trainer:
        model = trainer.fit_boosted(
            replace(CHURN_BOOSTING, trees=8, depth=1, rate=0.5, row_sampling=1)
        )
    assert len(model.trees.leaves) == 8
    scores = dict(
        model.score(labelled_df).select("calls", "p_churn").distinct().collect()
    )
    assert scores == pytest.approx(
        {0: 4 * 50 / (4 * 50 + 450), 1: 4 * 150 / (4 * 150 + 350)}, abs=1e-3
    )


def test_feature_importances_cover_source_columns_and_sum_to_one(spark, data_dir):
    pdf = customer_trials.churn_boosted(
        spark, data_dir, SMALL_CHURN_BOOSTING
    ).toPandas()
    assert sorted(pdf.column_name) == sorted(
        read_subscribers(spark, data_dir).drop("customer_id", "churn").columns
    )
    assert (pdf.importance >= 0).all()
    assert pdf.importance.sum() == pytest.approx(1)
    assert (pdf.roc_auc > 0.7).all()


def test_future_spend_model_beats_mean_baseline(spark, data_dir):
    pdf = customer_trials.clv_future_spend(
        spark, data_dir, settings=SMALL_VALUE_FOREST
    ).toPandas()
    labels = np.log1p(pdf.future_spend)
    is_test = pdf.split == "test"
    assert (labels - pdf.prediction)[is_test].abs().mean() < (
        labels[is_test] - labels[~is_test].mean()
    ).abs().mean()


def test_uplift_model_identifies_persuadable_segment(spark, data_dir, folder):
    exposures_path = stored(read_exposures(spark, data_dir))
    pdf = customer_models.train_uplift(
        spark, exposures_path, f"{folder}/model", SMALL_CONVERSION_FOREST
    ).rows.toPandas()
    for treatment, probability_col in ((1, "p_treated"), (0, "p_control")):
        arm_pdf = pdf[(pdf.split == "test") & (pdf.treatment == treatment)]
        assert roc_auc(arm_pdf.conversion, arm_pdf[probability_col]) > 0.65

    scores = customer_models.score_uplift(
        spark, exposures_path, f"{folder}/model", f"{folder}/scores"
    ).rows.toPandas()
    assert len(scores) == spark.read.parquet(exposures_path).count()
    assert np.allclose(
        scores.set_index("exposure_id").uplift[pdf.exposure_id],
        pdf.p_treated - pdf.p_control,
    )
    rates = pdf.groupby(
        [pdf.uplift_segment == "Persuadable", "treatment"]
    ).conversion.mean()
    assert (rates[True, 1] - rates[True, 0]) - (rates[False, 1] - rates[False, 0]) > 0.1


def test_observed_lift_decreases_across_holdout_deciles(spark, data_dir):
    deciles_df = customer_trials.uplift_holdout_deciles(
        spark, data_dir, SMALL_CONVERSION_FOREST
    )
    deciles = deciles_df.orderBy("decile").toPandas()
    assert deciles.decile.tolist() == list(range(1, 11))
    assert (deciles.treated_rows + deciles.control_rows == deciles.row_count).all()
    assert deciles.mean_uplift.is_monotonic_decreasing
    assert deciles.observed_lift[:3].mean() - deciles.observed_lift[7:].mean() > 0.1


@pytest.mark.parametrize("kept", ["treatment = 1", "treatment = 1 OR conversion = 0"])
def test_uplift_training_requires_both_outcomes_in_both_arms(spark, tiny_dir, kept):
    with pytest.raises(ValueError, match="control arm needs both outcomes"):
        UpliftModel.fit(read_exposures(spark, tiny_dir).where(expr(kept)))
