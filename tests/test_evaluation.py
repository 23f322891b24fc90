"""Tests for classification metrics against their reference definitions."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, average_precision, create_df, roc_auc
from tillwise.operators import evaluation

SCHEMA = "id bigint, positive boolean, a double, b double"
MODELS = {"first": "a", "second": "b"}


def evaluate(spark, rows):
    return evaluation.evaluate_classifiers(
        create_df(spark, SCHEMA, rows), col("positive"), MODELS, "id"
    )


def test_tied_scores_count_half_and_tied_models_select_first(spark, many_ranges):
    cases = [(0.9, True), (0.8, False), (0.7, True), (0.7, False), (0.1, True)]
    rows = [(index, label, score, score) for index, (score, label) in enumerate(cases)]
    assert_same_rows(
        evaluate(spark, rows),
        [("first", 5 / 12, 0.7, 1.0, True), ("second", 5 / 12, 0.7, 1.0, False)],
    )


def test_selects_second_model_when_strictly_better(spark):
    rows = [(1, False, 0.5, 0.1), (2, True, 0.5, 0.9)]
    assert_same_rows(
        evaluate(spark, rows),
        [("first", 0.5, 0.5, 0.0, False), ("second", 1.0, 1.0, 1.0, True)],
    )


@pytest.mark.parametrize(
    ("positive", "expected"), [(False, (None, None, 0.0)), (True, (None, 1.0, 1.0))]
)
def test_roc_auc_is_null_for_single_class(spark, positive, expected):
    rows = [(1, positive, 0.2, 0.2), (2, positive, 0.0, 1.0)]
    assert_same_rows(
        evaluate(spark, rows),
        [("first", *expected, True), ("second", *expected, False)],
    )
    estimated_df = evaluation.estimate_auc_metrics(
        create_df(spark, SCHEMA, rows), col("positive"), MODELS
    )
    assert_same_rows(
        estimated_df.select("roc_auc", "average_precision"), [expected[:2]] * 2
    )


def test_auc_estimates_are_accurate_for_narrow_range_and_heavily_tied_scores(spark):
    rng = np.random.default_rng(4)
    labels = rng.random(30_000) < 0.3
    signal = rng.normal(size=len(labels)) + labels
    scores = {"first": 0.5 + signal * 1e-9, "second": np.floor(signal) / 10}
    df = create_df(
        spark, SCHEMA, zip(range(len(labels)), labels.tolist(), *scores.values())
    )
    for row in evaluation.estimate_auc_metrics(df, col("positive"), MODELS).collect():
        assert (row.positive_count, row.negative_count) == (
            labels.sum(),
            (~labels).sum(),
        )
        assert row.roc_auc == pytest.approx(
            roc_auc(labels, scores[row.model_name]), abs=0.002
        )
        assert row.average_precision == pytest.approx(
            average_precision(labels, scores[row.model_name]), abs=0.01
        )
