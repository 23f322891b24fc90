"""Tests for cleaning the three customer sources, RFM and the master table."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, create_df
from tillwise.operators import customers, experiment, subscribers

LINES_SCHEMA = "invoice string, invoice_date string, quantity bigint, price double, customer_id bigint"


def test_drops_subscribers_with_unparseable_total_charges(spark):
    raw_df = create_df(
        spark,
        "total_charges string, fee double",
        [(" 29.85", math.nan), (" ", 1), (None, 1), ("NaN", 1)],
    )
    assert subscribers.clean_subscribers(raw_df).collect() == [(29.85, None)]
    assert subscribers.clean_subscribers(raw_df.drop("total_charges")).count() == 4


def test_keeps_only_exact_labels_and_adds_class_weights(spark):
    raw_df = create_df(
        spark,
        "churn string",
        [("Yes",), ("No",), ("No",), ("No",), ("yes",), ("No ",), (None,)],
    )
    weighted_df = subscribers.with_class_weights(subscribers.filter_labelled(raw_df))
    assert_same_rows(weighted_df, [(1, 2.0, 3.0)] + [(0, 2 / 3, 1.0)] * 3)


def test_class_weights_handle_single_class(spark):
    assert subscribers.with_class_weights(
        create_df(spark, "label int", [(0,)])
    ).collect() == [(0, 0.5, 1.0)]


def test_selects_features_by_prefix_and_fills_unparseable_values_with_zero(spark):
    schema = "exposure_id int, f0 string, f1 string, flag string, Fee string, visit int, treatment int, conversion int"
    clean_df = experiment.clean_exposures(
        create_df(spark, schema, [(1, "x", None, "2", "3", 1, -1, None)])
    )
    assert clean_df.columns == [
        "exposure_id",
        "f0",
        "f1",
        "flag",
        "treatment",
        "conversion",
    ]
    assert clean_df.collect() == [(1, 0.0, 0.0, 2.0, -1, None)]
    with pytest.raises(ValueError, match="conversion"):
        experiment.clean_exposures(clean_df.drop("conversion"))


def test_lift_is_null_when_arm_is_empty(spark):
    exposures_df = create_df(
        spark,
        "treatment int, conversion int",
        [(1, 1), (1, 0), (0, 2), (None, 1), (2, 0)],
    )
    assert experiment.compute_arm_lift(exposures_df).collect() == [
        (2, 0, 3, 0.5, None, None)
    ]


def test_uplift_quantiles_are_assigned_by_rank(spark):
    scored_df = spark.range(7).selectExpr(
        "id exposure_id", "id % 2 treatment", "id % 2 conversion", "0D uplift"
    )
    quantiles_df = experiment.lift_by_quantile(scored_df, 3).select(
        "decile", "row_count", "treated_rows", "observed_lift"
    )
    assert_same_rows(quantiles_df, [(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, 1.0)])


def test_normalize_master_adds_missing_columns_with_warnings(spark):
    master_df, warnings = customers.normalize_master(
        create_df(spark, "p_churn double, clv double", [(0.5, 100.0)])
    )
    assert master_df.collect() == [(0.5, 100.0, 1, 1.0, "Persuadable", 1.0, 50.0)]
    assert [warning.split()[0] for warning in warnings] == master_df.columns[2:]
    renormalized_df, warnings = customers.normalize_master(master_df)
    assert (renormalized_df.collect(), warnings) == (master_df.collect(), [])


def test_normalize_master_does_not_recompute_columns_or_fill_nulls(spark):
    schema = (
        "user_id bigint, p_churn double, clv double, uplift double, target_score double"
    )
    scores_df = create_df(
        spark, schema, [(1, 0.5, 2.0, math.nan, -7.0), (2, 0.5, 2.0, 1.0, None)]
    )
    master_df, _ = customers.normalize_master(scores_df)
    assert_same_rows(
        master_df.select("uplift", "uplift_positive", "target_score"),
        [(None, None, -7.0), (1.0, 1.0, None)],
    )
    with pytest.raises(ValueError, match="p_churn, clv"):
        customers.normalize_master(master_df.select("user_id"))


@pytest.fixture(scope="module")
def feeds(spark):
    row_counts = {"p_churn": 900, "clv": 600, "uplift": 1_000}
    return [
        spark.range(row_count).selectExpr("id AS user_id", f"id / 1000 AS {score_col}")
        for score_col, row_count in row_counts.items()
    ]


def test_align_scores_samples_feeds_independently_and_deterministically(feeds):
    aligned_df = customers.align_scores(*feeds)
    users = aligned_df.toPandas()
    assert sorted(users.user_id) == list(range(1, 601))
    for feed, score_col in customers.FEED_SCORE_COLUMNS.items():
        assert users[f"{feed}_source"].is_unique
        assert (users[score_col] == users[f"{feed}_source"] / 1000).all()
    correlations = users[
        ["user_id", "churn_source", "clv_source", "uplift_source"]
    ].corr() - np.eye(4)
    assert correlations.abs().max(axis=None) < 0.15
    assert_same_rows(
        customers.align_scores(*[feed.orderBy(desc("user_id")) for feed in feeds]),
        aligned_df,
    )


def test_align_scores_accepts_feeds_without_join_key(feeds):
    assert (
        customers.align_scores(*[feed.drop("user_id") for feed in feeds]).count() == 600
    )


@pytest.mark.parametrize("combine", [customers.join_scores, customers.align_scores])
def test_missing_score_column_error_names_feed(feeds, combine):
    with pytest.raises(ValueError, match="clv scores lack the column.* clv"):
        combine(feeds[0], feeds[1].drop("clv"), feeds[2])
