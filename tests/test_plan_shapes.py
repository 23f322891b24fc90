"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from tests.support import physical_plan
from tillwise.operators.monitoring import join_with_actuals
from tillwise.plans import (
    accuracy_reports,
    campaign_reports,
    classifier_reports,
    experiment_reports,
    forecast_reports,
    sales_reports,
)


@pytest.fixture(autouse=True)
def nothing_is_small(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (sales_reports.store_backtest_from_lines, 2),
        (forecast_reports.backtest_horizon_sweep, 1),
        (forecast_reports.recursive_backtest_linear, 1),
        (forecast_reports.recursive_forecast_linear, 1),
        (campaign_reports.campaign_outcome, 0),
        (experiment_reports.experiment_stratified_split, 0),
    ],
)
def test_hash_partitioning_shuffle_count(spark, data_dir, query, shuffles):
    assert (
        physical_plan(query(spark, data_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        accuracy_reports.backtest_metrics_describe,
        campaign_reports.campaign_budget_sweep,
        classifier_reports.classifier_threshold_curve,
        experiment_reports.exposures_exact_sample,
        forecast_reports.forecast_timeline,
    ],
)
def test_plan_avoids_single_partition_broadcast_cartesian_and_python_operators(
    spark, data_dir, query
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python",
        physical_plan(query(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "query", [accuracy_reports.latest_metric_rows, forecast_reports.baseline_forecast]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial",
        physical_plan(query(spark, data_dir)),
    )


def test_hot_key_in_forecast_log_triggers_skew_join(spark, setting):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", "32")
    join_key_exprs = [
        "string(if(id % 3 = 0, 0, id % 1000)) AS series_id",
        "DATE '2024-01-01' AS ds",
    ]
    log_df = spark.range(60_000, numPartitions=8).selectExpr(
        *join_key_exprs, "rand(1) AS yhat"
    )
    actuals = spark.range(1_000).selectExpr(
        "string(id) AS series_id", "DATE '2024-01-01' AS ds", "rand(2) AS y"
    )
    joined_df = join_with_actuals(actuals, log_df)
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in physical_plan(joined_df)


def test_predicate_pushdown_and_column_pruning(spark, data_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    assert "EqualTo(series_id,GLOBAL)" in physical_plan(
        forecast_reports.series_history_lookup(spark, data_dir)
    )
    read_schema = (
        "ReadSchema: struct<order_date:string,store_code:string,sales_amount:string>"
    )
    assert read_schema in physical_plan(
        sales_reports.store_lag_features(spark, data_dir)
    )
