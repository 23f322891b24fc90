"""Accuracy reports for logged forecasts and backtests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators import metric_views, monitoring, profiling
from tillwise.operators.forecasts import (
    LEARNED_VERSION,
    STANDARD_VERSIONS,
    get_latest_forecasts,
)
from tillwise.operators.metric_views import DEFAULT_ROW_LIMIT
from tillwise.sources.tables import read_table

_METRIC_COLUMNS = (
    "run_id",
    "window_start",
    "window_end",
    "mae",
    "mape",
    "model_version",
    "created_at",
)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute and percentage error of every logged forecast that has a matching actual."""
    joined_df = monitoring.join_with_actuals(
        *_read_actuals_and_forecasts(spark, data_dir)
    )
    return joined_df.select(
        "series_id",
        "ds",
        "model_version",
        "created_at",
        "y",
        "yhat",
        "abs_error",
        "pct_error",
    )


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's forecast error by lead time in days."""
    return monitoring.compute_accuracy_by_lead(
        *_read_actuals_and_forecasts(spark, data_dir)
    )


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the better of the baseline and the learned model per series, compared on the same dates."""
    return monitoring.select_best_model(*_read_actuals_and_forecasts(spark, data_dir))


def drift_monitor_backfill(
    spark: SparkSession, data_dir: str, version: str = LEARNED_VERSION
) -> DataFrame:
    """Backfill one model's drift ratio for every historical date of every series."""
    actuals_df, forecasts_df = _read_actuals_and_forecasts(spark, data_dir)
    latest_df = get_latest_forecasts(
        forecasts_df.filter(col("model_version") == version)
    )
    return monitoring.compute_drift_history(
        monitoring.join_with_actuals(actuals_df, latest_df)
    )


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure systematic over- or under-forecasting per series and model."""
    return monitoring.compute_bias(*_read_actuals_and_forecasts(spark, data_dir))


def forecast_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.8
) -> DataFrame:
    """Return the next two weeks of forecasts with prediction intervals based on each model's historical errors."""
    return monitoring.with_prediction_intervals(
        *_read_actuals_and_forecasts(spark, data_dir), coverage
    )


def sales_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in mean between each series' last 14 rows and the preceding 56, in standard errors."""
    return monitoring.detect_level_shifts(read_table(spark, data_dir, "feature_store"))


def model_leaderboard(
    spark: SparkSession, data_dir: str, versions: Sequence[str] = STANDARD_VERSIONS
) -> DataFrame:
    """Compute mean backtest errors per series and model across all logged runs."""
    return metric_views.build_leaderboard(
        read_table(spark, data_dir, "metric_log"), versions
    )


def latest_metric_rows(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the latest ``count`` metric rows for each series."""
    latest_df = metric_views.get_latest_per_series(
        read_table(spark, data_dir, "metric_log"), count
    )
    return latest_df.select("series_id", "row_no", *_METRIC_COLUMNS)


def latest_monitor_rows(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the latest ``count`` monitoring rows across all series."""
    latest_df = metric_views.get_latest_monitor_rows(
        read_table(spark, data_dir, "metric_log"), count
    )
    return latest_df.select("row_no", "series_id", *_METRIC_COLUMNS)


def backtest_metrics_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of MAE and MAPE per logged run and model, with exact quartiles."""
    metrics_df = read_table(spark, data_dir, "metric_log")
    return profiling.describe(
        metrics_df, ["mae", "mape"], by=["run_id", "model_version"]
    )


def _read_actuals_and_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feature_store"), read_table(
        spark, data_dir, "forecast_log"
    )
