"""Forecasts, backtests and dashboard views of the series in the feature store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.models.linear import LinearForecaster
from tillwise.operators import backtests, forecast_views, forecasts, metric_views
from tillwise.operators.forecasts import HORIZON, STANDARD_VERSIONS, Forecaster
from tillwise.operators.sales import TOTAL_SERIES
from tillwise.sources import catalog
from tillwise.sources.tables import read_table

# Default model for the linear reports: manually chosen weights on recent sales, plus a weekend effect.
LINEAR_BLEND_MODEL = LinearForecaster(
    {
        "lag_1": 0.2,
        "lag_7": 0.4,
        "roll7_mean": 0.25,
        "roll28_mean": 0.15,
        "is_weekend": 35.0,
    },
    intercept=-10.0,
)


def baseline_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast the next ``horizon`` days of each series as the mean of its last seven rows."""
    forecast_df = forecasts.baseline_forecast(
        read_table(spark, data_dir, "feature_store"), horizon
    )
    return forecast_df.withColumn("model_version", lit(forecasts.BASELINE_VERSION))


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature row for the day after each series ends, ready for any model to score."""
    return forecasts.build_next_step_features(
        read_table(spark, data_dir, "feature_store")
    )


def recursive_forecast_linear(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    model: Forecaster = LINEAR_BLEND_MODEL,
) -> DataFrame:
    """Forecast each series recursively, feeding the model's predictions back in as features."""
    return forecasts.recursive_forecast(
        read_table(spark, data_dir, "feature_store"), model, horizon
    )


def recursive_backtest_linear(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    model: Forecaster = LINEAR_BLEND_MODEL,
) -> DataFrame:
    """Return the model's error per fold, forecasting recursively without using the fold's actuals."""
    actuals_df = read_table(spark, data_dir, "feature_store")
    return backtests.backtest_recursive(actuals_df, model, horizon).drop("horizon")


def backtest_horizon_sweep(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (7, 14, 28)
) -> DataFrame:
    """Return the baseline's mean backtest error per series and horizon."""
    fold_errors_df = backtests.baseline_fold_errors(
        read_table(spark, data_dir, "feature_store"), horizons
    )
    return metric_views.compute_mean_errors(fold_errors_df, ["series_id", "horizon"])


def forecast_timeline(
    spark: SparkSession,
    data_dir: str,
    history_days: int = forecast_views.HISTORY_DAYS,
    future_days: int = HORIZON,
    versions: Sequence[str] = STANDARD_VERSIONS,
) -> DataFrame:
    """Return each series' recent actuals, followed by the latest forecasts of the given model versions."""
    actuals_df = read_table(spark, data_dir, "feature_store")
    log_df = read_table(spark, data_dir, "forecast_log")
    return forecast_views.build_timeline(
        actuals_df, log_df, history_days, future_days, versions
    )


def forecast_model_comparison(
    spark: SparkSession,
    data_dir: str,
    future_days: int = 60,
    count: int = 20,
    versions: Sequence[str] = STANDARD_VERSIONS,
) -> DataFrame:
    """Compare model versions on each series' last ``count`` forecast dates within ``future_days``."""
    actuals_df = read_table(spark, data_dir, "feature_store")
    log_df = read_table(spark, data_dir, "forecast_log")
    return forecast_views.select_furthest_forecasts(
        actuals_df, log_df, future_days, count, versions
    )


def series_history_lookup(
    spark: SparkSession,
    data_dir: str,
    series_id: str = TOTAL_SERIES,
    version: str = forecasts.LEARNED_VERSION,
) -> DataFrame:
    """Look up one series' actuals and all its forecasts from one model version with a parameterized SQL query."""
    tables = {
        f"lookup_{name}": read_table(spark, data_dir, name)
        for name in ("feature_store", "forecast_log")
    }
    with catalog.named_views(spark, tables):
        return catalog.read_series_history(spark, *tables, series_id, version)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, missing days and staleness of each series in the feature store."""
    return forecast_views.compute_series_coverage(
        read_table(spark, data_dir, "feature_store")
    )
