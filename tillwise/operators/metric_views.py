"""Summary and detail views of logged backtest and monitoring metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, when

from tillwise.functions.values import nan_to_null
from tillwise.operators.columns import build_multiselect_filter
from tillwise.operators.forecast_views import get_series_bounds
from tillwise.operators.forecasts import (
    BASELINE_VERSION,
    LEARNED_VERSION,
    STANDARD_VERSIONS,
)
from tillwise.operators.monitoring import MONITOR_VERSION
from tillwise.operators.ranking import top_n_per_group

DEFAULT_ROW_LIMIT = 50


def compute_mean_errors(
    metrics: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the evaluation window count and unweighted mean MAE and MAPE per key; the means skip null and NaN."""
    return metrics.groupBy(*keys).agg(
        count("*").alias("n_windows"),
        avg(nan_to_null("mae")).alias("avg_mae"),
        avg(nan_to_null("mape")).alias("avg_mape"),
        *extra_aggs,
    )


def build_leaderboard(
    metrics: DataFrame, versions: Sequence[str] = STANDARD_VERSIONS
) -> DataFrame:
    """Compute mean errors per series and model across all logged runs."""
    filtered = metrics.filter(build_multiselect_filter("model_version", versions))
    return compute_mean_errors(
        filtered, ["series_id", "model_version"]
    ).withColumnRenamed("n_windows", "metric_rows")


def summarize_runs(metrics: DataFrame) -> DataFrame:
    """Compute mean errors and the date range per backtest run, series and model."""
    return compute_mean_errors(
        metrics.filter(col("model_version") != MONITOR_VERSION),
        ["run_id", "series_id", "model_version"],
        F.min("window_start").alias("first_day"),
        F.max("window_end").alias("last_day"),
    )


def get_latest_per_series(
    metrics: DataFrame, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` rows per series, numbered by ``row_no``."""
    return top_n_per_group(
        metrics, ["series_id"], _latest_first_order("model_version"), limit
    )


def get_latest_monitor_rows(
    metrics: DataFrame, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` monitoring rows across all series, numbered by ``row_no``."""
    order = _latest_first_order("series_id")
    latest = (
        metrics.filter(col("model_version") == MONITOR_VERSION)
        .orderBy(*order)
        .limit(limit)
    )
    return top_n_per_group(latest, ["model_version"], order, limit)


def audit_run(
    actuals: DataFrame,
    metrics: DataFrame,
    forecasts: DataFrame,
    run_forecasts: DataFrame,
    run_id: str,
) -> DataFrame:
    """Count the metric and forecast rows that a run wrote for each series in ``actuals``, alongside the log totals."""
    run_model_version = when(col("run_id") == run_id, col("model_version"))
    metric_counts = metrics.groupBy("series_id").agg(
        count_if(run_model_version == BASELINE_VERSION).alias("baseline_folds"),
        count_if(run_model_version == LEARNED_VERSION).alias("model_folds"),
        count_if(run_model_version == MONITOR_VERSION).alias("monitor_rows"),
        count("*").alias("metric_total"),
        avg(when(run_model_version == LEARNED_VERSION, col("mae"))).alias("model_mae"),
    )
    run_forecast_stats = run_forecasts.groupBy("series_id").agg(
        count("*").alias("forecast_rows"),
        F.max(when(col("model_version") == BASELINE_VERSION, col("yhat"))).alias(
            "baseline_yhat"
        ),
    )
    count_cols = [
        "baseline_folds",
        "model_folds",
        "monitor_rows",
        "metric_total",
        "forecast_rows",
        "forecast_total",
    ]
    return (
        get_series_bounds(actuals)
        .selectExpr("series_id", "observed_days AS feature_rows", "last_ds")
        .join(metric_counts, "series_id", "left")
        .join(run_forecast_stats, "series_id", "left")
        .join(
            forecasts.groupBy("series_id").agg(count("*").alias("forecast_total")),
            "series_id",
            "left",
        )
        .fillna(0, count_cols)
    )


def _latest_first_order(tiebreaker: str) -> list[Column | str]:
    """Build a latest-first sort order. All rows of a run share ``created_at``, so the other columns break ties."""
    error_order = [nan_to_null(name).asc_nulls_last() for name in ("mae", "mape")]
    return [
        desc("created_at"),
        desc("window_end"),
        tiebreaker,
        "run_id",
        "window_start",
        *error_order,
    ]
