"""Reporting views of actuals and logged forecasts for charts and tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, struct, when

from tillwise.functions.values import quoted
from tillwise.operators.forecasts import HORIZON, STANDARD_VERSIONS
from tillwise.operators.ranking import top_n_per_group

HISTORY_DAYS = 180


def get_series_bounds(actuals: DataFrame) -> DataFrame:
    """Return the first date, last date and row count of each series."""
    return actuals.groupBy("series_id").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count("*").alias("observed_days"),
    )


def compute_series_coverage(actuals: DataFrame) -> DataFrame:
    """Extend ``get_series_bounds`` with the number of missing days and the lag behind the latest date overall."""
    max_date = actuals.agg(F.max("ds")).scalar()
    return get_series_bounds(actuals).withColumns(
        {
            "missing_days": expr("datediff(last_ds, first_ds) + 1 - observed_days"),
            "days_behind": datediff(max_date, "last_ds"),
        }
    )


def pivot_forecasts_by_version(
    forecast_log: DataFrame, versions: Sequence[str] = STANDARD_VERSIONS
) -> DataFrame:
    """Pivot to one row per series and forecast date, with each version's latest forecast in ``yhat_<version>``."""
    if not versions:
        raise ValueError("Choose at least one model version")
    model_version = col("model_version")

    def get_latest_yhat(version: str) -> Column:
        return F.max(when(model_version == version, struct("created_at", "yhat")))[
            "yhat"
        ].alias(f"yhat_{version}")

    return (
        forecast_log.filter(model_version.isin(*versions))
        .groupBy("series_id", "ds")
        .agg(*map(get_latest_yhat, versions))
    )


def select_recent_actuals(actuals: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Return each series' rows from ``days`` before its last date through that date, inclusive."""
    return _filter_by_day_offset(actuals, actuals, -days, 0)


def select_horizon_forecasts(
    forecasts: DataFrame, actuals: DataFrame, days: int = HORIZON
) -> DataFrame:
    """Return the forecasts for the ``days`` after each series' last actual."""
    return _filter_by_day_offset(forecasts, actuals, 1, days)


def build_timeline(
    actuals: DataFrame,
    forecast_log: DataFrame,
    history_days: int = HISTORY_DAYS,
    future_days: int = HORIZON,
    versions: Sequence[str] = STANDARD_VERSIONS,
) -> DataFrame:
    """Union recent actuals with the models' forecasts. Their dates never overlap, so no join is needed."""
    recent_actuals = select_recent_actuals(actuals, history_days).selectExpr(
        "series_id", "ds", "y AS actual"
    )
    if not versions:
        return recent_actuals
    forecasts = select_horizon_forecasts(
        pivot_forecasts_by_version(forecast_log, versions), actuals, future_days
    )
    return recent_actuals.unionByName(
        forecasts.drop("days_ahead"), allowMissingColumns=True
    )


def select_furthest_forecasts(
    actuals: DataFrame,
    forecast_log: DataFrame,
    future_days: int,
    count: int,
    versions: Sequence[str] = STANDARD_VERSIONS,
) -> DataFrame:
    """Return the last ``count`` forecast dates per series within the horizon, with one column per version."""
    forecasts = select_horizon_forecasts(
        pivot_forecasts_by_version(forecast_log, versions), actuals, future_days
    )
    return top_n_per_group(forecasts, ["series_id"], [desc("ds")], count).drop("row_no")


def _filter_by_day_offset(
    df: DataFrame, actuals: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    days_ahead = datediff("ds", "last_ds").alias("days_ahead")
    values_df = df.drop("series_id", "ds")
    return (
        df.join(get_series_bounds(actuals).select("series_id", "last_ds"), "series_id")
        .select("series_id", "ds", days_ahead, *map(quoted, values_df.columns))
        .filter(col("days_ahead").between(min_offset, max_offset))
    )
