"""Reports computed directly from raw order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from tillwise.functions.dates import future_dates
from tillwise.operators import backtests, features, forecasts, sales
from tillwise.operators.reconciliation import reconcile
from tillwise.scratch import materialize
from tillwise.sources.tables import read_table


def store_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily sales and features, keeping and flagging the warm-up rows."""
    return features.build_series_features(
        sales.daily_sales(read_table(spark, data_dir, "order_lines"), total=False)
    )


def store_backtest_from_lines(
    spark: SparkSession, data_dir: str, horizon: int = forecasts.HORIZON
) -> DataFrame:
    """Backtest the trailing seven-row mean baseline and return its errors per store and fold."""
    features_df = features.drop_warmup(store_lag_features(spark, data_dir))
    return backtests.baseline_fold_errors(features_df, [horizon]).drop("horizon")


def region_category_forecast(
    spark: SparkSession, data_dir: str, horizon: int = forecasts.HORIZON
) -> DataFrame:
    """Return unreconciled baseline forecasts at the total, region, category and region-category grains."""
    daily_sales_df = sales.daily_sales_by_grain(
        read_table(spark, data_dir, "order_lines")
    )
    return forecasts.baseline_forecast(daily_sales_df, horizon, sales.GRAIN_KEYS)


def region_category_reconciled(
    spark: SparkSession, data_dir: str, horizon: int = forecasts.HORIZON
) -> DataFrame:
    """Reconcile the baseline forecasts across grains with minimal adjustment, for dates after the latest sale overall."""
    next_day_df = region_category_forecast(spark, data_dir, horizon=1)
    base_df = materialize(
        next_day_df.selectExpr(
            *sales.GRAIN_KEYS, "date_sub(ds, 1) AS last_ds", "yhat AS base_yhat"
        )
    )
    reconciled_df = reconcile(base_df).withColumn(
        "last_ds", base_df.agg(F.max("last_ds")).scalar()
    )
    forecast_date = explode(future_dates("last_ds", horizon)).alias("ds")
    return reconciled_df.select(*sales.GRAIN_KEYS, forecast_date, "base_yhat", "yhat")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of each month's order lines loaded, by arrival delay in days."""
    return sales.arrival_delays(read_table(spark, data_dir, "order_lines"))
