"""DuckDB SQL equivalents of the forecasting trials that do not require a trained model."""

from tillwise.plans.shared_sql import (
    ABSOLUTE_ERROR,
    FEATURE_COLUMNS,
    SERIES_HISTORIES,
    LATEST_FORECASTS,
    PERCENTAGE_ERROR,
    STORE_DAILY_SALES,
    baseline_fold_metrics,
    features,
    nan_to_null,
    trailing_mean,
)

FORECAST_TABLES_SETUP = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {column_count} AS column_count, count(*) AS row_count,
        count(DISTINCT series_id) AS series_count, count(*) AS stamped_rows FROM {source}"""
    for table, column_count, source in (
        ("features", 10, "feature_store"),
        ("forecasts", 5, "forecast_log"),
        ("metrics_monitoring", 8, "metric_log"),
    )
)

INCREMENTAL_FEATURE_REFRESH = f"""
    WITH built AS {features(STORE_DAILY_SALES)}
    SELECT {FEATURE_COLUMNS} FROM built
    WHERE n > 7 AND EXISTS (
        FROM built AS touched
        WHERE touched.series_id = built.series_id AND touched.n BETWEEN built.n - 28 AND built.n
            AND touched.last_load >= TIMESTAMP '2024-12-30')"""

BASELINE_BACKTEST_WITHOUT_RUN_ID = f"SELECT *, 'baseline_v1' AS model_version FROM {baseline_fold_metrics('feature_store')}"

DRIFT_MONITOR = f"""
    WITH pairs AS (
        SELECT series_id, ds, {ABSOLUTE_ERROR} AS error, {PERCENTAGE_ERROR} AS share,
            count(*) OVER (PARTITION BY series_id) < 28 AS few,
            row_number() OVER (PARTITION BY series_id ORDER BY ds DESC, created_at DESC, yhat DESC) <= 14 AS late
        FROM forecast_log JOIN feature_store USING (series_id, ds) WHERE model_version = 'xgb_v1')
    SELECT series_id, count(*) AS pair_count, min(ds) FILTER (few OR late) AS window_start, max(ds) AS window_end,
        avg(error) FILTER (few OR late) AS recent_mae, avg(share) FILTER (few OR late) AS recent_mape,
        avg(error) FILTER (few OR NOT late) AS older_mae, avg(share) FILTER (few OR NOT late) AS older_mape,
        recent_mae / (older_mae + 1e-9) AS mae_drift_ratio, recent_mape / (older_mape + 1e-9) AS mape_drift_ratio
    FROM pairs GROUP BY series_id"""

FORECAST_LOG_COMPACTION = f"""
    SELECT series_id, ds, model_version, yhat, created_at, logged_rows FROM {LATEST_FORECASTS}"""

BACKTEST_RUN_SUMMARY = f"""
    SELECT run_id, series_id, model_version, count(*) AS n_windows, avg({nan_to_null("mae")}) AS avg_mae,
        avg({nan_to_null("mape")}) AS avg_mape, min(window_start) AS first_day, max(window_end) AS last_day
    FROM metric_log WHERE model_version != 'monitor_v1' GROUP BY 1, 2, 3"""

FORECAST_RUN_RESTART = f"""
    SELECT series_id, greatest(0, (len(history) - if(len(history) > 120, 60, 30)) // 14) AS backtest_rows,
        14::BIGINT AS forecast_rows, {trailing_mean(7)} AS yhat, (pair_count IS NOT NULL)::BIGINT AS monitor_rows,
        forecast_rows + coalesce(old_forecasts, 0) AS forecast_total,
        backtest_rows + monitor_rows + coalesce(old_metrics, 0) AS metric_total
    FROM {SERIES_HISTORIES}
    LEFT JOIN ({DRIFT_MONITOR}) USING (series_id)
    LEFT JOIN (SELECT series_id, count(*) AS old_forecasts FROM forecast_log GROUP BY 1) USING (series_id)
    LEFT JOIN (SELECT series_id, count(*) AS old_metrics FROM metric_log GROUP BY 1) USING (series_id)"""
