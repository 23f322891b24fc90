"""DuckDB reference SQL for the accuracy reports."""

from tillwise.plans.shared_sql import (
    ABSOLUTE_ERROR,
    FORECASTS_BY_MODEL,
    SUMMARY_STATISTICS,
    SERIES_HISTORIES,
    MAE,
    MAPE,
    LATEST_FORECASTS,
    PERCENTAGE_ERROR,
    nan_to_null,
)

_METRIC_COLUMNS = (
    "run_id, window_start, window_end, mae, mape, model_version, created_at"
)
_FINAL_TIEBREAKERS = f"run_id, window_start, {nan_to_null('mae')} NULLS LAST, {nan_to_null('mape')} NULLS LAST"

FORECAST_ERRORS = f"""
    SELECT series_id, ds, model_version, created_at, y, yhat, {ABSOLUTE_ERROR} AS abs_error,
        {PERCENTAGE_ERROR} AS pct_error
    FROM forecast_log JOIN feature_store USING (series_id, ds)"""

FORECAST_ACCURACY_BY_LEAD = f"""
    SELECT model_version, (ds - created_at::DATE)::INT AS lead_days, count(*) AS pair_count,
        count(DISTINCT series_id) AS series_count, {MAE} AS mae, {MAPE} AS mape
    FROM forecast_log JOIN feature_store USING (series_id, ds) GROUP BY 1, 2"""

BEST_MODEL_PER_SERIES = f"""
    SELECT series_id, count(*) AS shared_days, avg(abs(y - yhat_baseline_v1)) AS baseline_mae,
        avg(abs(y - yhat_xgb_v1)) AS model_mae, if(model_mae < baseline_mae, 'xgb_v1', 'baseline_v1') AS best_model
    FROM {FORECASTS_BY_MODEL} JOIN feature_store USING (series_id, ds)
    WHERE yhat_baseline_v1 IS NOT NULL AND yhat_xgb_v1 IS NOT NULL GROUP BY series_id"""

DRIFT_MONITOR_BACKFILL = f"""
    SELECT series_id, ds, len(errors) AS pair_count,
        list_avg(if(pair_count >= 28, errors[-14:], errors)) AS recent_mae,
        list_avg(if(pair_count >= 28, errors[:-15], errors)) AS older_mae,
        recent_mae / (older_mae + 1e-9) AS mae_drift_ratio
    FROM (SELECT series_id, ds, list({ABSOLUTE_ERROR}) OVER (PARTITION BY series_id ORDER BY ds) AS errors
        FROM {LATEST_FORECASTS} JOIN feature_store USING (series_id, ds) WHERE model_version = 'xgb_v1')"""

FORECAST_BIAS = f"""
    SELECT series_id, model_version, count(*) AS pair_count, avg(yhat - y) AS mean_error,
        count(*) FILTER (yhat > y) / count(*) AS over_share, sum(yhat - y) / nullif({MAE}, 0) AS tracking_signal,
        mean_error / nullif(stddev_samp(yhat - y) / sqrt(pair_count), 0) AS bias_score
    FROM {LATEST_FORECASTS} JOIN feature_store USING (series_id, ds) GROUP BY 1, 2"""

FORECAST_INTERVALS = f"""
    WITH past AS (
        FROM forecast_log JOIN feature_store USING (series_id, ds) WHERE created_at::DATE <= ds
        QUALIFY row_number() OVER (PARTITION BY series_id, ds, model_version ORDER BY created_at DESC, yhat DESC) = 1),
    margins AS (
        SELECT series_id, model_version, quantile_cont(y - yhat, 0.1) AS low, quantile_cont(y - yhat, 0.9) AS high
        FROM past GROUP BY 1, 2 HAVING count(*) >= 14)
    SELECT series_id, model_version, ds, yhat, yhat + low AS yhat_lower, yhat + high AS yhat_upper
    FROM {LATEST_FORECASTS} JOIN {SERIES_HISTORIES} USING (series_id) LEFT JOIN margins USING (series_id, model_version)
    WHERE ds BETWEEN last_ds + 1 AND last_ds + 14"""

SALES_LEVEL_SHIFTS = f"""
    SELECT series_id, last_ds, list_avg(history[-14:]) AS recent_mean, list_avg(history[-70:-15]) AS earlier_mean,
        (recent_mean - earlier_mean)
            / nullif(sqrt(list_var_samp(history[-14:]) / 14 + list_var_samp(history[-70:-15]) / 56), 0) AS shift_score
    FROM {SERIES_HISTORIES} WHERE len(history) >= 70"""

MODEL_LEADERBOARD = f"""
    SELECT series_id, model_version, count(*) AS metric_rows, avg({nan_to_null("mae")}) AS avg_mae,
        avg({nan_to_null("mape")}) AS avg_mape
    FROM metric_log WHERE model_version IN ('baseline_v1', 'xgb_v1') GROUP BY 1, 2"""

LATEST_METRIC_ROWS = f"""
    SELECT series_id, row_number() OVER (
        PARTITION BY series_id ORDER BY created_at DESC, window_end DESC, model_version, {_FINAL_TIEBREAKERS}
    )::INT AS row_no, {_METRIC_COLUMNS}
    FROM metric_log QUALIFY row_no <= 50"""

LATEST_MONITOR_ROWS = f"""
    SELECT row_number() OVER (
        ORDER BY created_at DESC, window_end DESC, series_id, {_FINAL_TIEBREAKERS}
    )::INT AS row_no, series_id, {_METRIC_COLUMNS}
    FROM metric_log WHERE model_version = 'monitor_v1' QUALIFY row_no <= 50"""

BACKTEST_METRICS_DESCRIBE = f"""
    SELECT run_id, model_version, measure, {SUMMARY_STATISTICS}
    FROM (SELECT *, unnest(['mae', 'mape']) AS measure, unnest([{nan_to_null("mae")}, {nan_to_null("mape")}]) AS v
        FROM metric_log)
    GROUP BY 1, 2, 3"""
