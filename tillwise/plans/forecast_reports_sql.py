"""DuckDB SQL equivalents of the forecast reports."""

from tillwise.plans.shared_sql import (
    FORECASTS_BY_MODEL,
    SERIES_HISTORIES,
    MAE,
    MAPE,
    baseline_fold_metrics,
    backtest_folds,
    trailing_mean,
)

_LAG_7 = "if(len(history) >= 7, history[-7], list_avg(history))"


def _linear_blend_sql(date_expr: str) -> str:
    return f"""0.2::DOUBLE * history[-1] + 0.4::DOUBLE * {_LAG_7} + 0.25::DOUBLE * {trailing_mean(7)}
        + 0.15::DOUBLE * {trailing_mean(28)} + if(dayofweek({date_expr}) IN (0, 6), 35, 0) - 10"""


BASELINE_FORECAST = f"""
    SELECT series_id, last_ds + unnest(range(1, 15))::INT AS ds, {trailing_mean(7)} AS yhat,
        'baseline_v1' AS model_version
    FROM {SERIES_HISTORIES}"""

NEXT_STEP_FEATURES = f"""
    SELECT series_id, last_ds + 1 AS ds, history[-1] AS lag_1, {_LAG_7} AS lag_7,
        {trailing_mean(7)} AS roll7_mean, {trailing_mean(28)} AS roll28_mean,
        (dayofweek(last_ds + 1) + 1)::INT AS dow, dayofweek(last_ds + 1) IN (0, 6) AS is_weekend
    FROM {SERIES_HISTORIES}"""

RECURSIVE_FORECAST_LINEAR = f"""
    WITH RECURSIVE walk AS (
        SELECT series_id, 0 AS step, last_ds AS ds, history FROM {SERIES_HISTORIES}
        UNION ALL
        SELECT series_id, step + 1, ds + 1, list_append(history, {_linear_blend_sql("ds + 1")}) FROM walk WHERE step < 14)
    SELECT series_id, step, ds, history[-1] AS yhat FROM walk WHERE step > 0"""

RECURSIVE_BACKTEST_LINEAR = f"""
    WITH RECURSIVE walk AS (
        SELECT series_id, fold, days, actuals, 0 AS step, history FROM {backtest_folds("feature_store")}
        UNION ALL
        SELECT series_id, fold, days, actuals, step + 1, list_append(history, {_linear_blend_sql("days[step + 1]")})
        FROM walk WHERE step < 14)
    SELECT series_id, fold, min(ds) AS window_start, max(ds) AS window_end, {MAE} AS mae, {MAPE} AS mape
    FROM (SELECT *, days[step] AS ds, actuals[step] AS y, history[-1] AS yhat FROM walk WHERE step > 0)
    GROUP BY series_id, fold"""

BACKTEST_HORIZON_SWEEP = " UNION ALL ".join(
    f"""SELECT series_id, {horizon} AS horizon, count(*) AS n_windows, avg(mae) AS avg_mae, avg(mape) AS avg_mape
    FROM {baseline_fold_metrics("feature_store", horizon)} GROUP BY series_id"""
    for horizon in (7, 14, 28)
)

FORECAST_TIMELINE = f"""
    SELECT series_id, ds, y AS actual, NULL::DOUBLE AS yhat_baseline_v1, NULL::DOUBLE AS yhat_xgb_v1
    FROM feature_store JOIN {SERIES_HISTORIES} USING (series_id) WHERE ds >= last_ds - 180
    UNION ALL
    SELECT series_id, ds, NULL, yhat_baseline_v1, yhat_xgb_v1
    FROM {FORECASTS_BY_MODEL} JOIN {SERIES_HISTORIES} USING (series_id) WHERE ds BETWEEN last_ds + 1 AND last_ds + 14"""

FORECAST_MODEL_COMPARISON = f"""
    SELECT series_id, ds, (ds - last_ds)::INT AS days_ahead, yhat_baseline_v1, yhat_xgb_v1
    FROM {FORECASTS_BY_MODEL} JOIN {SERIES_HISTORIES} USING (series_id) WHERE ds BETWEEN last_ds + 1 AND last_ds + 60
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) <= 20"""

SERIES_HISTORY_LOOKUP = """
    SELECT 'actual' AS kind, ds, y AS amount, updated_at AS stored_at FROM feature_store WHERE series_id = 'GLOBAL'
    UNION ALL
    SELECT 'forecast', ds, yhat, created_at FROM forecast_log
    WHERE series_id = 'GLOBAL' AND model_version = 'xgb_v1'"""

SERIES_COVERAGE = """
    SELECT series_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS observed_days,
        max(ds) - min(ds) + 1 - count(*) AS missing_days, (max(max(ds)) OVER () - max(ds))::INT AS days_behind
    FROM feature_store GROUP BY series_id"""
