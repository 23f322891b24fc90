"""DuckDB SQL subqueries and expressions shared by several queries."""


def number(expr: str) -> str:
    """Return an expression that parses a string as a double, or null if it is not a finite decimal number."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def nan_to_null(expr: str) -> str:
    """Return an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def features(daily_relation: str) -> str:
    """Return a subquery that adds lag, rolling and calendar features and a 1-based row number ``n`` per series."""
    return f"""(
        SELECT *, lag(y, 1) OVER w AS lag_1, lag(y, 7) OVER w AS lag_7,
            avg(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll7_mean,
            avg(y) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll28_mean,
            (dayofweek(ds) + 1)::INT AS dow, dayofweek(ds) IN (0, 6) AS is_weekend, row_number() OVER w AS n
        FROM {daily_relation} WINDOW w AS (PARTITION BY series_id ORDER BY ds))"""


def backtest_folds(actuals_relation: str, horizon: int = 14) -> str:
    """Return a subquery with one row per backtest fold: its preceding ``history``, its ``days`` and its ``actuals``."""
    return f"""(
        SELECT series_id, ((cut - first_cut) // {horizon})::INT AS fold, ys[1:cut] AS history,
            dates[cut + 1:cut + {horizon}] AS days, ys[cut + 1:cut + {horizon}] AS actuals
        FROM (SELECT *, unnest(generate_series(first_cut, len(ys) - {horizon}, {horizon})) AS cut
            FROM (SELECT series_id, list(y ORDER BY ds) AS ys, list(ds ORDER BY ds) AS dates,
                    if(count(*) > 120, 60, greatest(30, {horizon} + 7)) AS first_cut
                FROM {actuals_relation} GROUP BY series_id)))"""


def baseline_fold_metrics(actuals_relation: str, horizon: int = 14) -> str:
    """Return a subquery with the MAE and MAPE of the trailing seven-row mean baseline per fold."""
    return f"""(
        SELECT series_id, fold, min(ds) AS window_start, max(ds) AS window_end, {MAE} AS mae, {MAPE} AS mape
        FROM (SELECT series_id, fold, unnest(days) AS ds, unnest(actuals) AS y, {trailing_mean(7)} AS yhat
            FROM {backtest_folds(actuals_relation, horizon)})
        GROUP BY series_id, fold)"""


def trailing_mean(window_size: int) -> str:
    """Return an expression that averages up to the last ``window_size`` values of the ``history`` list."""
    return f"list_avg(history[greatest(1, len(history) - {window_size - 1}):])"


ABSOLUTE_ERROR = "abs(y - yhat)"
PERCENTAGE_ERROR = "100 * abs(y - yhat) / if(y = 0, 1, abs(y))"
MAE = f"avg({ABSOLUTE_ERROR})"
MAPE = f"avg({PERCENTAGE_ERROR})"
FEATURE_COLUMNS = (
    "series_id, ds, y, lag_1, lag_7, roll7_mean, roll28_mean, dow, is_weekend"
)
SUMMARY_STATISTICS = """count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    max(v) AS max_value"""
UPLIFT_SEGMENT = """CASE WHEN uplift > 0.05::DOUBLE THEN 'Persuadable' WHEN uplift > 0 THEN 'Sure Thing'
    WHEN uplift < -0.05::DOUBLE THEN 'Do-Not-Disturb' ELSE 'Lost Cause' END"""

TYPED_ORDER_LINES = f"""(
    SELECT *, {number("sales_amount")} AS amount,
        CASE WHEN regexp_full_match(order_date, ' *[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} *')
            THEN try_strptime(trim(order_date, ' '), '%d-%m-%Y')::DATE END AS ds
    FROM order_lines)"""
VALID_ORDER_LINES = f"""(
    SELECT *, try_cast(sales_amount AS DECIMAL(30, 9)) AS money
    FROM {TYPED_ORDER_LINES} WHERE ds IS NOT NULL AND amount IS NOT NULL)"""
STORE_DAILY_SALES = f"""(
    SELECT store_code AS series_id, ds, sum(money)::DOUBLE AS y, count(*) AS line_count,
        max(loaded_at) AS last_load
    FROM {VALID_ORDER_LINES} WHERE store_code != '' GROUP BY ALL)"""
TOTAL_DAILY_SALES = f"(SELECT 'GLOBAL' AS series_id, ds, sum(money)::DOUBLE AS y FROM {VALID_ORDER_LINES} GROUP BY ds)"
ALL_DAILY_SALES = f"(FROM {TOTAL_DAILY_SALES} UNION ALL SELECT series_id, ds, y FROM {STORE_DAILY_SALES} WHERE series_id != 'GLOBAL')"

LATEST_FORECASTS = """(
    SELECT *, count(*) OVER (PARTITION BY series_id, ds, model_version) AS logged_rows FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY series_id, ds, model_version ORDER BY created_at DESC, yhat DESC) = 1)"""
FORECASTS_BY_MODEL = f"""(
    SELECT series_id, ds, baseline.yhat AS yhat_baseline_v1, learned.yhat AS yhat_xgb_v1
    FROM (FROM {LATEST_FORECASTS} WHERE model_version = 'baseline_v1') baseline
    FULL JOIN (FROM {LATEST_FORECASTS} WHERE model_version = 'xgb_v1') learned USING (series_id, ds))"""
SERIES_HISTORIES = "(SELECT series_id, max(ds) AS last_ds, list(y ORDER BY ds) AS history FROM feature_store GROUP BY 1)"

CLEAN_SUBSCRIBERS = f"""(
    SELECT * REPLACE ({nan_to_null("monthly_charges")} AS monthly_charges, {number("total_charges")} AS total_charges),
        CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label
    FROM subscribers WHERE {number("subscribers.total_charges")} IS NOT NULL)"""
PURCHASES = f"""(
    SELECT nullif(invoice, '') AS invoice, nullif(stock_code, '') AS stock_code,
        nullif(description, '') AS description, quantity,
        CASE WHEN strftime(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = invoice_date
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_time,
        {nan_to_null("price")} AS price, customer_id, nullif(country, '') AS country,
        quantity * {nan_to_null("price")} AS total_price
    FROM invoice_lines
    WHERE quantity > 0 AND customer_id IS NOT NULL AND (invoice IS NULL OR NOT starts_with(invoice, 'C')))"""
RFM = f"""(
    SELECT customer_id, 1 + date_sub('day', max(invoice_time), max(max(invoice_time)) OVER ()) AS recency,
        count(DISTINCT invoice) AS frequency, coalesce(sum(total_price), 0) AS monetary
    FROM {PURCHASES} GROUP BY customer_id)"""
CLEAN_EXPOSURES = f"""(
    SELECT exposure_id, {", ".join(f"coalesce({number(f'f{n}')}, 0) AS f{n}" for n in range(12))},
        treatment, conversion
    FROM exposures)"""
TARGETABLE_CUSTOMERS = f"""
    SELECT customer_id FROM {CLEAN_SUBSCRIBERS}
    INTERSECT SELECT customer_id FROM {PURCHASES} WHERE invoice_time IS NOT NULL
    INTERSECT SELECT customer_id FROM exposures"""

RANKED_USERS = f"""(
    SELECT *, row_number() OVER (ORDER BY target_score DESC NULLS LAST, user_id) AS place, count(*) OVER () AS n
    FROM (SELECT *, {UPLIFT_SEGMENT} AS uplift_segment, if(uplift < 0, 0, uplift) AS uplift_positive,
            (p_churn * clv) * if(uplift < 0, 0, uplift) AS target_score
        FROM (SELECT user_id, {nan_to_null("p_churn")} AS p_churn, {nan_to_null("clv")} AS clv, {nan_to_null("uplift")} AS uplift
            FROM scored_users)))"""
IS_TARGETED = "place <= (n + 4) // 5"
