"""DuckDB SQL equivalents of the sales reports."""

from tillwise.plans.shared_sql import (
    VALID_ORDER_LINES,
    FEATURE_COLUMNS,
    STORE_DAILY_SALES,
    baseline_fold_metrics,
    features,
)

STORE_LAG_FEATURES = (
    f"SELECT {FEATURE_COLUMNS}, n <= 7 AS is_warmup FROM {features(STORE_DAILY_SALES)}"
)

STORE_BACKTEST_FROM_LINES = "SELECT * FROM " + baseline_fold_metrics(
    f"(FROM {features(STORE_DAILY_SALES)} WHERE n > 7)"
)

REGION_CATEGORY_FORECAST = f"""
    WITH lines AS {VALID_ORDER_LINES},
    grains AS (
        SELECT 'total' AS grain, 'ALL' AS sales_region, 'ALL' AS category, ds, money FROM lines
        UNION ALL SELECT 'region', sales_region, 'ALL', ds, money FROM lines WHERE sales_region != ''
        UNION ALL SELECT 'category', 'ALL', category, ds, money FROM lines WHERE category != ''
        UNION ALL SELECT 'region_category', sales_region, category, ds, money FROM lines
            WHERE sales_region != '' AND category != ''),
    last_days AS (
        SELECT grain, sales_region, category, ds, sum(money)::DOUBLE AS y FROM grains GROUP BY 1, 2, 3, 4
        QUALIFY row_number() OVER (PARTITION BY grain, sales_region, category ORDER BY ds DESC) <= 7)
    SELECT grain, sales_region, category, max(ds) + unnest(range(1, 15))::INT AS ds, avg(y) AS yhat
    FROM last_days GROUP BY 1, 2, 3"""

LATE_ARRIVAL_PROFILE = f"""
    SELECT DISTINCT order_month, delay_days, count(*) OVER (PARTITION BY order_month, delay_days) AS line_count,
        cume_dist() OVER (PARTITION BY order_month ORDER BY delay_days) AS arrived_share
    FROM (SELECT date_trunc('month', ds)::DATE AS order_month, (loaded_at::DATE - ds)::INT AS delay_days
        FROM {VALID_ORDER_LINES})"""
