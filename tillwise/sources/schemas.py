"""DDL schemas for the raw input data and the tables managed by the library."""

ORDER_LINES = (
    "row_id bigint, order_id bigint, order_date string, store_code string, sales_region string, "
    "category string, product_name string, sales_amount string, loaded_at timestamp_ntz"
)
# In source files, the order ID is an arbitrary string, such as CA-2016-1.
ORDER_LINE_FILES = ORDER_LINES.replace("order_id bigint", "order_id string")
SUBSCRIBERS = (
    "customer_id bigint, tenure bigint, support_calls bigint, monthly_charges double, total_charges string, "
    "plan_type string, internet_service string, payment_method string, paperless boolean, churn string"
)
INVOICE_LINES = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date string, "
    "price double, customer_id bigint, country string"
)
EXPOSURES = (
    "exposure_id bigint, customer_id bigint, "
    + "".join(f"f{index} string, " for index in range(12))
    + "treatment int, conversion int, visit int"
)

FEATURES = (
    "series_id string, ds date, y double, lag_1 double, lag_7 double, roll7_mean double, "
    "roll28_mean double, dow int, is_weekend boolean, updated_at timestamp_ntz"
)
FORECASTS = "series_id string, ds date, yhat double, model_version string, created_at timestamp_ntz"
METRICS = (
    "run_id string, series_id string, window_start date, window_end date, mae double, mape double, "
    "model_version string, created_at timestamp_ntz"
)
