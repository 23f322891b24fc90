"""DuckDB reference SQL for the customer reports with exact results."""

from tillwise.plans.shared_sql import (
    CLEAN_SUBSCRIBERS,
    SUMMARY_STATISTICS,
    PURCHASES,
    RFM,
    nan_to_null,
)
from tillwise.sources import schemas

_RAW_COLUMNS = {
    table: [column.split() for column in schema.split(", ")]
    for table, schema in (
        ("order_lines", schemas.ORDER_LINES),
        ("subscribers", schemas.SUBSCRIBERS),
        ("invoice_lines", schemas.INVOICE_LINES),
        ("exposures", schemas.EXPOSURES),
    )
}
_NUMERIC_INPUTS = [
    f"""SELECT {position} AS position, '{name}' AS column_name, NULL::VARCHAR AS category,
        count({name}) AS row_count, avg({name}) AS mean, stddev_pop({name}) AS std FROM fitted"""
    for position, name in enumerate(
        ["tenure", "support_calls", "monthly_charges", "total_charges"]
    )
]
_CATEGORICAL_INPUTS = [
    f"SELECT {position}, '{name}', {name}::VARCHAR, count(*), NULL, NULL FROM fitted GROUP BY {name}"
    for position, name in enumerate(
        ["plan_type", "internet_service", "payment_method", "paperless"], start=4
    )
]
_GRADES = [
    f"""CASE WHEN {name} IS NOT NULL THEN
        ((rank() OVER (ORDER BY {sort_key} NULLS LAST) - 1) * 5 // count({name}) OVER () + 1)::INT
    END AS {name}_grade"""
    for name, sort_key in (
        ("recency", "-recency"),
        ("frequency", "frequency"),
        ("monetary", "round(monetary, 2)"),
    )
]

RAW_TABLES_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        {len(columns)} AS column_count, count(*) - count({nan_to_null(name) if dtype == "double" else name}) AS null_count,
        count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count FROM {table}"""
    for table, columns in _RAW_COLUMNS.items()
    for name, dtype in columns
)

RFM_DESCRIBE = " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, {SUMMARY_STATISTICS} FROM (SELECT {measure}::DOUBLE AS v FROM {RFM})"
    for measure in ("recency", "frequency", "monetary")
)

CUSTOMER_RFM_GRADES = f"SELECT *, {', '.join(_GRADES)} FROM {RFM}"

BUYER_COHORT_RETENTION = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', min(invoice_time) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM {PURCHASES} WHERE invoice_time IS NOT NULL)
    SELECT cohort_month, date_diff('month', cohort_month, invoice_time)::INT AS months_since,
        count(DISTINCT customer_id) AS active_buyers, coalesce(sum(total_price), 0) AS spend,
        active_buyers / any_value(size) AS retention
    FROM dated
    JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM dated GROUP BY 1) USING (cohort_month)
    GROUP BY 1, 2"""

CUSTOMER_FEATURE_TABLE = f"""
    SELECT customer_id, label, total_charges, recency, frequency, monetary, count(exposure_id) AS exposure_count,
        count(*) FILTER (treatment = 1) AS treated_count, count(*) FILTER (conversion = 1) AS converted_count
    FROM {CLEAN_SUBSCRIBERS} LEFT JOIN {RFM} USING (customer_id) LEFT JOIN exposures USING (customer_id)
    GROUP BY ALL"""

CHURN_CLASS_WEIGHTS = f"""
    SELECT customer_id, label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight,
        if(label = 0, 1, sum(1 - label) OVER () / sum(label) OVER ()) AS boosted_weight
    FROM {CLEAN_SUBSCRIBERS} WHERE label IS NOT NULL"""

CHURN_PREPROCESSOR_FIT = f"""
    WITH fitted AS (FROM {CLEAN_SUBSCRIBERS} WHERE label IS NOT NULL)
    SELECT (row_number() OVER (ORDER BY position, category NULLS LAST) - 1)::INT AS slot, * EXCLUDE (position)
    FROM ({" UNION ALL ".join(_NUMERIC_INPUTS + _CATEGORICAL_INPUTS)})"""


def _decile_bins_sql(name: str) -> str:
    edges_sql = f"""(SELECT list_transform(range(1, 10), lambda k: known[(k * len(known) + 9) // 10])
        FROM (SELECT list({name} ORDER BY {name}) AS known FROM clean WHERE label + {name} IS NOT NULL))"""
    return f"""SELECT '{name}' AS column_name, label,
            CASE WHEN {name} IS NOT NULL THEN len(list_filter(cuts, lambda cut: cut < {name}))::VARCHAR END AS bin
        FROM (SELECT *, {edges_sql} AS cuts FROM clean)"""


_BINNED_INPUTS = [
    *map(
        _decile_bins_sql,
        ("tenure", "support_calls", "monthly_charges", "total_charges"),
    ),
    *[
        f"SELECT '{name}', label, nullif({name}::VARCHAR, '') FROM clean"
        for name in ("plan_type", "internet_service", "payment_method", "paperless")
    ],
]

CHURN_INPUT_DRIFT = f"""
    WITH clean AS (FROM {CLEAN_SUBSCRIBERS}),
    bins AS (
        SELECT column_name, count(label) AS labelled, count(*) - count(label) AS unlabelled
        FROM ({" UNION ALL ".join(_BINNED_INPUTS)}) GROUP BY column_name, bin),
    shares AS (
        SELECT *, greatest(labelled / sum(labelled) OVER w, 1e-4) AS p,
            greatest(unlabelled / sum(unlabelled) OVER w, 1e-4) AS q
        FROM bins WINDOW w AS (PARTITION BY column_name))
    SELECT column_name, sum(labelled)::BIGINT AS labelled_rows, sum(unlabelled)::BIGINT AS unlabelled_rows,
        sum(if(labelled = 0, unlabelled, 0))::BIGINT AS unseen_rows,
        CASE WHEN labelled_rows > 0 AND unlabelled_rows > 0 THEN sum((q - p) * ln(q / p)) END AS psi
    FROM shares GROUP BY column_name"""
