"""DuckDB reference SQL for the experiment reports with exact results."""

from tillwise.plans.shared_sql import CLEAN_EXPOSURES

EXPERIMENT_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS code, count(*) AS row_count,
        row_number() OVER (ORDER BY count(*) DESC, {name})::INT AS frequency_rank
    FROM exposures WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("treatment", "conversion")
)

EXPERIMENT_ARM_LIFT = """
    SELECT count(*) FILTER (arm = 1) AS treated_rows, count(*) FILTER (arm = 0) AS control_rows,
        count(*) FILTER (arm IS NULL) AS excluded_rows, avg(conversion) FILTER (arm = 1) AS treated_rate,
        avg(conversion) FILTER (arm = 0) AS control_rate, treated_rate - control_rate AS lift
    FROM (SELECT conversion, CASE WHEN conversion IN (0, 1) AND treatment IN (0, 1) THEN treatment END AS arm
        FROM exposures)"""

EXPERIMENT_BALANCE = f"""
    SELECT feature_name, avg(v) FILTER (treatment = 1) AS treated_mean, avg(v) FILTER (treatment = 0) AS control_mean,
        (treated_mean - control_mean) / nullif(
            sqrt((var_samp(v) FILTER (treatment = 1) + var_samp(v) FILTER (treatment = 0)) / 2), 0) AS standardized_gap
    FROM (UNPIVOT {CLEAN_EXPOSURES} ON COLUMNS('^f') INTO NAME feature_name VALUE v)
    WHERE conversion IN (0, 1) GROUP BY 1"""
