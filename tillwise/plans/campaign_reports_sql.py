"""DuckDB reference SQL for the campaign reports with exact results."""

from tillwise.plans.shared_sql import SUMMARY_STATISTICS, IS_TARGETED, RANKED_USERS

_REVENUE = "coalesce(sum(clv * uplift_positive), 0) AS expected_extra_revenue"
_MEANS = "coalesce(avg(clv), 0) AS avg_clv, coalesce(avg(p_churn), 0) AS avg_p_churn"
_SEGMENT_COUNTS = """count(*) FILTER (uplift_segment = 'Persuadable') AS persuadable_count,
    count(*) FILTER (uplift_segment = 'Do-Not-Disturb') AS do_not_disturb_count"""

MASTER_USERS_NORMALIZE = (
    f"SELECT * EXCLUDE (place, n), 3 AS warning_count FROM {RANKED_USERS}"
)

PORTFOLIO_OVERVIEW = f"""
    SELECT count(*) AS user_count, avg(clv) AS avg_clv, avg(p_churn) AS avg_p_churn, {_SEGMENT_COUNTS},
        count(DISTINCT uplift_segment) AS segment_count
    FROM {RANKED_USERS}"""

SEGMENT_CHOICES = f"SELECT DISTINCT uplift_segment FROM {RANKED_USERS} ORDER BY 1"

SEGMENT_SCORE_DESCRIBE = f"""
    SELECT uplift_segment, measure, {SUMMARY_STATISTICS}
    FROM (SELECT *, unnest(['p_churn', 'clv', 'target_score']) AS measure, unnest([p_churn, clv, target_score]) AS v
        FROM {RANKED_USERS})
    GROUP BY 1, 2"""

CAMPAIGN_OUTCOME = f"""
    SELECT coalesce(max(n), 0) AS n_total, count(*) AS n_targeted, {_REVENUE}, {_SEGMENT_COUNTS}
    FROM {RANKED_USERS} WHERE {IS_TARGETED}"""

TARGETED_SEGMENT_MIX = f"""
    SELECT uplift_segment, count(*) AS user_count, count(*) FILTER ({IS_TARGETED}) AS targeted_count
    FROM {RANKED_USERS} GROUP BY 1"""

CAMPAIGN_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{audience}' AS audience, coalesce(max(size), 0) AS n_total, count(*) AS n_targeted, {_REVENUE},
        {_MEANS}, coalesce(100 * count(*) / max(size), 0) AS targeted_pct
    FROM (SELECT *, count(*) OVER () AS size FROM {RANKED_USERS} WHERE {condition}
        QUALIFY row_number() OVER (ORDER BY place) <= (size + 4) // 5)"""
    for audience, condition in (
        ("all", "true"),
        ("persuadable", "uplift_segment = 'Persuadable'"),
        ("positive", "uplift_segment IN ('Persuadable', 'Sure Thing')"),
        ("rest", "uplift_segment IN ('Lost Cause', 'Do-Not-Disturb')"),
        ("nobody", "false"),
    )
)

CAMPAIGN_BUDGET_SWEEP = f"""
    SELECT pct::INT AS top_pct, count(place) AS n_targeted, {_REVENUE}, {_MEANS}, {_SEGMENT_COUNTS}
    FROM range(1, 51) budgets(pct) LEFT JOIN {RANKED_USERS} ON place <= (n * pct + 99) // 100
    GROUP BY pct"""
