"""DuckDB reference SQL for the customer trials that do not require a fitted model."""

from tillwise.plans.customer_reports_sql import CHURN_PREPROCESSOR_FIT
from tillwise.plans.shared_sql import (
    CLEAN_SUBSCRIBERS,
    IS_TARGETED,
    RANKED_USERS,
    UPLIFT_SEGMENT,
)

CHURN_FEATURE_MATRIX = f"""
    WITH cells AS (
        SELECT customer_id, label,
            unnest(['tenure', 'support_calls', 'monthly_charges', 'total_charges',
                'plan_type', 'internet_service', 'payment_method', 'paperless']) AS column_name,
            unnest([tenure, support_calls, monthly_charges, total_charges]) AS amount,
            unnest([NULL, NULL, NULL, NULL, plan_type, internet_service, payment_method, paperless::VARCHAR]) AS word
        FROM {CLEAN_SUBSCRIBERS})
    SELECT customer_id, label, list(
        if(slot < 4, coalesce((amount - mean) / if(std = 0, 1, std), 0), (word IS NOT DISTINCT FROM category)::INT)
        ORDER BY slot) AS features
    FROM cells JOIN ({CHURN_PREPROCESSOR_FIT}) USING (column_name) GROUP BY 1, 2"""

MASTER_USERS_KEYED = f"""
    SELECT user_id, p_churn, clv, uplift, {UPLIFT_SEGMENT} AS uplift_segment, greatest(uplift, 0) AS uplift_positive,
        (p_churn * clv) * uplift_positive AS target_score,
        row_number() OVER (ORDER BY target_score DESC, user_id) AS target_rank
    FROM churn_feed JOIN clv_feed USING (user_id) JOIN uplift_feed USING (user_id)"""

TARGET_LIST_EXPORT = f"""
    SELECT user_id, p_churn, clv, uplift, uplift_segment, target_score FROM {RANKED_USERS} WHERE {IS_TARGETED}"""
