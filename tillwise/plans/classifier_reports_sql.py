"""DuckDB reference SQL for the classifier reports with exact results."""

_SCORES = """(
    SELECT user_id, churned, unnest(['logit', 'xgb']) AS model_name, unnest([logit_score, xgb_score]) AS score
    FROM holdout_scores)"""

CLASSIFIER_EVALUATION = f"""
    WITH placed AS (
        SELECT *, count(*) OVER (PARTITION BY model_name) AS n,
            (rank() OVER rising + count(*) OVER rising) / 2 AS midrank,
            avg(churned::INT) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here,
            row_number() OVER (PARTITION BY model_name ORDER BY score DESC, user_id) AS place
        FROM {_SCORES} WINDOW rising AS (PARTITION BY model_name ORDER BY score)),
    measured AS (
        SELECT model_name,
            (avg(midrank) FILTER (churned) - (count(*) FILTER (churned) + 1) / 2)
                / nullif(count(*) FILTER (NOT churned), 0) AS roc_auc,
            avg(precision_here) FILTER (churned) AS average_precision,
            avg(churned::INT) FILTER (place <= (n + 4) // 5) AS precision_at_20
        FROM placed GROUP BY model_name)
    SELECT *, row_number() OVER (ORDER BY average_precision DESC, model_name) = 1 AS chosen FROM measured"""

CLASSIFIER_THRESHOLD_CURVE = f"""
    SELECT DISTINCT model_name, score AS threshold, count(*) FILTER (churned) OVER above AS true_positives,
        count(*) FILTER (NOT churned) OVER above AS false_positives,
        true_positives / (true_positives + false_positives) AS precision_rate,
        true_positives / nullif(count(*) FILTER (churned) OVER model, 0) AS recall_rate,
        false_positives / nullif(count(*) FILTER (NOT churned) OVER model, 0) AS false_positive_rate
    FROM {_SCORES}
    WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)"""

CHURN_CALIBRATION = f"""
    SELECT model_name, (least(9, greatest(0, floor(score * 10))) + 1)::INT AS band, count(*) AS user_count,
        avg(score) AS mean_score, avg(churned::INT) AS observed_rate, avg((score - churned::INT) ** 2) AS brier_score
    FROM {_SCORES} GROUP BY 1, 2"""
