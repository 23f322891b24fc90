"""Evaluation reports for the two churn classifiers on the holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators import evaluation
from tillwise.sources.tables import read_table

SCORE_COLUMNS = {"logit": "logit_score", "xgb": "xgb_score"}


def classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, average precision and precision at 20%, and flag the selected model."""
    holdout_df = read_table(spark, data_dir, "holdout_scores")
    return evaluation.evaluate_classifiers(
        holdout_df, col("churned"), SCORE_COLUMNS, "user_id"
    )


def classifier_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return evaluation.compute_threshold_curve(
        read_table(spark, data_dir, "holdout_scores"), col("churned"), SCORE_COLUMNS
    )


def approx_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision without shuffling the user rows."""
    holdout_df = read_table(spark, data_dir, "holdout_scores")
    return evaluation.estimate_auc_metrics(holdout_df, col("churned"), SCORE_COLUMNS)


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration; scores must be calibrated probabilities to be multiplied by monetary values."""
    return evaluation.compute_calibration(
        read_table(spark, data_dir, "holdout_scores"), col("churned"), SCORE_COLUMNS
    )
