"""Campaign planning reports on a table of scored users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.functions.targeting import (
    DO_NOT_DISTURB,
    LOST_CAUSE,
    PERSUADABLE,
    SURE_THING,
)
from tillwise.operators import campaigns, profiling
from tillwise.operators.campaigns import MAX_PERCENT, TOP_PERCENT
from tillwise.operators.customers import normalize_master
from tillwise.sources.tables import read_table

# Segment filters compared in the campaign summary. The last one covers the empty-audience case.
AUDIENCES = {
    "all": (),
    "persuadable": (PERSUADABLE,),
    "positive": (PERSUADABLE, SURE_THING),
    "rest": (LOST_CAUSE, DO_NOT_DISTURB),
    "nobody": ("Unknown",),
}


def master_users_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored users with any missing targeting columns added, plus a count of the added columns."""
    master_df, warnings = normalize_master(read_table(spark, data_dir, "scored_users"))
    return master_df.withColumn("warning_count", lit(len(warnings)))


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for the whole user base."""
    return campaigns.summarize_portfolio(_read_master(spark, data_dir))


def segment_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct uplift segments that a campaign can filter on."""
    return profiling.distinct_values(_read_master(spark, data_dir), "uplift_segment")


def segment_score_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of churn probability, lifetime value and target score per uplift segment."""
    return profiling.describe(
        _read_master(spark, data_dir),
        ["p_churn", "clv", "target_score"],
        by=["uplift_segment"],
    )


def campaign_outcome(
    spark: SparkSession, data_dir: str, top_pct: float = TOP_PERCENT
) -> DataFrame:
    """Compute the expected incremental revenue and segment counts for targeting the top ``top_pct``% of users."""
    master_df = _read_master(spark, data_dir)
    return campaigns.estimate_campaign_outcome(
        master_df, campaigns.select_targets(master_df, top_pct)
    )


def targeted_segment_mix(
    spark: SparkSession, data_dir: str, top_pct: float = TOP_PERCENT
) -> DataFrame:
    """Count total and targeted users per uplift segment."""
    master_df = _read_master(spark, data_dir)
    return campaigns.count_users_by_segment(
        master_df, campaigns.select_targets(master_df, top_pct)
    )


def campaign_summary(
    spark: SparkSession, data_dir: str, top_pct: float = TOP_PERCENT
) -> DataFrame:
    """Compute campaign metrics for each audience in ``AUDIENCES`` at the same ``top_pct``."""
    return campaigns.summarize_audiences(
        _read_master(spark, data_dir), AUDIENCES, top_pct
    )


def campaign_budget_sweep(
    spark: SparkSession, data_dir: str, max_pct: int = MAX_PERCENT
) -> DataFrame:
    """Compute campaign metrics for every budget from the top 1% to the top ``max_pct``% of users."""
    return campaigns.sweep_budgets(_read_master(spark, data_dir), max_pct)


def approx_campaign_cutoffs(
    spark: SparkSession, data_dir: str, max_pct: int = MAX_PERCENT
) -> DataFrame:
    """Estimate the minimum score a user needs to be targeted at each budget."""
    return campaigns.estimate_score_cutoffs(_read_master(spark, data_dir), max_pct)


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_master(read_table(spark, data_dir, "scored_users"))[0]
