"""Join customer-level datasets into modelling features and the ranked master table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.functions.targeting import clip_uplift, target_score, uplift_segment
from tillwise.functions.values import nan_to_null
from tillwise.operators.columns import require_columns
from tillwise.operators.experiment import summarize_customer_exposures
from tillwise.operators.ranking import SortOrder, Ranking, descending_score_order
from tillwise.operators.sampling import SEED, random_order, with_row_ids
from tillwise.scratch import materialize
from tillwise.session import map_concurrently

USER_KEY = "user_id"
# The score column that each feed contributes to the master table.
FEED_SCORE_COLUMNS = {"churn": "p_churn", "clv": "clv", "uplift": "uplift"}
DEFAULT_UPLIFT = 1.0

_NUMERIC_COLUMNS = ("p_churn", "clv", "uplift", "uplift_positive", "target_score")


def build_customer_features(
    subscribers: DataFrame, rfm: DataFrame, exposures: DataFrame
) -> DataFrame:
    """Left-join subscribers to their RFM metrics (null for non-buyers) and exposure counts."""
    exposure_counts = summarize_customer_exposures(exposures)
    joined = subscribers.join(rfm, "customer_id", "left").join(
        exposure_counts, "customer_id", "left"
    )
    return joined.fillna(0, exposure_counts.columns[1:])


def join_scores(
    churn: DataFrame, clv: DataFrame, uplift: DataFrame, key: str = USER_KEY
) -> DataFrame:
    """Inner-join the three score feeds on ``key``. Each feed must have one row per user."""
    return reduce(
        lambda left, right: left.join(right, key),
        _select_feed_scores(churn, clv, uplift, key),
    )


def align_scores(
    churn: DataFrame,
    clv: DataFrame,
    uplift: DataFrame,
    key: str = USER_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Zip equal-sized independent random samples of three unrelated feeds into synthetic users 1 to n.

    Use this to prototype a campaign before the feeds share a join key. ``<feed>_source`` holds the original
    key of each sampled row; a feed without the key column is assigned row IDs first.
    """
    keyed_feeds = [
        feed if key in feed.columns else with_row_ids(feed, key)
        for feed in (churn, clv, uplift)
    ]
    feeds = _select_feed_scores(*keyed_feeds, key)
    rankings = map_concurrently(
        lambda index: Ranking(
            feeds[index], random_order(feeds[index], key, seed + index)
        ),
        range(len(feeds)),
    )
    sample_size = min(ranking.total for ranking in rankings)
    samples = [
        ranking.numbered("draw_no", limit=sample_size).withColumnRenamed(
            key, f"{name}_source"
        )
        for name, ranking in zip(FEED_SCORE_COLUMNS, rankings)
    ]
    return reduce(lambda left, right: left.join(right, "draw_no"), samples).select(
        col("draw_no").alias(key),
        *[f"{name}_source" for name in FEED_SCORE_COLUMNS],
        *FEED_SCORE_COLUMNS.values(),
    )


def normalize_master(
    scores: DataFrame, key: str = USER_KEY
) -> tuple[DataFrame, list[str]]:
    """Add any missing targeting columns and return the table with one warning per added column.

    Existing columns are never recomputed or imputed, but their NaN values are replaced with null.
    """
    existing_columns = require_columns(scores, ["p_churn", "clv"], "scores").columns
    master = scores.withColumns(
        {
            name: nan_to_null(name)
            for name in _NUMERIC_COLUMNS
            if name in existing_columns
        }
    )
    warnings = []
    if key not in existing_columns:
        master = with_row_ids(master, key)
        warnings.append(f"{key} is absent: numbered the users from 1")
    for name, fallback, description in (
        ("uplift", lit(DEFAULT_UPLIFT), f"assumed {DEFAULT_UPLIFT} for everyone"),
        ("uplift_segment", uplift_segment(), "derived it from uplift"),
        ("uplift_positive", clip_uplift(), "derived it from uplift"),
        (
            "target_score",
            target_score(),
            "derived it from p_churn, clv and uplift_positive",
        ),
    ):
        if name not in existing_columns:
            master = master.withColumn(name, fallback)
            warnings.append(f"{name} is absent: {description}")
    return master, warnings


def target_order(key: str = USER_KEY) -> SortOrder:
    """Return the targeting sort order. The key breaks ties, which are common because many users score 0."""
    return descending_score_order("target_score", key)


def rank_users(scores: DataFrame, key: str = USER_KEY) -> DataFrame:
    """Build the master table: the scores, their derived columns and a ``target_rank`` from 1 to n."""
    master, _ = normalize_master(materialize(scores), key)
    return Ranking(master, target_order(key)).numbered("target_rank")


def _select_feed_scores(
    churn: DataFrame, clv: DataFrame, uplift: DataFrame, key: str
) -> list[DataFrame]:
    return [
        require_columns(feed, [key, score_col], f"{name} scores").select(key, score_col)
        for feed, (name, score_col) in zip(
            (churn, clv, uplift), FEED_SCORE_COLUMNS.items()
        )
    ]
