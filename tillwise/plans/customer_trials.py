"""Run the customer model and targeting jobs, writing all outputs to a scratch directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit

from tillwise.functions.values import record
from tillwise.jobs import customer_models, targeting
from tillwise.models.churn import churn_trainer
from tillwise.models.encoding import Encoder
from tillwise.models.lifetime_value import ValueModel, with_value_label
from tillwise.models.training import (
    CHURN_BOOSTING,
    CONVERSION_FOREST,
    VALUE_FOREST,
    BoostingParams,
    ForestParams,
)
from tillwise.models.uplift import UpliftModel
from tillwise.operators import evaluation, experiment, purchases, sampling, subscribers
from tillwise.operators.campaigns import TOP_PERCENT
from tillwise.operators.experiment import EXPOSURE_KEY
from tillwise.operators.subscribers import CUSTOMER_KEY
from tillwise.plans.inputs import (
    read_exposures,
    read_purchases,
    read_subscribers,
    stored,
)
from tillwise.scratch import materialize, new_scratch_path
from tillwise.session import ensure_min_partitions
from tillwise.sources.tables import table_path

_FEED_TABLES = ("churn_feed", "clv_feed", "uplift_feed")


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector per subscriber, using an encoder fitted on labelled rows, saved and reloaded."""
    subscribers_df = subscribers.with_label(read_subscribers(spark, data_dir))
    encoder_path = f"{new_scratch_path(spark)}/encoder.json"
    Encoder.fit(
        subscribers_df.filter("label IS NOT NULL"), exclude=[CUSTOMER_KEY, "label"]
    ).save(spark, encoder_path)
    return subscribers_df.select(
        CUSTOMER_KEY,
        "label",
        Encoder.load(spark, encoder_path).encode().alias("features"),
    )


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on all labelled subscribers and return their churn probabilities."""
    labelled_df = subscribers.filter_labelled(read_subscribers(spark, data_dir))
    with churn_trainer(labelled_df) as trainer:
        return (
            trainer.fit_logistic()
            .score(labelled_df)
            .select(CUSTOMER_KEY, "label", "p_churn")
        )


def churn_boosted(
    spark: SparkSession, data_dir: str, settings: BoostingParams = CHURN_BOOSTING
) -> DataFrame:
    """Return the boosted churn model's feature importances, with the split sizes and holdout ROC AUC."""
    split = sampling.stratified_split(
        subscribers.filter_labelled(read_subscribers(spark, data_dir)),
        CUSTOMER_KEY,
        "label",
    )
    with churn_trainer(split.train) as trainer:
        model = trainer.fit_boosted(settings)
    holdout_df = materialize(model.score(split.test).select("label", "p_churn"))
    importance_structs = [
        record(column_name=lit(name), importance=lit(value))
        for name, value in model.importances().items()
    ]
    size_cols = [
        lit(size).cast("bigint").alias(name) for name, size in split.sizes.items()
    ]
    auc_df = evaluation.compute_auc_metrics(
        holdout_df, col("label") == 1, {model.name: "p_churn"}
    )
    return auc_df.select(inline(array(*importance_structs)), *size_cols, "roc_auc")


def churn_train_select(
    spark: SparkSession, data_dir: str, settings: BoostingParams = CHURN_BOOSTING
) -> DataFrame:
    """Return both churn models' scores for each labelled subscriber, and which model was selected and saved."""
    clean_table = stored(read_subscribers(spark, data_dir))
    return customer_models.train_churn(
        spark, clean_table, new_scratch_path(spark), settings
    ).rows


def churn_score(
    spark: SparkSession, data_dir: str, settings: BoostingParams = CHURN_BOOSTING
) -> DataFrame:
    """Score each cleaned subscriber with the saved and reloaded best model; return the stored churn probabilities."""
    clean_table = stored(read_subscribers(spark, data_dir))
    model_path = new_scratch_path(spark)
    customer_models.train_churn(spark, clean_table, model_path, settings)
    return customer_models.score_churn(
        spark, clean_table, model_path, new_scratch_path(spark)
    ).rows


def clv_train(
    spark: SparkSession, data_dir: str, settings: ForestParams = VALUE_FOREST
) -> DataFrame:
    """Train the lifetime value forest and return log-space predictions for the training and test sets."""
    rfm_table = stored(purchases.rfm(read_purchases(spark, data_dir)))
    result = customer_models.train_lifetime_value(
        spark, rfm_table, new_scratch_path(spark), settings=settings
    )
    return result.rows.select(CUSTOMER_KEY, "label", "split", "prediction")


def clv_score(
    spark: SparkSession, data_dir: str, settings: ForestParams = VALUE_FOREST
) -> DataFrame:
    """Score each buyer with the saved and reloaded forest; return the stored RFM features and lifetime values."""
    rfm_table = stored(purchases.rfm(read_purchases(spark, data_dir)))
    model_path = new_scratch_path(spark)
    customer_models.train_lifetime_value(
        spark, rfm_table, model_path, settings=settings
    )
    return customer_models.score_lifetime_value(
        spark, rfm_table, model_path, new_scratch_path(spark)
    ).rows


def clv_future_spend(
    spark: SparkSession,
    data_dir: str,
    days: int = purchases.FUTURE_DAYS,
    settings: ForestParams = VALUE_FOREST,
) -> DataFrame:
    """Predict each buyer's log-space spend in the last ``days`` days from their earlier purchase history."""
    buyers_df = materialize(
        purchases.rfm_with_future_spend(read_purchases(spark, data_dir), days)
    )
    split = sampling.random_split(
        with_value_label(buyers_df, "future_spend"), CUSTOMER_KEY
    )
    model = ValueModel.fit(split.train, split.sizes["train_rows"], settings)
    return model.predict(ensure_min_partitions(split.rows)).select(
        CUSTOMER_KEY, "future_spend", "split", "prediction"
    )


def uplift_train(
    spark: SparkSession, data_dir: str, settings: ForestParams = CONVERSION_FOREST
) -> DataFrame:
    """Train the treatment and control forests; return conversion probabilities for the training and test sets."""
    clean_table = stored(read_exposures(spark, data_dir))
    result = customer_models.train_uplift(
        spark, clean_table, new_scratch_path(spark), settings
    )
    return result.rows.select(
        EXPOSURE_KEY, "treatment", "conversion", "split", "p_treated", "p_control"
    )


def uplift_score(
    spark: SparkSession, data_dir: str, settings: ForestParams = CONVERSION_FOREST
) -> DataFrame:
    """Score each exposure with the saved and reloaded forests; return the stored uplift scores and segments."""
    clean_table = stored(read_exposures(spark, data_dir))
    model_path = new_scratch_path(spark)
    customer_models.train_uplift(spark, clean_table, model_path, settings)
    scores_df = customer_models.score_uplift(
        spark, clean_table, model_path, new_scratch_path(spark)
    ).rows
    return scores_df.drop(*experiment.get_feature_names(scores_df))


def uplift_holdout_deciles(
    spark: SparkSession, data_dir: str, settings: ForestParams = CONVERSION_FOREST
) -> DataFrame:
    """Return the observed lift on the holdout set for each decile of predicted uplift."""
    return experiment.lift_by_quantile(
        materialize(_score_uplift_holdout(spark, data_dir, settings))
    )


def uplift_qini_curve(
    spark: SparkSession, data_dir: str, settings: ForestParams = CONVERSION_FOREST
) -> DataFrame:
    """Return the holdout Qini curve (incremental conversions, ranked by predicted uplift) and its score."""
    return experiment.compute_qini_curve(
        _score_uplift_holdout(spark, data_dir, settings)
    )


def master_users_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the stored master table of users present in all three score feeds."""
    feed_paths = [table_path(data_dir, name) for name in _FEED_TABLES]
    return targeting.build_master(spark, *feed_paths, new_scratch_path(spark)).rows


def master_users_aligned(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Build and return the stored master table of synthetic users, sampled independently from the three feeds."""
    feed_paths = [table_path(data_dir, name) for name in _FEED_TABLES]
    return targeting.build_aligned_master(
        spark, *feed_paths, new_scratch_path(spark), seed
    ).rows


def target_list_export(
    spark: SparkSession,
    data_dir: str,
    top_pct: float = TOP_PERCENT,
    segments: Sequence[str] = (),
) -> DataFrame:
    """Export the campaign target list to CSV and return the rows read back from those files."""
    users_path = table_path(data_dir, "scored_users")
    output_dir = new_scratch_path(spark)
    return targeting.export_targets(
        spark,
        users_path,
        f"{output_dir}/list",
        f"{output_dir}/preview",
        top_pct,
        segments,
    ).rows


def _score_uplift_holdout(
    spark: SparkSession, data_dir: str, settings: ForestParams
) -> DataFrame:
    valid_df = read_exposures(spark, data_dir).filter(
        experiment.in_arm("treated") | experiment.in_arm("control")
    )
    split = sampling.stratified_split(
        valid_df, EXPOSURE_KEY, "conversion", experiment.OUTCOMES
    )
    scored_df = UpliftModel.fit(split.train, settings).score(
        ensure_min_partitions(split.test)
    )
    return scored_df.select(EXPOSURE_KEY, "treatment", "conversion", "uplift")
