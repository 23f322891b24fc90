"""Training and scoring jobs for the churn, lifetime value and uplift models, using the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.functions.accuracy import mae
from tillwise.jobs.runs import JobResult, finish_job, write_job_output
from tillwise.models.churn import churn_trainer, load_churn_model
from tillwise.models.encoding import MAX_INPUTS
from tillwise.models.lifetime_value import ValueModel, with_value_label
from tillwise.models.training import (
    CHURN_BOOSTING,
    CONVERSION_FOREST,
    VALUE_FOREST,
    BoostingParams,
    ForestParams,
)
from tillwise.models.uplift import UpliftModel
from tillwise.operators.evaluation import evaluate_classifiers
from tillwise.operators.experiment import EXPOSURE_KEY, OUTCOMES
from tillwise.operators.ranking import Ranking
from tillwise.operators.sampling import TEST, random_split, stratified_split
from tillwise.operators.subscribers import CUSTOMER_KEY, filter_labelled
from tillwise.scratch import materialize
from tillwise.session import run_concurrently, ensure_min_partitions


def train_churn(
    spark: SparkSession,
    subscribers_path: str,
    model_path: str,
    settings: BoostingParams = CHURN_BOOSTING,
    max_inputs: int = MAX_INPUTS,
) -> JobResult:
    """Fit both churn classifiers and save the one with the higher test average precision, without refitting.

    Ties go to the simpler logistic model. Returns every labelled subscriber with both scores.
    """
    split = stratified_split(
        filter_labelled(spark.read.parquet(subscribers_path)), CUSTOMER_KEY, "label"
    )
    with churn_trainer(split.train, max_inputs) as trainer:
        models = run_concurrently(
            trainer.fit_logistic, lambda: trainer.fit_boosted(settings)
        )
    score_cols = {model.name: f"{model.name}_score" for model in models}
    scored_df = split.rows
    for model in models:
        scored_df = model.score(scored_df, score_cols[model.name])
    scored_df = materialize(
        scored_df.select(CUSTOMER_KEY, "label", "split", *score_cols.values())
    )

    test_df = scored_df.filter(col("split") == TEST)
    metrics = evaluate_classifiers(
        test_df, col("label") == 1, score_cols, CUSTOMER_KEY
    ).collect()
    (best_name,) = [row.model_name for row in metrics if row.chosen]
    next(model for model in models if model.name == best_name).save(spark, model_path)
    df = scored_df.withColumn("chosen_model", lit(best_name))
    return finish_job(
        "train_churn",
        df,
        **split.sizes,
        chosen_model=best_name,
        test=[row.asDict() for row in metrics],
    )


def score_churn(
    spark: SparkSession, subscribers_path: str, model_path: str, scores_path: str
) -> JobResult:
    """Write each subscriber's churn probability, with a 0-based ``row_index`` ordered by customer key."""
    model, ranking = run_concurrently(
        lambda: load_churn_model(spark, model_path),
        lambda: Ranking(spark.read.parquet(subscribers_path), [CUSTOMER_KEY]),
    )
    scored_df = model.score(ranking.numbered("row_index", start=0))
    return write_job_output(
        "score_churn",
        scored_df.select(CUSTOMER_KEY, "row_index", "p_churn"),
        scores_path,
    )


def train_lifetime_value(
    spark: SparkSession,
    rfm_path: str,
    model_path: str,
    value: str = "monetary",
    settings: ForestParams = VALUE_FOREST,
) -> JobResult:
    """Fit and save a random forest that predicts the ``value`` column, and report its test MAE in log space."""
    split = random_split(
        with_value_label(_read_repartitioned(spark, rfm_path), value), CUSTOMER_KEY
    )
    model = ValueModel.fit(split.train, split.sizes["train_rows"], settings)
    _, (test_mae,) = run_concurrently(
        lambda: model.save(model_path),
        model.predict(split.test).agg(mae("label", "prediction")).first,
    )
    return finish_job(
        "train_lifetime_value",
        model.predict(split.rows),
        **split.sizes,
        test_log_mae=test_mae,
    )


def score_lifetime_value(
    spark: SparkSession, rfm_path: str, model_path: str, scores_path: str
) -> JobResult:
    """Write each customer's RFM row with its predicted lifetime value."""
    scored_df = ValueModel.load(model_path).score(_read_repartitioned(spark, rfm_path))
    return write_job_output("score_lifetime_value", scored_df, scores_path)


def train_uplift(
    spark: SparkSession,
    exposures_path: str,
    model_path: str,
    settings: ForestParams = CONVERSION_FOREST,
) -> JobResult:
    """Fit and save one conversion random forest per experiment arm, and score the exposures with a valid outcome."""
    split = stratified_split(
        spark.read.parquet(exposures_path), EXPOSURE_KEY, "conversion", OUTCOMES
    )
    model = UpliftModel.fit(split.train, settings)
    model.save(spark, model_path)
    return finish_job(
        "train_uplift", model.score(ensure_min_partitions(split.rows)), **split.sizes
    )


def score_uplift(
    spark: SparkSession, exposures_path: str, model_path: str, scores_path: str
) -> JobResult:
    """Write each cleaned exposure with its treatment and control conversion probabilities, uplift and segment."""
    scored_df = UpliftModel.load(spark, model_path).score(
        _read_repartitioned(spark, exposures_path)
    )
    return write_job_output("score_uplift", scored_df, scores_path)


def _read_repartitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet and repartition for parallelism.

    Scoring evaluates hundreds of trees per row, so this pays off even for a table of a few megabytes.
    """
    return ensure_min_partitions(spark.read.parquet(path))
