"""Build the ranked master table and the target list, from score files or end to end from raw data."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tillwise.jobs import customer_data, customer_models
from tillwise.jobs.runs import JobResult, RunJournal, finish_job, build_named_steps
from tillwise.models.encoding import MAX_INPUTS
from tillwise.models.training import (
    CHURN_BOOSTING,
    CONVERSION_FOREST,
    VALUE_FOREST,
    BoostingParams,
    ForestParams,
)
from tillwise.operators import campaigns, customers
from tillwise.operators.campaigns import TOP_PERCENT
from tillwise.operators.customers import USER_KEY
from tillwise.operators.experiment import EXPOSURE_KEY
from tillwise.operators.sampling import SEED
from tillwise.operators.subscribers import CUSTOMER_KEY
from tillwise.session import run_concurrently, map_concurrently
from tillwise.sources.csv_files import write_csv
from tillwise.sources.tables import write_table

PREVIEW_ROWS = 200


def build_master(
    spark: SparkSession,
    churn_path: str,
    clv_path: str,
    uplift_path: str,
    master_path: str,
    key: str = USER_KEY,
    top_pct: float = TOP_PERCENT,
) -> JobResult:
    """Join three score tables on ``key``, rank all users and estimate the outcome of targeting the top ones."""
    score_dfs = _read_parquet_tables(spark, churn_path, clv_path, uplift_path)
    return _write_master(
        "build_master",
        customers.join_scores(*score_dfs, key),
        master_path,
        key,
        top_pct,
    )


def build_aligned_master(
    spark: SparkSession,
    churn_path: str,
    clv_path: str,
    uplift_path: str,
    master_path: str,
    seed: int = SEED,
    top_pct: float = TOP_PERCENT,
) -> JobResult:
    """Rank synthetic users built by randomly sampling three score tables that cover different populations."""
    score_dfs = _read_parquet_tables(spark, churn_path, clv_path, uplift_path)
    scores = customers.align_scores(*score_dfs, seed=seed)
    return _write_master("build_aligned_master", scores, master_path, USER_KEY, top_pct)


def rank_customers(
    spark: SparkSession,
    churn_path: str,
    clv_path: str,
    uplift_path: str,
    master_path: str,
    top_pct: float = TOP_PERCENT,
) -> JobResult:
    """Rank subscribers that have a dated purchase and an exposure, averaging uplift over each one's exposures."""
    churn, clv, exposures = _read_parquet_tables(
        spark, churn_path, clv_path, uplift_path
    )
    uplift = exposures.groupBy(CUSTOMER_KEY).agg(avg("uplift").alias("uplift"))
    scores = customers.join_scores(
        churn, clv.filter("recency IS NOT NULL"), uplift, CUSTOMER_KEY
    )
    return _write_master("rank_customers", scores, master_path, CUSTOMER_KEY, top_pct)


def export_targets(
    spark: SparkSession,
    master_path: str,
    list_path: str,
    preview_path: str,
    top_pct: float = TOP_PERCENT,
    segments: Sequence[str] = (),
    key: str = USER_KEY,
) -> JobResult:
    """Export a campaign's full target list as CSV in rank order, along with a preview of its first rows."""
    master, warnings = customers.normalize_master(spark.read.parquet(master_path), key)
    targets = campaigns.select_targets(master, top_pct, segments, key)
    target_list = campaigns.build_target_list(master, targets, key)
    exported_df, _ = run_concurrently(
        lambda: write_csv(target_list, list_path),
        lambda: write_csv(target_list.limit(PREVIEW_ROWS), preview_path),
    )
    return finish_job(
        "export_targets",
        exported_df,
        n_total=targets.total,
        n_targeted=targets.taken,
        warnings=warnings,
    )


def run_targeting(
    spark: SparkSession,
    subscribers_csv: str,
    invoices_csv: str,
    exposures_csv: str,
    store_path: str,
    run_id: str | None = None,
    top_pct: float = TOP_PERCENT,
    churn: BoostingParams = CHURN_BOOSTING,
    value: ForestParams = VALUE_FOREST,
    uplift: ForestParams = CONVERSION_FOREST,
    rename: Mapping[str, str] | None = None,
    id_type: str = customer_data.ID_TYPE,
    one_line_exposures: bool = False,
    max_inputs: int = MAX_INPUTS,
) -> JobResult:
    """Clean, train, score and rank from the three raw files. Pass the id of an interrupted run to resume it.

    The churn, lifetime value and uplift branches are independent, so they run concurrently.
    """
    subscribers, rfm, exposures = (
        f"{store_path}/clean/{name}" for name in ("subscribers", "rfm", "exposures")
    )
    model_paths = {
        name: f"{store_path}/models/{name}" for name in customers.FEED_SCORE_COLUMNS
    }
    score_paths = {
        name: f"{store_path}/scores/{name}" for name in customers.FEED_SCORE_COLUMNS
    }
    master = f"{store_path}/master"
    read_options = {
        "keys": (EXPOSURE_KEY, CUSTOMER_KEY),
        "one_line_records": one_line_exposures,
    }
    branches = [
        build_named_steps(
            partial(
                customer_data.store_clean_subscribers,
                spark,
                subscribers_csv,
                subscribers,
                rename,
                id_type,
            ),
            partial(
                customer_models.train_churn,
                spark,
                subscribers,
                model_paths["churn"],
                churn,
                max_inputs,
            ),
            partial(
                customer_models.score_churn,
                spark,
                subscribers,
                model_paths["churn"],
                score_paths["churn"],
            ),
        ),
        build_named_steps(
            partial(customer_data.store_rfm, spark, invoices_csv, rfm, rename, id_type),
            partial(
                customer_models.train_lifetime_value,
                spark,
                rfm,
                model_paths["clv"],
                settings=value,
            ),
            partial(
                customer_models.score_lifetime_value,
                spark,
                rfm,
                model_paths["clv"],
                score_paths["clv"],
            ),
        ),
        build_named_steps(
            partial(
                customer_data.store_clean_exposures,
                spark,
                exposures_csv,
                exposures,
                rename,
                id_type,
                **read_options,
            ),
            partial(
                customer_models.train_uplift,
                spark,
                exposures,
                model_paths["uplift"],
                settings=uplift,
            ),
            partial(
                customer_models.score_uplift,
                spark,
                exposures,
                model_paths["uplift"],
                score_paths["uplift"],
            ),
        ),
    ]
    journal = RunJournal(spark, f"{store_path}/runs", run_id)
    reports = {}
    for branch_reports in map_concurrently(journal.execute, branches):
        reports |= branch_reports
    reports |= journal.execute(
        build_named_steps(
            partial(rank_customers, spark, *score_paths.values(), master, top_pct)
        )
    )
    is_targeted = col("target_rank") <= reports["rank_customers"]["n_targeted"]
    ranked_df = spark.read.parquet(master).withColumn("targeted", is_targeted)
    return finish_job(
        "run_targeting", ranked_df, run_id=journal.run.run_id, steps=reports
    )


def _read_parquet_tables(spark: SparkSession, *paths: str) -> list[DataFrame]:
    return map_concurrently(lambda path: spark.read.parquet(path), paths)


def _write_master(
    job_name: str, scores: DataFrame, master_path: str, key: str, top_pct: float
) -> JobResult:
    master = write_table(customers.rank_users(scores, key), master_path)
    outcome = campaigns.estimate_campaign_outcome(
        master, campaigns.select_targets_by_rank(master.count(), top_pct)
    )
    return finish_job(job_name, master, **outcome.first().asDict())
