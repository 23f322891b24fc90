"""Trial runs of the forecasting jobs against copies of the stored tables in a scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tillwise.functions.dates import timestamp_ntz_literal
from tillwise.jobs import forecasting, retraining, sales
from tillwise.jobs.runs import JobResult, RunJournal, StepFailed
from tillwise.jobs.store import set_up_catalog
from tillwise.models.pooled import PooledForecaster, walk_forward_predict
from tillwise.models.training import SALES_BOOSTING, BoostingParams
from tillwise.models.versions import PER_SERIES
from tillwise.operators import backtests
from tillwise.operators.forecast_views import pivot_forecasts_by_version
from tillwise.operators.forecasts import HORIZON, LEARNED_VERSION
from tillwise.plans.inputs import STORED_TABLES, create_trial_store
from tillwise.scratch import new_scratch_path
from tillwise.session import run_concurrently, once
from tillwise.sources.tables import read_table, table_path

_PREDICTION_COLUMNS = ("series_id", "ds", "split", "y", "yhat")
_DECISION_COLUMNS = (
    "data_until",
    "trigger",
    "serving_version",
    "candidate_version",
    "candidate_error",
    "incumbent_error",
)


class _SimulatedCrash(Exception):
    """Raised to simulate a crash when testing restart recovery."""


def forecast_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the catalog tables in a new namespace, rerun the setup, and return the table statistics."""
    location = new_scratch_path(spark)
    namespace = location.rpartition("/")[2].replace("-", "_")
    source_paths = [table_path(data_dir, name) for name in STORED_TABLES]
    set_up_catalog(spark, namespace, location, *source_paths)
    return set_up_catalog(spark, namespace, location).rows


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, new_from: str = "2024-12-30"
) -> DataFrame:
    """Build features from order lines loaded before ``new_from``, apply the newer lines, and return the upserted rows."""
    lines_df = read_table(spark, data_dir, "order_lines")
    is_new = col("loaded_at") >= timestamp_ntz_literal(datetime.fromisoformat(new_from))
    scratch_path = new_scratch_path(spark)
    sales.apply_delivery(lines_df.filter(~is_new), scratch_path, "earlier", total=False)
    return sales.apply_delivery(
        lines_df.filter(is_new), scratch_path, "new", total=False
    ).rows.drop("updated_at")


def baseline_backtest(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Backtest the baseline on every series and return the fold metrics appended to the metric log."""
    store = create_trial_store(spark, data_dir, "metric_log")
    result = forecasting.backtest_baseline(
        spark, _feature_store_path(data_dir), store.metrics, store.models, horizon
    )
    return result.rows.drop("created_at")


def forecaster_train(
    spark: SparkSession, data_dir: str, settings: BoostingParams = SALES_BOOSTING
) -> DataFrame:
    """Train and save the pooled forecaster, and return its predictions for all training and validation rows."""
    result = forecasting.train_forecaster(
        spark, _feature_store_path(data_dir), new_scratch_path(spark), settings=settings
    )
    return result.rows.select(*_PREDICTION_COLUMNS)


def per_series_forecaster(
    spark: SparkSession, data_dir: str, settings: BoostingParams = SALES_BOOSTING
) -> DataFrame:
    """Train and save one forecaster per series, and return each model's predictions for all rows of its series."""
    models_dir = new_scratch_path(spark)
    result = forecasting.train_forecaster(
        spark,
        _feature_store_path(data_dir),
        models_dir,
        kind=PER_SERIES,
        settings=settings,
    )
    return result.rows.select(*_PREDICTION_COLUMNS)


def forecaster_backtest(
    spark: SparkSession, data_dir: str, settings: BoostingParams = SALES_BOOSTING
) -> DataFrame:
    """Train, reload and backtest a forecaster, and return the fold metrics appended to the metric log."""
    store = create_trial_store(spark, data_dir, "metric_log")
    forecasting.train_forecaster(
        spark, _feature_store_path(data_dir), store.models, settings=settings
    )
    result = forecasting.backtest_forecaster(
        spark, _feature_store_path(data_dir), store.metrics, store.models
    )
    return result.rows.drop("run_id", "created_at")


def forecaster_fair_backtest(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    settings: BoostingParams = SALES_BOOSTING,
) -> DataFrame:
    """Compare the trained forecaster with the baseline on holdout folds, without leaking actuals within a fold."""
    features_df = read_table(spark, data_dir, "feature_store")
    model = PooledForecaster.fit(backtests.time_split(features_df), settings)
    return backtests.compare_on_holdout(features_df, model, horizon)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    periods: int = 3,
    horizon: int = HORIZON,
    settings: BoostingParams = SALES_BOOSTING,
) -> DataFrame:
    """Predict each of the last ``periods`` periods with a forecaster trained only on earlier dates."""
    predictions_df = walk_forward_predict(
        read_table(spark, data_dir, "feature_store"), periods, horizon, settings
    )
    return predictions_df.select("series_id", "ds", "cutoff", "y", "yhat")


def batch_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    settings: BoostingParams = SALES_BOOSTING,
) -> DataFrame:
    """Publish forecasts from the baseline and a newly trained model, and return them pivoted by model version."""
    store = create_trial_store(spark, data_dir, "forecast_log")
    forecasting.train_forecaster(
        spark, _feature_store_path(data_dir), store.models, settings=settings
    )
    result = forecasting.publish_forecasts(
        spark,
        _feature_store_path(data_dir),
        store.forecasts,
        store.models,
        horizon=horizon,
    )
    return pivot_forecasts_by_version(result.rows).toDF(
        "series_id", "ds", "baseline_yhat", "model_yhat"
    )


def drift_monitor(
    spark: SparkSession, data_dir: str, version: str = LEARNED_VERSION
) -> DataFrame:
    """Compare each series' recent and older forecast errors, and log the metrics of the recent window."""
    store = create_trial_store(spark, data_dir, "metric_log")
    log_path = table_path(data_dir, "forecast_log")
    return forecasting.monitor_drift(
        spark, _feature_store_path(data_dir), log_path, store.metrics, version
    ).rows


def forecast_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest forecast per series, date and model version."""
    return forecasting.compact_forecasts(
        spark, table_path(data_dir, "forecast_log"), new_scratch_path(spark)
    ).rows


def backtest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish JSON summaries of all logged backtest runs and read them back."""
    return forecasting.publish_run_summaries(
        spark, table_path(data_dir, "metric_log"), new_scratch_path(spark)
    ).rows


def forecast_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash after a run writes its forecasts but before it records that step, then restart it twice."""
    store = create_trial_store(spark, data_dir, "forecast_log", "metric_log")
    journal = RunJournal(spark, store.runs)
    steps = forecasting.build_baseline_steps(
        spark, _feature_store_path(data_dir), store, journal.run
    )

    def publish_then_crash() -> JobResult:
        steps["publish_forecasts"]()
        raise _SimulatedCrash

    try:
        journal.execute({**steps, "publish_forecasts": publish_then_crash})
    except StepFailed as exc:
        if not isinstance(exc.__cause__, _SimulatedCrash):
            raise
    forecasting.run_baseline(
        spark, _feature_store_path(data_dir), store.root, journal.run.run_id
    )
    return forecasting.run_baseline(
        spark, _feature_store_path(data_dir), store.root, journal.run.run_id
    ).rows.selectExpr(
        "series_id",
        "baseline_folds AS backtest_rows",
        "forecast_rows",
        "baseline_yhat AS yhat",
        "monitor_rows",
        "forecast_total",
        "metric_total",
    )


def scheduled_retraining(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    settings: BoostingParams = SALES_BOOSTING,
) -> DataFrame:
    """Run two retraining cycles, before and after upserting features from the order lines.

    Returns one row per cycle and series with the retraining decision and the serving version's total forecast sales.
    The upsert and the training of the resulting candidate model run concurrently with the first cycle.
    """
    store = create_trial_store(spark, data_dir, *STORED_TABLES)

    def run_cycle(snapshot: retraining.Snapshot) -> DataFrame:
        result = retraining.retrain_if_due(
            spark, store.root, horizon, settings=settings, snapshot=snapshot
        )
        by_series = result.rows.filter(
            col("model_version") == result.report["serving_version"]
        ).groupBy("series_id")
        decision_cols = [
            lit(value).alias(name)
            for name, value in result.report.items()
            if name in _DECISION_COLUMNS
        ]
        return by_series.agg(F.sum("yhat").alias("forecast_sales")).select(
            *decision_cols, "*"
        )

    initial_snapshot = retraining.Snapshot.take(spark, store.root)

    @once
    def upsert_and_snapshot() -> retraining.Snapshot:
        sales.upsert_features(
            read_table(spark, data_dir, "order_lines"), store.features, store.staging
        )
        return retraining.Snapshot.take(spark, store.root)

    cycles_df, _ = run_concurrently(
        lambda: run_cycle(initial_snapshot).unionByName(
            run_cycle(upsert_and_snapshot())
        ),
        lambda: upsert_and_snapshot().train_ahead(initial_snapshot, settings=settings),
    )
    return cycles_df.withColumn("data_until", to_date("data_until"))


def _feature_store_path(data_dir: str) -> str:
    return table_path(data_dir, "feature_store")
