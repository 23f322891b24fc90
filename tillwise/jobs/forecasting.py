"""Backtest, train, forecast and monitor, one step at a time or as a run that can be resumed.

Tables that a job only reads may be stored tables or ordinary Parquet. A job that uses a saved model
takes the version in service, as chosen by the retraining schedule, unless it is given another.
A job that is given ``actuals``, an earlier read of the feature table, works on those instead of the newest rows.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.jobs.runs import (
    JobResult,
    Run,
    RunJournal,
    Steps,
    finish_job,
    build_named_steps,
    write_job_output,
)
from tillwise.jobs.sales import ingest_daily_sales, refresh_features
from tillwise.jobs.store import Store
from tillwise.models.training import SALES_BOOSTING, BoostingParams
from tillwise.models.versions import (
    POOLED,
    get_forecaster_class,
    load_version,
    save_version,
    serving_version,
)
from tillwise.operators import backtests, forecasts, metric_views, monitoring
from tillwise.operators.forecasts import BASELINE_VERSION, HORIZON, LEARNED_VERSION
from tillwise.operators.merging import union_all
from tillwise.operators.profiling import approx_describe
from tillwise.scratch import materialize
from tillwise.session import run_concurrently
from tillwise.sources import files
from tillwise.sources.stored import open_feature_table, forecast_log, metric_log
from tillwise.sources.tables import write_json_records


def backtest_baseline(
    spark: SparkSession,
    features_path: str,
    metrics_path: str,
    models_path: str,
    horizon: int = HORIZON,
    run: Run | None = None,
) -> JobResult:
    """Log the baseline's error on every fold, and record the model and each series' summary as JSON."""
    run = run or Run()
    errors = backtests.baseline_fold_errors(
        open_feature_table(spark, features_path).read(), [horizon]
    )
    folds = run.stamp(materialize(errors.drop("horizon")), BASELINE_VERSION)
    folder = f"{models_path}/{BASELINE_VERSION}"
    record = {
        "model_version": BASELINE_VERSION,
        "method": "mean of the last rows",
        "rows": forecasts.BASELINE_ROWS,
    }
    files.write_json_record(spark, f"{folder}/model.json", record)
    logged, _ = run_concurrently(
        lambda: metric_log(spark, metrics_path).append(
            folds, run.batch(f"backtest.{BASELINE_VERSION}")
        ),
        lambda: write_json_records(
            metric_views.summarize_runs(folds), f"{folder}/backtest_summary"
        ),
    )
    return finish_job(
        "backtest_baseline", folds, run_id=run.run_id, logged_folds=logged
    )


def train_forecaster(
    spark: SparkSession,
    features_path: str,
    models_path: str,
    version: str = LEARNED_VERSION,
    kind: str = POOLED,
    settings: BoostingParams = SALES_BOOSTING,
) -> JobResult:
    """Fit and save a ``pooled`` or ``per_series`` forecaster on the earliest part of every series.

    Returns all rows with their side of the split, predicted by the model as reloaded.
    """
    features = open_feature_table(spark, features_path).read().drop("updated_at")
    rows = backtests.time_split(features)
    model, sizes = run_concurrently(
        lambda: get_forecaster_class(kind).fit(rows, settings),
        backtests.time_split_sizes(features).first,
    )
    record = save_version(
        spark, model, models_path, version, settings=asdict(settings), **sizes.asDict()
    )
    return finish_job(
        "train_forecaster",
        load_version(spark, models_path, version).predict(rows),
        **record,
    )


def backtest_forecaster(
    spark: SparkSession,
    features_path: str,
    metrics_path: str,
    models_path: str,
    version: str | None = None,
    horizon: int = HORIZON,
    run: Run | None = None,
) -> JobResult:
    """Log a saved model's error on every fold, and report how those errors are spread."""
    run, version = run or Run(), version or serving_version(spark, models_path)
    model = load_version(spark, models_path, version)
    errors = backtests.backtest_one_step(
        open_feature_table(spark, features_path).read(), model, horizon
    )
    folds = run.stamp(materialize(errors.drop("horizon")), version)
    logged, spread = run_concurrently(
        lambda: metric_log(spark, metrics_path).append(
            folds, run.batch(f"backtest.{version}")
        ),
        lambda: approx_describe(folds, ["mae", "mape"]).collect(),
    )
    summary = [measure.asDict() for measure in spread]
    return finish_job(
        "backtest_forecaster",
        folds,
        run_id=run.run_id,
        logged_folds=logged,
        errors=summary,
    )


def publish_forecasts(
    spark: SparkSession,
    features_path: str,
    forecasts_path: str,
    models_path: str | None = None,
    version: str | None = None,
    horizon: int = HORIZON,
    run: Run | None = None,
    *,
    actuals: DataFrame | None = None,
) -> JobResult:
    """Append every series' next days by the baseline and, given ``models_path``, by a saved model too.

    A series that has no model of its own gets only the baseline, and is counted in the report.
    """
    run = run or Run()
    version = version or serving_version(spark, models_path)
    actuals = (
        open_feature_table(spark, features_path).read() if actuals is None else actuals
    )
    made = [run.stamp(forecasts.baseline_forecast(actuals, horizon), BASELINE_VERSION)]
    if models_path:
        model = load_version(spark, models_path, version)
        learned = forecasts.recursive_forecast(actuals, model, horizon).filter(
            "yhat IS NOT NULL"
        )
        made.append(run.stamp(learned.drop("step"), version))
    log = forecast_log(spark, forecasts_path)
    batch = run.batch("forecast")
    logged = log.append(union_all(made), batch)
    published, report = log.read_batch(batch), {}
    if models_path:
        rows = Counter(dict(published.groupBy("model_version").count().collect()))
        report = {
            "model_version": version,
            "series_without_model": (rows[BASELINE_VERSION] - rows[version]) // horizon,
        }
    return finish_job(
        "publish_forecasts",
        published,
        run_id=run.run_id,
        logged_forecasts=logged,
        **report,
    )


def monitor_drift(
    spark: SparkSession,
    features_path: str,
    forecasts_path: str,
    metrics_path: str,
    version: str | None = None,
    run: Run | None = None,
    models_path: str | None = None,
    *,
    actuals: DataFrame | None = None,
) -> JobResult:
    """Measure one model's drift, and log the recent window of each series whose forecasts meet actuals."""
    run = run or Run()
    version = version or serving_version(spark, models_path)
    monitored = (
        forecast_log(spark, forecasts_path)
        .read()
        .filter(col("model_version") == version)
    )
    actuals = (
        open_feature_table(spark, features_path).read() if actuals is None else actuals
    )
    drift = materialize(monitoring.compute_drift(actuals, monitored))
    recent = drift.withColumnsRenamed({"recent_mae": "mae", "recent_mape": "mape"})
    windows = run.stamp(recent, monitoring.MONITOR_VERSION)
    logged = metric_log(spark, metrics_path).append(windows, run.batch("monitor"))
    return finish_job(
        "monitor_drift", drift, run_id=run.run_id, monitored_series=logged
    )


def compact_forecasts(
    spark: SparkSession, forecasts_path: str, current_path: str
) -> JobResult:
    """Overwrite a table of the newest forecast per series, day and model. The log stays as it is."""
    current = forecasts.get_latest_forecasts(forecast_log(spark, forecasts_path).read())
    return write_job_output("compact_forecasts", current, current_path)


def publish_run_summaries(
    spark: SparkSession, metrics_path: str, summaries_path: str
) -> JobResult:
    """Overwrite a folder of JSON records that summarise every logged backtest run per series."""
    summaries = metric_views.summarize_runs(metric_log(spark, metrics_path).read())
    return finish_job(
        "publish_run_summaries",
        write_json_records(summaries, summaries_path),
        path=summaries_path,
    )


def build_baseline_steps(
    spark: SparkSession, features_path: str, store: Store, run: Run
) -> Steps:
    """The steps that need no trained model: backtest and forecast with the baseline, then monitor."""
    return build_named_steps(
        partial(
            backtest_baseline,
            spark,
            features_path,
            store.metrics,
            store.models,
            run=run,
        ),
        partial(publish_forecasts, spark, features_path, store.forecasts, run=run),
        partial(
            monitor_drift,
            spark,
            features_path,
            store.forecasts,
            store.metrics,
            run=run,
            models_path=store.models,
        ),
    )


def run_baseline(
    spark: SparkSession, features_path: str, store_path: str, run_id: str | None = None
) -> JobResult:
    """Backtest, forecast and monitor without training. Pass the id of a stopped run to resume it."""
    store = Store.at(store_path)
    journal = RunJournal(spark, store.runs, run_id)
    reports = journal.execute(
        build_baseline_steps(spark, features_path, store, journal.run)
    )
    return _finish_with_audit(
        "run_baseline", spark, features_path, store, journal.run, reports
    )


def run_forecasting(
    spark: SparkSession,
    sales_csv: str,
    store_path: str,
    run_id: str | None = None,
    horizon: int = HORIZON,
    kind: str = POOLED,
    settings: BoostingParams = SALES_BOOSTING,
    rename: Mapping[str, str] | None = None,
) -> JobResult:
    """Run all seven steps from raw sales files to monitoring. Pass the id of a stopped run to resume it."""
    store = Store.at(store_path)
    features = store.features
    metrics = store.metrics
    models = store.models
    daily = f"{store_path}/daily_sales"
    export = f"{store_path}/daily_sales_export"
    journal = RunJournal(spark, store.runs, run_id)
    run = journal.run
    steps = build_named_steps(
        partial(ingest_daily_sales, spark, sales_csv, daily, export, rename=rename),
        partial(
            refresh_features,
            spark,
            sales_csv,
            features,
            store.staging,
            rename=rename,
            run=run,
        ),
        partial(
            backtest_baseline,
            spark,
            features,
            metrics,
            models,
            horizon=horizon,
            run=run,
        ),
        partial(
            train_forecaster, spark, features, models, kind=kind, settings=settings
        ),
        partial(
            backtest_forecaster,
            spark,
            features,
            metrics,
            models,
            horizon=horizon,
            run=run,
        ),
        partial(
            publish_forecasts,
            spark,
            features,
            store.forecasts,
            models,
            horizon=horizon,
            run=run,
        ),
        partial(
            monitor_drift,
            spark,
            features,
            store.forecasts,
            metrics,
            run=run,
            models_path=models,
        ),
    )
    return _finish_with_audit(
        "run_forecasting", spark, features, store, run, journal.execute(steps)
    )


def _finish_with_audit(
    job: str,
    spark: SparkSession,
    features_path: str,
    store: Store,
    run: Run,
    reports: dict,
) -> JobResult:
    """Finish a run with what it left in the tables for each series, read back from those tables."""
    log = forecast_log(spark, store.forecasts)
    audit = metric_views.audit_run(
        open_feature_table(spark, features_path).read(),
        metric_log(spark, store.metrics).read(),
        log.read(),
        log.read_batch(run.batch("forecast")),
        run.run_id,
    )
    return finish_job(job, audit, run_id=run.run_id, steps=reports)
