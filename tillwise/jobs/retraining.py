"""Retrain the forecaster on new sales or drift, and serve the version with the lower holdout error.

Call ``retrain_if_due`` after every feature refresh, from any scheduler. Each data snapshot gets one
decision, stored as ``<store>/models/decisions/<number>.json``; together these files form the model's history.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from functools import cached_property, partial, reduce
from operator import xor
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    expr,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tillwise.functions.accuracy import absolute_error, mae, mape
from tillwise.jobs.forecasting import monitor_drift, publish_forecasts
from tillwise.jobs.runs import JobResult, Run, finish_job
from tillwise.jobs.store import Store
from tillwise.models.pooled import PooledForecaster
from tillwise.models.training import SALES_BOOSTING, BoostingParams
from tillwise.models.versions import (
    load_version,
    newest_decision,
    record_decision,
    save_version,
    load_version_metadata,
)
from tillwise.operators.forecasts import HORIZON
from tillwise.operators.merging import union_all
from tillwise.scratch import materialize
from tillwise.session import once
from tillwise.sources.stored import open_feature_table, metric_log

# Errors below this fraction of sales are treated as floating-point noise.
_ERROR_EPSILON = 1e-9


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retrain after ``new_days`` of sales, or sooner if ``drifting_share`` of the series exceed ``drift_ratio``.

    Late-arriving and corrected sales count toward ``new_days`` in proportion to their amount. Drift is detected from
    logged forecasts once a version has enough of them. Until then, after at least ``min_live_days``, the serving
    model's error since the last training is compared with its error on that training's holdout period.
    """

    new_days: int = 7
    drift_ratio: float = 1.5
    drifting_share: float = 0.2
    holdout_days: int = 14
    min_live_days: int = 3


@dataclass(frozen=True)
class RetrainingDecision:
    """The decision for one data snapshot. Errors are MAE relative to mean daily sales, averaged across series."""

    number: int
    data_until: str
    data_checksum: int
    trigger: str
    serving_version: str
    newest_version: str
    candidate_version: str | None = None
    candidate_error: float | None = None
    incumbent_error: float | None = None


DEFAULT_POLICY = RetrainingPolicy()


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the feature table. ``turnover`` holds daily absolute sales summed over all series.

    Later refreshes do not affect it, so they and the next candidate's training can overlap with its retraining cycle.
    """

    features: DataFrame
    turnover: dict[str, float]
    checksum: int
    _fits: dict[tuple[date, BoostingParams], Callable[[], PooledForecaster]] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def take(cls, spark: SparkSession, store_path: str) -> "Snapshot":
        """Take a snapshot of the currently committed features."""
        path = Store.at(store_path).features
        features = open_feature_table(spark, path).read()
        agg_exprs = expr("sum(abs(y))"), expr("bit_xor(xxhash64(series_id, ds, y))")
        rows = features.groupBy("ds").agg(*agg_exprs).collect()
        if not rows:
            raise ValueError(f"There are no features in {path}")
        return cls(
            features,
            {str(day): amount for day, amount, _ in rows},
            reduce(xor, [digest for *_, digest in rows]),
        )

    @property
    def last_day(self) -> date:
        """The latest date across all series."""
        return date.fromisoformat(max(self.turnover))

    def cutoff(self, policy: RetrainingPolicy) -> date:
        """Return the last date in a candidate's training data. Later dates form the holdout set."""
        return self.last_day - timedelta(days=policy.holdout_days)

    def has_new_sales(
        self, previous: dict[str, float], policy: RetrainingPolicy
    ) -> bool:
        """Return whether enough sales were added or restated since the ``previous`` turnover to retrain."""
        watermark = max(previous)
        restated = sum(
            abs(amount - previous.get(day, 0))
            for day, amount in self.turnover.items()
            if day <= watermark
        )
        new_days = (self.last_day - date.fromisoformat(watermark)).days
        return new_days + restated / (fmean(previous.values()) or 1) >= policy.new_days

    def candidate(
        self, policy: RetrainingPolicy, settings: BoostingParams
    ) -> PooledForecaster:
        """Return this snapshot's candidate model, memoized so that concurrent callers train it only once."""
        cutoff = self.cutoff(policy)
        fit = partial(
            PooledForecaster.fit, self.features.filter(col("ds") <= cutoff), settings
        )
        return self._fits.setdefault((cutoff, settings), once(fit))()

    def train_ahead(
        self,
        previous: "Snapshot",
        policy: RetrainingPolicy = DEFAULT_POLICY,
        settings: BoostingParams = SALES_BOOSTING,
    ) -> None:
        """Train the candidate in advance if there are enough new sales since the ``previous`` snapshot."""
        if self.has_new_sales(previous.turnover, policy):
            self.candidate(policy, settings)


def get_latest_decision(
    spark: SparkSession, store_path: str
) -> RetrainingDecision | None:
    """Return the latest retraining decision, which identifies the serving version, or None if there is none."""
    record = newest_decision(spark, Store.at(store_path).models)
    return RetrainingDecision(**record) if record else None


def retrain_if_due(
    spark: SparkSession,
    store_path: str,
    horizon: int = HORIZON,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    settings: BoostingParams = SALES_BOOSTING,
    *,
    snapshot: Snapshot | None = None,
) -> JobResult:
    """Retrain if the policy requires it, then forecast with the best version. Idempotent while sales are unchanged.

    If given, ``snapshot`` is used instead of the current data. Calls must run sequentially, in snapshot order.
    """
    store = Store.at(store_path)
    state = snapshot or Snapshot.take(spark, store_path)
    decision = get_latest_decision(spark, store_path)
    if decision is None or decision.data_checksum != state.checksum:
        decision = _RetrainingCycle(store, state, policy, decision).decide(settings)
        record_decision(spark, store.models, asdict(decision))
    paths = (store.features, store.forecasts, store.models)
    run = _run_for_decision(decision.number)
    publish_result = publish_forecasts(
        spark, *paths, horizon=horizon, run=run, actuals=state.features
    )
    return finish_job("retrain_if_due", publish_result.rows, **asdict(decision))


@dataclass(frozen=True)
class _RetrainingCycle:
    """A single evaluation of the retraining policy against a changed snapshot."""

    store: Store
    state: Snapshot
    policy: RetrainingPolicy
    previous: RetrainingDecision | None

    @property
    def features(self) -> DataFrame:
        return self.state.features

    def decide(self, settings: BoostingParams) -> RetrainingDecision:
        spark = self.features.sparkSession
        previous = self.previous
        state = self.state
        number = previous.number + 1 if previous else 1
        trigger = (
            self._trigger(_run_for_decision(number)) if previous else "first_model"
        )
        make_decision = partial(
            RetrainingDecision, number, str(state.last_day), state.checksum, trigger
        )
        if trigger == "none":
            return make_decision(previous.serving_version, previous.newest_version)

        cutoff = state.cutoff(self.policy)
        is_holdout = col("ds") > cutoff
        candidate = f"xgb_{state.last_day:%Y%m%d}"
        if previous and previous.newest_version >= candidate:
            candidate += f"_{number}"
        models = {candidate: state.candidate(self.policy, settings)}
        metadata = {
            "settings": asdict(settings),
            "trained_until": cutoff,
            "turnover": state.turnover,
        }
        save_version(spark, models[candidate], self.store.models, candidate, **metadata)
        incumbent = previous.serving_version if previous else None
        if incumbent:
            models[incumbent] = self._incumbent
        errors = _compare_models(
            self.features.filter(is_holdout),
            models,
            self.store,
            _run_for_decision(number),
        )
        best_version = (
            incumbent
            if incumbent and errors[incumbent] <= errors[candidate]
            else candidate
        )
        return make_decision(
            best_version, candidate, candidate, errors[candidate], errors.get(incumbent)
        )

    @cached_property
    def _incumbent(self) -> PooledForecaster:
        return load_version(
            self.features.sparkSession, self.store.models, self.previous.serving_version
        )

    def _trigger(self, run: Run) -> str:
        """Return the retraining trigger: ``drift``, ``new_sales`` or ``none``."""
        spark = self.features.sparkSession
        store = self.store
        policy = self.policy
        previous = load_version_metadata(
            spark, store.models, self.previous.newest_version
        )["turnover"]
        paths = (store.features, store.forecasts, store.metrics)
        serving_version = self.previous.serving_version
        drift = monitor_drift(
            spark, *paths, serving_version, run, actuals=self.features
        )
        if self._is_common(
            drift.rows, col("mae_drift_ratio") > policy.drift_ratio
        ) or self._errs_more(max(previous)):
            return "drift"
        return "new_sales" if self.state.has_new_sales(previous, policy) else "none"

    def _errs_more(self, watermark: str) -> bool:
        """Return whether enough series have a higher error after ``watermark`` than in the holdout period.

        Short windows are noisy, so a series counts only if its increase also exceeds two standard errors.
        """
        day = col("ds")
        since = lit(watermark).cast("date")
        scored_df = self._incumbent.predict(
            self.features.filter(day > date_sub(since, self.policy.holdout_days))
        )
        live = when(day > since, absolute_error())
        holdout = when(day <= since, absolute_error())
        std_error = stddev_samp(holdout) * sqrt(
            try_divide(count("*"), count(live) * count(holdout))
        )
        delta = avg(live) - avg(holdout)
        tolerance = (self.policy.drift_ratio - 1) * avg(holdout)
        threshold = greatest(tolerance, 2 * std_error, _ERROR_EPSILON * avg(F.abs("y")))
        stats = scored_df.groupBy("series_id").agg(
            count(live).alias("days"), (delta > threshold).alias("is_worse")
        )
        return self._is_common(
            stats.filter(col("days") >= self.policy.min_live_days), col("is_worse")
        )

    def _is_common(self, series_df: DataFrame, is_drifting: Column) -> bool:
        (share,) = series_df.agg(avg(is_drifting.cast("int"))).first()
        return share is not None and share >= self.policy.drifting_share


def _run_for_decision(decision_number: int) -> Run:
    return Run(f"retraining-{decision_number}")


def _compare_models(
    holdout: DataFrame, models: dict[str, PooledForecaster], store: Store, run: Run
) -> dict[str, float]:
    """Log per-series errors on a holdout set unseen by all versions, and return each version's mean normalized MAE."""
    predictions = union_all(
        run.stamp(model.predict(holdout), version) for version, model in models.items()
    )
    window_metrics = materialize(
        predictions.groupBy("run_id", "created_at", "model_version", "series_id").agg(
            F.min("ds").alias("window_start"),
            F.max("ds").alias("window_end"),
            mae().alias("mae"),
            mape().alias("mape"),
            expr("coalesce(nullifzero(avg(abs(y))), 1D) AS daily_sales"),
        )
    )
    metric_log(holdout.sparkSession, store.metrics).append(
        window_metrics, run.batch("holdout")
    )
    return dict(
        window_metrics.groupBy("model_version")
        .agg(expr("avg(mae / daily_sales)"))
        .collect()
    )
