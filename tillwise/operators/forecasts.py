"""Generate forecasts for all series, each starting after its last observed date."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    sort_array,
    struct,
)

from tillwise.functions.dates import future_dates
from tillwise.operators.features import LOOKBACK, features_from_history
from tillwise.operators.ranking import top_n_per_group
from tillwise.scratch import materialize

# The model_version values logged for the two standard models.
BASELINE_VERSION = "baseline_v1"
LEARNED_VERSION = "xgb_v1"
STANDARD_VERSIONS = (BASELINE_VERSION, LEARNED_VERSION)

HORIZON = 14
BASELINE_ROWS = 7


class Forecaster(ABC):
    """Base class for one-step-ahead models that use lag, rolling and calendar features."""

    steps_per_checkpoint: ClassVar[int] = 14

    @abstractmethod
    def predict(self, features: DataFrame) -> DataFrame:
        """Add the prediction column ``yhat``."""

    def roll_forward(self, initial_state: DataFrame, steps: int) -> DataFrame:
        """Predict the first ``steps`` dates in each row's ``days``, appending each prediction to ``history``.

        The results are added as the array column ``predictions``. The loop iterates over steps and needs no shuffle.
        """
        features = features_from_history("history", "_day")
        updated_history = array_append("history", col("yhat")).alias("history")
        passthrough_cols = [name for name in initial_state.columns if name != "history"]
        state = initial_state
        for step in range(steps):
            if step and step % self.steps_per_checkpoint == 0:
                state = materialize(state)
            next_day = state.selectExpr("*", f"days[{step}] AS _day").withColumns(
                features
            )
            state = self.predict(next_day).select(*passthrough_cols, updated_history)
        return state.withColumn("predictions", F.slice("history", -steps, steps))


def baseline_forecast(
    actuals: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Forecast the next ``horizon`` days as the mean of each series' last seven rows."""
    recent_means = _group_latest_rows(actuals, keys, BASELINE_ROWS).agg(
        F.max("ds").alias("last_ds"), avg("y").alias("yhat")
    )
    return recent_means.select(
        *keys, explode(future_dates("last_ds", horizon)).alias("ds"), "yhat"
    )


def collect_recent_history(actuals: DataFrame) -> DataFrame:
    """Return one row per series with ``last_ds`` and a ``history`` array of its last ``LOOKBACK`` values."""
    recent = _group_latest_rows(actuals, ["series_id"], LOOKBACK).agg(
        F.max("ds").alias("last_ds"),
        sort_array(collect_list(struct("ds", "y"))).alias("rows"),
    )
    return recent.selectExpr("series_id", "last_ds", "rows.y AS history")


def build_next_step_features(actuals: DataFrame) -> DataFrame:
    """Build the feature row for the day after each series' last observation."""
    next_day = collect_recent_history(actuals).selectExpr(
        "series_id", "date_add(last_ds, 1) AS ds", "history"
    )
    return next_day.withColumns(features_from_history("history", "ds")).drop("history")


def recursive_forecast(
    actuals: DataFrame, model: Forecaster, horizon: int = HORIZON
) -> DataFrame:
    """Forecast one day at a time, feeding each unclipped prediction back as history; ``step`` is 1-based."""
    initial_state = (
        collect_recent_history(actuals)
        .withColumn("days", future_dates("last_ds", horizon))
        .drop("last_ds")
    )
    return model.roll_forward(initial_state, horizon).selectExpr(
        "series_id",
        f"inline_outer(arrays_zip(sequence(1, {horizon}), days, predictions)) AS (step, ds, yhat)",
    )


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest forecast per series, date and model, breaking ties by the highest ``yhat``."""
    keys = ["series_id", "ds", "model_version"]
    latest = forecast_log.groupBy(*keys).agg(
        F.max(struct("created_at", "yhat")).alias("newest"),
        count("*").alias("logged_rows"),
    )
    return latest.select(*keys, "newest.yhat", "newest.created_at", "logged_rows")


def _group_latest_rows(actuals: DataFrame, keys: Sequence[str], n: int):
    return top_n_per_group(
        actuals.select(*keys, "ds", "y"), keys, [desc("ds")], n
    ).groupBy(*keys)
