"""Walk-forward backtests that evaluate a forecaster on consecutive folds of each series.

Every operation is keyed by series first, so a whole backtest needs only one shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    every,
    explode,
    first,
    flatten,
    floor,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tillwise.functions.accuracy import mae, mape
from tillwise.functions.values import sum_or_zero
from tillwise.operators.features import LOOKBACK, date_ordered_window
from tillwise.operators.forecasts import BASELINE_ROWS, HORIZON, Forecaster
from tillwise.operators.sampling import TRAIN

VALID = "valid"
TRAIN_FRACTION = 0.8

# Rows reserved as history before the first fold. Series longer than LONG_SERIES_ROWS reserve more.
LONG_SERIES_ROWS = 120
LONG_SERIES_HISTORY = 60
SHORT_SERIES_HISTORY = 30


def time_split(df: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: train for the first ``floor(n * train_fraction)`` rows per series, validation for the rest."""
    position, length = _position_and_length()
    return df.withColumn(
        "split", when(position < floor(length * train_fraction), TRAIN).otherwise(VALID)
    )


def time_split_sizes(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return one row with the train and validation sizes of ``time_split``, using only series lengths."""
    length = col("count")
    train_size = floor(length * train_fraction)
    lengths = df.groupBy("series_id").count()
    return lengths.agg(
        sum_or_zero(train_size).alias("train_rows"),
        sum_or_zero(length - train_size).alias("valid_rows"),
    )


def with_folds(df: DataFrame, horizons: Sequence[int] = (HORIZON,)) -> DataFrame:
    """Replicate the rows for each ``horizon`` and split each series into folds of that many rows.

    Folds are numbered from 0; the initial history gets negative numbers. An incomplete last fold is dropped.
    """
    if min(horizons) < 1:
        raise ValueError(f"A horizon must be at least 1 row, got {min(horizons)}")
    position, length = _position_and_length()
    horizon = col("horizon")
    history_size = when(
        col("_length") > LONG_SERIES_ROWS, LONG_SERIES_HISTORY
    ).otherwise(greatest(lit(SHORT_SERIES_HISTORY), horizon + BASELINE_ROWS))
    return (
        df.withColumns({"_position": position, "_length": length})
        .withColumn("horizon", explode(lit(sorted(set(horizons)))))
        .withColumn(
            "fold", floor((col("_position") - history_size) / horizon).cast("int")
        )
        .filter(col("fold") < floor((col("_length") - history_size) / horizon))
        .drop("_position", "_length")
    )


def compute_fold_errors(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each fold's date range, and its MAE and MAPE from ``y`` and ``yhat``."""
    folds = predictions.filter("fold >= 0").groupBy("series_id", "horizon", "fold")
    return folds.agg(
        F.min("ds").alias("window_start"),
        F.max("ds").alias("window_end"),
        *extra_aggs,
        mae().alias("mae"),
        mape().alias("mape"),
    )


def baseline_fold_errors(
    actuals: DataFrame, horizons: Sequence[int] = (HORIZON,)
) -> DataFrame:
    """Backtest the baseline, which predicts the trailing mean at the start of a fold for all of its rows."""
    recent_mean = avg("y").over(date_ordered_window().rowsBetween(-BASELINE_ROWS, -1))
    folds = with_folds(
        actuals.select("series_id", "ds", "y", recent_mean.alias("recent_mean")),
        horizons,
    )
    mean_at_fold_start = first("recent_mean").over(
        date_ordered_window(["series_id", "horizon", "fold"])
    )
    return compute_fold_errors(folds.withColumn("yhat", mean_at_fold_start))


def backtest_one_step(
    features: DataFrame, model: Forecaster, horizon: int = HORIZON
) -> DataFrame:
    """Backtest one-step-ahead predictions on observed features, flagging folds in the training split.

    The model uses the previous actual and was trained on the ``in_sample`` folds, so its errors are
    optimistic relative to the baseline's. ``compare_on_holdout`` removes both sources of bias.
    """
    folds = with_folds(time_split(features), [horizon])
    return compute_fold_errors(
        model.predict(folds), every(col("split") == TRAIN).alias("in_sample")
    )


def backtest_recursive(
    actuals: DataFrame,
    model: Forecaster,
    horizon: int = HORIZON,
    train_fraction: float = 0.0,
) -> DataFrame:
    """Backtest recursive forecasts, feeding the model its own predictions instead of the fold's actuals.

    Folds that overlap the earliest ``train_fraction`` of their series are excluded.
    """
    folds = (
        with_folds(time_split(actuals, train_fraction), [horizon])
        .groupBy("series_id", "horizon", "fold")
        .agg(
            sort_array(collect_list(struct("ds", "y"))).alias("rows"),
            every(col("split") == VALID).alias("is_unseen"),
        )
    )
    lookback_window = (
        Window.partitionBy("series_id")
        .orderBy("fold")
        .rowsBetween(-math.ceil(LOOKBACK / horizon), -1)
    )
    forecast_origins = folds.withColumns(
        {
            "history": flatten(collect_list("rows.y").over(lookback_window)),
            "days": col("rows.ds"),
        }
    ).filter("fold >= 0 AND is_unseen")
    predictions = model.roll_forward(forecast_origins, horizon).selectExpr(
        "series_id",
        "horizon",
        "fold",
        "inline(arrays_zip(days, rows.y, predictions)) AS (ds, y, yhat)",
    )
    return compute_fold_errors(predictions)


def compare_on_holdout(
    actuals: DataFrame, model: Forecaster, horizon: int = HORIZON
) -> DataFrame:
    """Compare baseline and model MAE per series on the folds in the validation split of ``time_split``."""
    join_keys = ["series_id", "fold"]
    model_errors = backtest_recursive(
        actuals, model, horizon, TRAIN_FRACTION
    ).selectExpr(*join_keys, "mae AS model_mae")
    folds = baseline_fold_errors(actuals, [horizon]).join(model_errors, join_keys)
    return folds.groupBy("series_id").agg(
        count("*").alias("n_windows"),
        avg("mae").alias("baseline_mae"),
        avg("model_mae").alias("model_mae"),
    )


def _position_and_length() -> tuple[Column, Column]:
    series_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return row_number().over(date_ordered_window()) - 1, count("*").over(series_window)
