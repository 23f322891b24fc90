"""Lag, rolling and calendar features for daily time series.

Lags and means count rows, not days: date gaps are not filled. A series has at most one row per day, so
window partition size is bounded by the date range, regardless of the number of source line items.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    isnull,
    least,
    lit,
    negative,
    try_element_at,
)

from tillwise.functions.dates import calendar_features
from tillwise.functions.values import ColumnOrName

LAGS = (1, 7)
ROLLING_SIZES = (7, 28)
FEATURE_NAMES = ("lag_1", "lag_7", "roll7_mean", "roll28_mean", "dow", "is_weekend")
# Maximum number of preceding rows that any feature depends on.
LOOKBACK = max(*LAGS, *ROLLING_SIZES)


def date_ordered_window(partition_cols: Sequence[str] = ("series_id",)) -> WindowSpec:
    """Return a window partitioned by ``partition_cols`` and ordered by date."""
    return Window.partitionBy(*partition_cols).orderBy("ds")


def lag_features(lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """Return one lagged ``y`` column per row offset in ``lags``."""
    return {f"lag_{lag}": F.lag("y", lag).over(date_ordered_window()) for lag in lags}


def rolling_means(window_sizes: Sequence[int] = ROLLING_SIZES) -> dict[str, Column]:
    """Return one trailing mean of ``y`` per window size, excluding the current row to avoid target leakage."""
    return {
        f"roll{size}_mean": avg("y").over(date_ordered_window().rowsBetween(-size, -1))
        for size in window_sizes
    }


def build_series_features(daily: DataFrame) -> DataFrame:
    """Add all features, plus ``is_warmup`` to flag the first rows of a series, whose longest lag is null."""
    features = daily.withColumns(
        {**lag_features(), **rolling_means(), **calendar_features("ds")}
    )
    return features.withColumn("is_warmup", isnull(f"lag_{max(LAGS)}"))


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop the warm-up rows, whose features are incomplete."""
    return features.filter("NOT is_warmup").drop("is_warmup")


def recompute_affected_features(daily: DataFrame, changed_days: DataFrame) -> DataFrame:
    """Recompute features for each new or changed day and the ``LOOKBACK`` rows that follow it.

    ``daily`` already includes the changes; ``changed_days`` has one row per changed series and day.
    """
    changed = changed_days.select("series_id", "ds", lit(True).alias("is_changed"))
    affected_series = daily.join(changed, "series_id", "left_semi").join(
        changed, ["series_id", "ds"], "left"
    )
    is_affected = F.max("is_changed").over(
        date_ordered_window().rowsBetween(-LOOKBACK, 0)
    )
    features = build_series_features(affected_series).withColumn(
        "is_reached", is_affected
    )
    return drop_warmup(features.filter("is_reached")).select(
        "series_id", "ds", "y", *FEATURE_NAMES
    )


def features_from_history(
    history: ColumnOrName, day: ColumnOrName
) -> dict[str, Column]:
    """Build the features for ``day`` from a non-empty array of preceding values, oldest first.

    A lag longer than the history falls back to the history's mean.
    """
    lags = {
        f"lag_{lag}": coalesce(
            try_element_at(history, lit(-lag)), _mean_of_last(history, lag)
        )
        for lag in LAGS
    }
    means = {f"roll{size}_mean": _mean_of_last(history, size) for size in ROLLING_SIZES}
    return {**lags, **means, **calendar_features(day)}


def _mean_of_last(values: ColumnOrName, count: int) -> Column:
    tail_size = least(F.size(values), lit(count))
    tail = F.slice(values, negative(tail_size), tail_size)
    return aggregate(tail, lit(0.0), lambda acc, x: acc + x) / tail_size
