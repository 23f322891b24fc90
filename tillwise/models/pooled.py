"""A single boosted-tree sales forecaster trained across all series."""

from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    transform,
)

from tillwise.functions.dates import calendar_features
from tillwise.models import stepping
from tillwise.models.boosting import fit_boosted_trees
from tillwise.models.ensembles import (
    build_training_examples,
    feature_array,
    load_trees,
    choose_partition_count,
    save_trees,
    score,
)
from tillwise.models.histograms import Ensemble
from tillwise.models.stepping import LEVEL_DIVISORS, predict_recursively
from tillwise.models.training import SALES_BOOSTING, BoostingParams
from tillwise.operators.features import LOOKBACK, date_ordered_window
from tillwise.operators.forecasts import Forecaster
from tillwise.operators.merging import union_all
from tillwise.operators.sampling import TRAIN
from tillwise.scratch import cached
from tillwise.session import map_concurrently
from tillwise.sources import files

# A series is considered dormant below this fraction of typical daily sales.
_MIN_LEVEL_FRACTION = 0.005

# Pickle this module by value so that it ships with the tasks, like the tree code.
cloudpickle.register_pickle_by_value(stepping)


@dataclass(frozen=True)
class PooledForecaster(Forecaster):
    """Squared-error boosted trees whose sales features and target are normalized by each series' recent level.

    Trees cannot distinguish values beyond their last split. Unscaled, the company total would share a
    leaf with the largest stores; normalized, series of any size contribute to the same learned patterns.

    Rows are weighted so that the loss is the squared error of ``y`` itself, scaled by its series' mean magnitude. The
    day a dormant store reopens therefore counts the same as any other error of that size. Levels are floored at
    ``least_level``, which is learned from the training rows and lets the trees identify dormant series.
    """

    trees: Ensemble
    least_level: float

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        settings: BoostingParams = SALES_BOOSTING,
        fits_at_once: int = 1,
    ) -> "PooledForecaster":
        """Train a model to predict ``y``, using only the training rows if there is a ``split`` column.

        ``fits_at_once`` is the number of concurrent fits sharing the cores. It does not affect the model.
        """
        if "split" in features.columns:
            features = features.filter(col("split") == TRAIN)
        row_count, geometric_mean = features.selectExpr(
            "count(*)", "exp(avg(ln(nullifzero(abs(y)))))"
        ).first()
        if not row_count:
            raise ValueError("There are no feature rows to train the forecaster on")
        # Round to two significant digits so that floating-point summation order does not affect the model.
        min_level = float(f"{_MIN_LEVEL_FRACTION * (geometric_mean or 1):.2g}")
        series_window = date_ordered_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        series_scale = avg(greatest(F.abs("y"), "_level")).over(series_window)
        level = col("_level")
        columns = {
            "inputs": _scaled_inputs(),
            "label": col("y") / level,
            "weight": (level / series_scale) ** 2,
        }
        with cached(
            build_training_examples(
                _with_level(features, min_level), ["series_id", "ds"], **columns
            )
        ) as train_df:
            coalesced_df = train_df.coalesce(
                choose_partition_count(train_df, row_count, fits_at_once)
            )
            return cls(
                fit_boosted_trees(
                    coalesced_df, row_count, settings, fits_at_once=fits_at_once
                ),
                min_level,
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledForecaster":
        """Load a saved model."""
        trees = load_trees(spark, f"{path}/trees.npz")
        return cls(trees, **files.read_json_record(spark, f"{path}/level.json"))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing one."""
        save_trees(SparkSession.active(), self.trees, f"{path}/trees.npz")
        files.write_json_record(
            SparkSession.active(),
            f"{path}/level.json",
            {"least_level": self.least_level},
        )

    def predict(self, features: DataFrame) -> DataFrame:
        yhat = score(self.trees, _scaled_inputs()) * col("_level")
        return (
            _with_level(features, self.least_level)
            .select("*", yhat.alias("yhat"))
            .drop("_level")
        )

    def roll_forward(self, starts: DataFrame, steps: int) -> DataFrame:
        """Run all forecast steps in a single pass over the rows, without materializing intermediate results."""
        trees, min_level = self.trees, self.least_level

        def forecast_batch(histories: pa.Array, calendars: pa.Array) -> pa.Array:
            return predict_recursively(trees, min_level, histories, calendars, steps)

        def build_calendar_array(step: Column) -> Column:
            return feature_array(
                value.cast("int")
                for value in calendar_features(col("days")[step]).values()
            )

        history_length = least(size("history"), lit(LOOKBACK))
        recent_history = F.slice("history", -history_length, history_length).cast(
            "array<double>"
        )
        calendar_arrays = transform(
            sequence(lit(0), lit(steps - 1)), build_calendar_array
        )
        return starts.withColumn(
            "predictions",
            arrow_udf(forecast_batch, "array<double>")(recent_history, calendar_arrays),
        )


def walk_forward_predict(
    features: DataFrame,
    periods: int,
    horizon: int,
    settings: BoostingParams = SALES_BOOSTING,
) -> DataFrame:
    """Backtest the last ``periods`` windows of ``horizon`` days, each with a model trained only on earlier data.

    The ``cutoff`` column is the last training date of each row's model, so no future data leaks into a prediction.
    """
    (last_day,) = features.agg(F.max("ds")).first()
    if last_day is None:
        raise ValueError("There are no feature rows to backtest on")
    day = col("ds")

    def predict_fold(cutoff: date) -> DataFrame:
        model = PooledForecaster.fit(
            features.filter(day <= cutoff), settings, fits_at_once=periods
        )
        test_df = features.filter(
            (day > cutoff) & (day <= cutoff + timedelta(days=horizon))
        )
        return model.predict(test_df).withColumn("cutoff", lit(cutoff))

    cutoffs = [
        last_day - timedelta(days=horizon * offset) for offset in range(periods, 0, -1)
    ]
    return union_all(map_concurrently(predict_fold, cutoffs))


def _with_level(features: DataFrame, min_level: float) -> DataFrame:
    magnitudes = [F.abs(name) / divisor for name, divisor in LEVEL_DIVISORS.items()]
    return features.withColumn("_level", greatest(*magnitudes, lit(min_level)))


def _scaled_inputs() -> Column:
    return feature_array(
        [
            *[expr(f"{name} / _level") for name in LEVEL_DIVISORS],
            "dow",
            expr("int(is_weekend)"),
        ]
    )
