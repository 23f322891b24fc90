"""Train one boosted-tree forecaster per series at scale, storing the models as rows of a table."""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, lit, pmod

from tillwise.functions.dates import WEEKEND_DAYS
from tillwise.models import small_trees
from tillwise.models.small_trees import SmallTrees, fit_series_batch
from tillwise.models.training import SALES_BOOSTING, BoostingParams
from tillwise.operators.features import FEATURE_NAMES, LAGS, ROLLING_SIZES
from tillwise.operators.forecasts import Forecaster
from tillwise.operators.sampling import TRAIN
from tillwise.sources.buckets import read_bucketed, write_bucketed

MODELS_SCHEMA = "series_id string, train_rows bigint, valid_rows bigint, settings string, model binary"
# Series are hashed into batches of at most roughly this many rows and series, which keeps each task's arrays small.
ROWS_PER_BATCH = 5_000
SERIES_PER_BATCH = 64
_MAX_TASKS = 50_000

# Pickle this module by value so that executors only need NumPy and pandas installed, not this library.
cloudpickle.register_pickle_by_value(small_trees)


def choose_batch_count(row_count: int, series_count: int, cores: int) -> int:
    """Return a batch count that meets both size limits and is a multiple of ``cores``. It does not affect the models."""
    return cores * max(
        1,
        math.ceil(
            max(row_count / ROWS_PER_BATCH, series_count / SERIES_PER_BATCH) / cores
        ),
    )


@dataclass(frozen=True)
class PerSeriesForecaster(Forecaster):
    """A table with each series' model, settings and row counts. Series without a model get null predictions.

    The models are much larger than the rows they score, so they are bucketed by series and only the rows are shuffled.
    """

    models: DataFrame
    buckets: int

    @classmethod
    def fit(
        cls, features: DataFrame, settings: BoostingParams = SALES_BOOSTING
    ) -> "PerSeriesForecaster":
        """Fit each series on its rows whose ``split`` is ``train``. Training is lazy, so save and reload before use."""
        params = asdict(settings)
        params_json = json.dumps({**params, "l2": small_trees.L2_PENALTY})

        def fit_batch(batch_pdf: pd.DataFrame) -> pd.DataFrame:
            train_pdf = batch_pdf[batch_pdf["split"] == TRAIN].sort_values("ds")
            series = {
                series_id: (
                    series_pdf[list(FEATURE_NAMES)].to_numpy(float),
                    series_pdf["y"].to_numpy(),
                )
                for series_id, series_pdf in train_pdf.groupby("series_id")
            }
            fitted = (
                fit_series_batch(list(chunk), **params)
                for chunk in batched(series.values(), 2 * SERIES_PER_BATCH)
            )
            models = dict(zip(series, chain.from_iterable(fitted)))
            records = []
            for series_id, split_labels in batch_pdf.groupby("series_id")["split"]:
                train_rows = (split_labels == TRAIN).sum()
                model = models[series_id].to_bytes() if train_rows else None
                records.append(
                    (
                        series_id,
                        train_rows,
                        len(split_labels) - train_rows,
                        params_json,
                        model,
                    )
                )
            return pd.DataFrame(records)

        cores = features.sparkSession.sparkContext.defaultParallelism
        batch_count = choose_batch_count(
            *features.agg(count("*"), approx_count_distinct("series_id")).first(), cores
        )
        task_count = min(batch_count, _MAX_TASKS)
        # Round the batch count up to a multiple of the task count, so each task fits one bucket and writes one file.
        batch_id = pmod(
            F.hash("series_id"), task_count * math.ceil(batch_count / task_count)
        ).alias("bundle")
        batched_df = features.select(
            "series_id", "ds", "split", "y", *FEATURE_NAMES, batch_id
        )
        # This stage is CPU-heavy for its data size, so fix the partition count rather than let AQE coalesce it.
        partitioned_df = batched_df.repartitionById(task_count, "bundle")
        return cls(
            partitioned_df.groupBy("bundle").applyInPandas(fit_batch, MODELS_SCHEMA),
            task_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PerSeriesForecaster":
        """Load a saved model table."""
        return cls(*read_bucketed(spark, f"{path}/trees", MODELS_SCHEMA))

    def save(self, path: str) -> None:
        """Write the models as a bucketed Parquet table, overwriting any existing one."""
        write_bucketed(self.models, f"{path}/trees", "series_id", self.buckets)

    def predict(self, features: DataFrame) -> DataFrame:
        def predict_rows(trees: SmallTrees, pdf: pd.DataFrame) -> np.ndarray:
            return trees.predict(pdf[list(FEATURE_NAMES)].to_numpy(float))

        return self._with_result(features, "yhat", "double", predict_rows)

    def roll_forward(self, starts: DataFrame, steps: int) -> DataFrame:
        """Run all forecast steps in the task that holds the series' model, so the models are read only once."""

        def forecast_series(
            trees: SmallTrees, history: list[float], days: np.ndarray
        ) -> list[float]:
            for day in days[:steps]:
                lags = [
                    history[-lag] if len(history) >= lag else np.mean(history)
                    for lag in LAGS
                ]
                means = [np.mean(history[-size:]) for size in ROLLING_SIZES]
                weekday = day.isoweekday() % 7 + 1
                history.extend(
                    trees.predict(
                        np.array([[*lags, *means, weekday, weekday in WEEKEND_DAYS]])
                    )
                )
            return history[-steps:]

        def forecast_rows(trees: SmallTrees, pdf: pd.DataFrame) -> list[list[float]]:
            return [
                forecast_series(trees, list(history), days)
                for history, days in zip(pdf["history"], pdf["days"])
            ]

        return self._with_result(starts, "predictions", "array<double>", forecast_rows)

    def _with_result(
        self,
        df: DataFrame,
        output_col: str,
        kind: str,
        predict_fn: Callable[[SmallTrees, pd.DataFrame], object],
    ) -> DataFrame:
        """Cogroup each series' rows with its model and add the result of ``predict_fn`` as a column of type ``kind``."""

        def apply_model(
            series_pdf: pd.DataFrame, model_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            if series_pdf.empty or model_pdf.empty:
                return series_pdf.assign(**{output_col: None})
            return series_pdf.assign(
                **{
                    output_col: predict_fn(
                        SmallTrees.from_bytes(model_pdf["model"].iloc[0]), series_pdf
                    )
                }
            )

        models_df = self.models.where("model IS NOT NULL").select("series_id", "model")
        schema = df.withColumn(output_col, lit(None).cast(kind)).schema
        return (
            df.groupBy("series_id")
            .cogroup(models_df.groupBy("series_id"))
            .applyInPandas(apply_model, schema)
        )
