"""A linear forecaster whose coefficients are supplied rather than learned."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_append, col, lit

from tillwise.operators.features import FEATURE_NAMES, features_from_history
from tillwise.operators.forecasts import Forecaster


@dataclass(frozen=True)
class LinearForecaster(Forecaster):
    """Predicts a weighted sum of features plus an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def __post_init__(self):
        if unknown := sorted(set(self.weights) - set(FEATURE_NAMES)):
            raise ValueError(
                f"Unknown feature(s) {unknown}; choose from {FEATURE_NAMES}"
            )

    def predict(self, features: DataFrame) -> DataFrame:
        return features.withColumn(
            "yhat", self._formula({name: col(name) for name in self.weights})
        )

    def roll_forward(self, starts: DataFrame, steps: int) -> DataFrame:
        """Forecast recursively with a single ``aggregate`` over the days, avoiding one projection per step."""

        def append_prediction(history: Column, day: Column) -> Column:
            return array_append(
                history, self._formula(features_from_history(history, day))
            )

        extended_history = aggregate(
            F.slice("days", 1, steps),
            col("history").cast("array<double>"),
            append_prediction,
        )
        return starts.withColumn(
            "predictions", F.slice(extended_history, -steps, steps)
        )

    def _formula(self, features: Mapping[str, Column]) -> Column:
        terms = [
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        ]
        return sum(terms, lit(0.0)) + self.intercept
