"""Customer lifetime value (CLV) model: a random forest on recency, frequency and monetary value (RFM)."""

import math
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expm1, expr, isnotnull, lit, log1p

from tillwise.models.training import (
    VALUE_FOREST,
    ForestParams,
    feature_vector,
    cached_training_set,
)


def with_value_label(rfm: DataFrame, value_col: str = "monetary") -> DataFrame:
    """Add ``label`` as ln(1 + value), dropping customers whose label or recency is undefined.

    By default, past spend is used as a proxy for future value. Since it is also a feature, such a model
    mostly reproduces it; use ``future_spend`` as the label for a true prediction.
    """
    return rfm.filter(isnotnull("recency") & (col(value_col) > -1)).withColumn(
        "label", log1p(value_col)
    )


@dataclass(frozen=True)
class ValueModel:
    """A random forest that predicts value in log space, so that a few high spenders cannot dominate the fit."""

    forest: RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        row_count: int,
        settings: ForestParams = VALUE_FOREST,
    ) -> "ValueModel":
        """Train a model to predict ``label`` from the RFM features of ``row_count`` customers."""
        if not row_count:
            raise ValueError(
                "There are no customers to train the lifetime value model on"
            )
        regressor = RandomForestRegressor(
            featureSubsetStrategy="all", **settings.mllib_params()
        )
        with cached_training_set(
            labelled_df,
            ["customer_id"],
            row_count,
            features=_rfm_inputs(),
            label=col("label"),
        ) as train_df:
            return cls(regressor.fit(train_df))

    @classmethod
    def load(cls, path: str) -> "ValueModel":
        """Load a saved model."""
        return cls(RandomForestRegressionModel.load(f"{path}/forest"))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing one."""
        self.forest.write().overwrite().save(f"{path}/forest")

    def predict(self, rfm: DataFrame) -> DataFrame:
        """Add ``prediction``, the predicted value in log space."""
        return self.forest.transform(rfm.withColumn("features", _rfm_inputs())).drop(
            "features"
        )

    def score(self, rfm: DataFrame) -> DataFrame:
        """Add ``clv``, the predicted value in currency units."""
        return (
            self.predict(rfm).withColumn("clv", expm1("prediction")).drop("prediction")
        )


def _rfm_inputs() -> Column:
    """Build the RFM feature vector. Customers with no dated purchase get infinite recency.

    MLlib only splits at quantiles, which would give all top spenders the same prediction. Spend is therefore
    also included as a few log-scale buckets, each of which gets its own candidate split.
    """
    spend_bucket = expr("floor(3 * log1p(greatest(monetary, 0)))")
    return feature_vector(
        [coalesce("recency", lit(math.inf)), "frequency", "monetary", spend_bucket]
    )
