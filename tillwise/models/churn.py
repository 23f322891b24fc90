"""Churn probability models: class-balanced logistic regression and boosted trees."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from tillwise.models.boosting import fit_boosted_trees
from tillwise.models.encoding import MAX_INPUTS, Encoder
from tillwise.models.ensembles import (
    build_training_examples,
    load_trees,
    save_trees,
    score,
)
from tillwise.models.histograms import Ensemble
from tillwise.models.rotation import compute_principal_axes, project_onto_axes
from tillwise.models.training import CHURN_BOOSTING, BoostingParams, cached_training_set
from tillwise.operators.subscribers import CUSTOMER_KEY, class_weights
from tillwise.session import run_concurrently
from tillwise.sources import files

LOGISTIC_ITERATIONS = 1_000


@dataclass(frozen=True)
class LogisticChurnModel:
    """A logistic regression model and its fitted encoder, with one coefficient per encoded feature."""

    name: ClassVar[str] = "logit"
    encoder: Encoder
    coefficients: Sequence[float]
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its encoder, overwriting any existing churn model."""
        self.encoder.save(spark, f"{path}/encoder.json")
        record = {
            "name": self.name,
            "coefficients": self.coefficients,
            "intercept": self.intercept,
        }
        files.write_json_record(spark, f"{path}/model.json", record)

    def score(
        self, subscribers_df: DataFrame, output_col: str = "p_churn"
    ) -> DataFrame:
        """Add a churn probability column. The input does not need a label."""
        terms = [
            feature.value() * weight
            for feature, weight in zip(
                self.encoder.inputs, self.coefficients, strict=True
            )
        ]
        return subscribers_df.withColumn(
            output_col, 1 / (1 + exp(-(_sum_columns(terms) + self.intercept)))
        )


@dataclass(frozen=True)
class BoostedChurnModel:
    """A boosted tree ensemble and its fitted encoder."""

    name: ClassVar[str] = "xgb"
    encoder: Encoder
    trees: Ensemble

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its encoder, overwriting any existing churn model."""
        save_trees(spark, self.trees, f"{path}/trees.npz")
        self.encoder.save(spark, f"{path}/encoder.json")
        files.write_json_record(spark, f"{path}/model.json", {"name": self.name})

    def score(
        self, subscribers_df: DataFrame, output_col: str = "p_churn"
    ) -> DataFrame:
        """Add a churn probability column. The input does not need a label."""
        return subscribers_df.withColumn(
            output_col, 1 / (1 + exp(-score(self.trees, self.encoder.encode())))
        )

    def importances(self) -> dict[str, float]:
        """Return each source column's share of the total split gain, summed over its one-hot features."""
        shares, gains = {}, self.trees.gain_by_input
        for feature, share in zip(
            self.encoder.inputs, gains / (gains.sum() or 1), strict=True
        ):
            shares[feature.column_name] = shares.get(feature.column_name, 0.0) + float(
                share
            )
        return shares


ChurnModel = LogisticChurnModel | BoostedChurnModel


def load_churn_model(spark: SparkSession, path: str) -> ChurnModel:
    """Load a saved logistic or boosted churn model."""
    record = files.read_json_record(spark, f"{path}/model.json")
    encoder = Encoder.load(spark, f"{path}/encoder.json")
    if record["name"] == LogisticChurnModel.name:
        return LogisticChurnModel(encoder, record["coefficients"], record["intercept"])
    return BoostedChurnModel(encoder, load_trees(spark, f"{path}/trees.npz"))


@dataclass(frozen=True)
class ChurnTrainer:
    """Fits either model type on the same encoded, weighted and cached training set."""

    encoder: Encoder
    rows: DataFrame
    row_count: int

    def fit_logistic(self) -> LogisticChurnModel:
        """Fit logistic regression, minimising weighted log loss plus half the sum of squared coefficients.

        One-hot features are collinear with the intercept, so the solver takes over a hundred passes. Projecting
        onto the principal axes cuts that to about a tenth. The optimum is unchanged, because the L2 penalty is
        rotation-invariant and zero-variance axes carry no information.
        """
        axes = compute_principal_axes(self.rows, len(self.encoder.inputs))
        # MLlib averages the loss over the rows, so divide the penalty by the row count to match.
        estimator = LogisticRegression(
            weightCol="balanced_weight",
            regParam=1 / self.row_count,
            standardization=False,
            maxIter=LOGISTIC_ITERATIONS,
            tol=1e-9,
        )
        model = estimator.fit(
            project_onto_axes(
                self.rows.select("inputs", "label", "balanced_weight"), axes
            )
        )
        coefficients = axes @ model.coefficients.toArray()
        return LogisticChurnModel(self.encoder, coefficients.tolist(), model.intercept)

    def fit_boosted(
        self, settings: BoostingParams = CHURN_BOOSTING
    ) -> BoostedChurnModel:
        """Fit boosted trees, giving both classes the same total weight."""
        columns = col("inputs"), col("label"), col("boosted_weight")
        trees = fit_boosted_trees(
            build_training_examples(self.rows, ["key"], *columns),
            self.row_count,
            settings,
            logistic=True,
        )
        return BoostedChurnModel(self.encoder, trees)


@contextmanager
def churn_trainer(
    labelled: DataFrame, max_inputs: int = MAX_INPUTS
) -> Iterator[ChurnTrainer]:
    """Prepare labelled subscribers for training. All columns except the key and the label are features."""
    (negatives, positives), encoder = run_concurrently(
        labelled.selectExpr("count_if(label = 0)", "count_if(label = 1)").first,
        lambda: Encoder.fit(labelled, [CUSTOMER_KEY, "label"], max_inputs),
    )
    if not (negatives and positives):
        raise ValueError(
            f"A churn model needs both labels, but {positives} rows churned and {negatives} stayed"
        )
    columns = {
        "key": col(CUSTOMER_KEY),
        "inputs": encoder.encode(),
        "label": col("label"),
    }
    weights = class_weights(negatives, positives)
    with cached_training_set(
        labelled, [CUSTOMER_KEY], negatives + positives, **columns, **weights
    ) as training_df:
        yield ChurnTrainer(encoder, training_df, negatives + positives)


def _sum_columns(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced tree, which keeps the expression shallow even with many terms."""
    mid = len(terms) // 2
    return _sum_columns(terms[:mid]) + _sum_columns(terms[mid:]) if mid else terms[0]
