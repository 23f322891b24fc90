"""Two-model (T-learner) uplift: the difference between treated and control conversion probabilities."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, lit

from tillwise.functions.targeting import uplift_segment
from tillwise.functions.values import quoted
from tillwise.models.ensembles import (
    build_training_examples,
    feature_array,
    load_trees,
    save_trees,
    score,
)
from tillwise.models.forests import fit_random_forest
from tillwise.models.histograms import Ensemble
from tillwise.models.training import CONVERSION_FOREST, ForestParams
from tillwise.operators.columns import require_columns
from tillwise.operators.experiment import ARMS, EXPOSURE_KEY, get_feature_names, in_arm
from tillwise.session import map_concurrently
from tillwise.sources import files


@dataclass(frozen=True)
class UpliftModel:
    """One random forest per experiment arm, both trained on the same features.

    On a 0/1 label, variance picks the same splits as Gini impurity and a leaf's mean is its conversion
    rate. A regression forest thus gives a classifier's probabilities, and is cheaper to score with.
    """

    features: Sequence[str]
    forests: Mapping[str, Ensemble]

    @classmethod
    def fit(
        cls, exposures: DataFrame, settings: ForestParams = CONVERSION_FOREST
    ) -> "UpliftModel":
        """Fit separate conversion models for the treated and control arms on cleaned exposures."""
        features = get_feature_names(exposures)
        sizes = _validate_arm_sizes(exposures)
        columns = {
            "inputs": feature_array(map(quoted, features)),
            "label": col("conversion"),
            "weight": lit(1),
        }

        def fit_arm(arm: str) -> Ensemble:
            return fit_random_forest(
                build_training_examples(
                    exposures.filter(in_arm(arm)), [EXPOSURE_KEY], **columns
                ),
                sizes[arm],
                settings,
            )

        return cls(features, dict(zip(ARMS, map_concurrently(fit_arm, ARMS))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UpliftModel":
        """Load both saved forests."""
        features = files.read_json_record(spark, f"{path}/model.json")["features"]
        return cls(
            features,
            {arm: load_trees(spark, f"{path}/{arm}/trees.npz") for arm in ARMS},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both forests, overwriting any existing model at ``path``."""
        for arm, forest in self.forests.items():
            save_trees(spark, forest, f"{path}/{arm}/trees.npz")
        files.write_json_record(
            spark, f"{path}/model.json", {"features": self.features}
        )

    def score(self, exposures: DataFrame) -> DataFrame:
        """Add ``p_treated``, ``p_control``, ``uplift`` and ``uplift_segment`` to a batch or streaming DataFrame."""
        require_columns(exposures, self.features, "exposures")
        inputs = feature_array(map(quoted, self.features))
        rates = {
            f"p_{arm}": score(forest, inputs) / len(forest.leaves)
            for arm, forest in self.forests.items()
        }
        scored = exposures.withColumns(rates).withColumn(
            "uplift", expr("p_treated - p_control")
        )
        return scored.withColumn("uplift_segment", uplift_segment())


def _validate_arm_sizes(exposures: DataFrame) -> dict[str, int]:
    """Return the valid row count per arm. Raise if an arm lacks either outcome, since training needs both."""
    converted = col("conversion") == 1
    counts = exposures.agg(
        *[
            array(count_if(in_arm(arm)), count_if(in_arm(arm) & converted))
            for arm in ARMS
        ]
    )
    sizes = {}
    for arm, (size, conversions) in zip(ARMS, counts.first()):
        if not 0 < conversions < size:
            raise ValueError(
                f"The {arm} arm needs both outcomes, but {conversions} of {size} rows converted"
            )
        sizes[arm] = size
    return sizes
