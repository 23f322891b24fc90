"""Hyperparameters and training utilities shared by the models."""

import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from tillwise.functions.values import ColumnOrName
from tillwise.operators.sampling import SEED
from tillwise.scratch import cached, materialize

# The partition count grows with the square root of the row count: n partitions at n * n times this many rows.
_SQUARE_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 200_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees."""

    trees: int
    depth: int
    rate: float
    row_sampling: float
    feature_sampling: float
    bins: int = 32
    seed: int = SEED


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a random forest. ``depth`` bounds the model size regardless of data volume."""

    trees: int
    depth: int
    bins: int
    min_leaf_rows: int = 1
    seed: int = SEED

    def mllib_params(self) -> dict[str, Any]:
        """Return these hyperparameters as MLlib keyword arguments."""
        return {
            "numTrees": self.trees,
            "maxDepth": self.depth,
            "maxBins": self.bins,
            "minInstancesPerNode": self.min_leaf_rows,
            "cacheNodeIds": True,
            "seed": self.seed,
        }


# Default hyperparameters for each model.
SALES_BOOSTING = BoostingParams(
    trees=800, depth=6, rate=0.03, row_sampling=0.9, feature_sampling=0.9
)
CHURN_BOOSTING = BoostingParams(
    trees=300, depth=5, rate=0.05, row_sampling=0.8, feature_sampling=0.8
)
VALUE_FOREST = ForestParams(trees=300, depth=6, bins=64)
CONVERSION_FOREST = ForestParams(trees=200, depth=6, bins=32, min_leaf_rows=5)


def feature_vector(cols: Iterable[ColumnOrName]) -> Column:
    """Assemble numeric columns into an MLlib vector."""
    return array_to_vector(array(*cols).cast("array<double>"))


def cached_training_set(
    rows: DataFrame, keys: Sequence[str], row_count: int, **columns: Column
) -> AbstractContextManager[DataFrame]:
    """Cache the given columns for the duration of a fit, partitioned for roughly ``row_count`` rows.

    Hash partitioning and sorting by the unique ``keys`` avoids skew. The partition count depends only on the row count,
    so MLlib's seeded sampling is reproducible across clusters and file layouts. A fit runs thousands of short jobs, so
    the partition count grows slowly and the lineage is truncated to avoid shipping the upstream plan with every job.
    """
    partition_count = max(
        1,
        math.isqrt(row_count // _SQUARE_PARTITION_ROWS),
        math.ceil(row_count / _MAX_PARTITION_ROWS),
    )
    projected_df = rows.select(
        *keys, *[column.alias(name) for name, column in columns.items()]
    )
    return cached(
        materialize(
            projected_df.repartition(partition_count, *keys)
            .sortWithinPartitions(*keys)
            .select(*columns)
        )
    )
