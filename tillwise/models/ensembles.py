"""Shared code for boosted trees and random forests: cached binned training data, tree growth, scoring and persistence.

Rows stay on the executors, at one byte per feature. Each job builds histograms for one level of many trees at once.
Only histograms and splits are sent over the network, and their size is independent of the row count.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    posexplode,
    xxhash64,
)

from tillwise.functions.values import ColumnOrName
from tillwise.models import histograms
from tillwise.models.histograms import (
    Ensemble,
    Level,
    compute_bin_edges,
    bin_record_batch,
    build_blocks,
    retain_freed_memory,
)
from tillwise.scratch import cached, materialize
from tillwise.sources import files

# Bin edges are quantiles of this many rows, sampled by key. Trees are still trained on all rows.
_BIN_SAMPLE_ROWS = 20_000
_MIN_PARTITION_ROWS = 20_000
_MAX_PARTITION_ROWS = 1_000_000

# Ship this module with the tasks so that executors need only NumPy and Arrow, not this library.
cloudpickle.register_pickle_by_value(histograms)


@dataclass
class GrowingTree:
    """A tree in training, grown by one level per job. Its ``salt`` determines its row sample."""

    number: int
    random: np.random.Generator
    salt: np.uint32
    levels: list[Level] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    leaves: np.ndarray | None = None

    @classmethod
    def start(cls, tree_index: int, seed: int) -> "GrowingTree":
        """Create a tree with no splits and its own random number generator."""
        rng = np.random.default_rng([seed % 2**64, tree_index])
        return cls(tree_index, rng, rng.integers(2**32, dtype=np.uint32) | np.uint32(1))

    def draw_inputs(self, count: int, of: int, node_count: int = 1) -> np.ndarray:
        """Sample ``count`` distinct feature indices from ``range(of)``, returning one column per node."""
        return np.sort(
            self.random.random((of, node_count)).argsort(axis=0)[:count], axis=0
        )

    def deepen(self, level: Level, gains: np.ndarray) -> None:
        """Append the splits and gains of the next level."""
        self.levels.append(level)
        self.gains.extend(gains)


def feature_array(inputs: Iterable[ColumnOrName]) -> Column:
    """Assemble numeric columns into the array of doubles that tree models expect."""
    return array(*inputs).cast("array<double>")


def build_training_examples(
    rows: DataFrame, keys: Sequence[str], inputs: Column, label: Column, weight: Column
) -> DataFrame:
    """Build training examples. Sampling hashes ``keys``, so it is reproducible across clusters and partitionings."""
    columns = xxhash64(*keys), inputs, label.cast("double"), weight.cast("double")
    return rows.select(*columns).toDF("key", "inputs", "label", "weight")


def choose_partition_count(
    rows: DataFrame, row_count: int, fits_at_once: int = 1
) -> int:
    """Choose a partition count that caps partition size and loads this fit's cores evenly, avoiding tiny partitions."""
    cores = math.ceil(rows.sparkSession.sparkContext.defaultParallelism / fits_at_once)
    waves = math.ceil(row_count / _MAX_PARTITION_ROWS / cores)
    return min(cores * waves, math.ceil(row_count / _MIN_PARTITION_ROWS))


def sample_rows_for_binning(rows: DataFrame, row_count: int) -> DataFrame:
    """Return the training examples with the smallest keys. Hashed keys are uniform, so most rows can be prefiltered."""
    if row_count > 2 * _BIN_SAMPLE_ROWS:
        prefiltered_df = rows.filter(
            col("key") < 2**64 * 2 * _BIN_SAMPLE_ROWS // row_count - 2**63
        )
        rows = prefiltered_df if prefiltered_df.count() >= _BIN_SAMPLE_ROWS else rows
    return rows.orderBy("key", "inputs").limit(_BIN_SAMPLE_ROWS)


def build_binned_blocks(
    rows: DataFrame,
    bins: int,
    grouped_partition_count: int | None = None,
    row_count: int | None = None,
) -> tuple[RDD, np.ndarray]:
    """Return the training examples materialised in ``build_blocks`` format, and each feature's bin edges.

    With ``grouped_partition_count``, rows with identical bins are grouped. Large groups span partitions to avoid skew.
    """
    row_count = row_count or rows.count()
    values_df = sample_rows_for_binning(rows, row_count).select(posexplode("inputs"))
    edges_by_input = (
        values_df.groupBy("pos")
        .agg(collect_list("col"))
        .rdd.mapValues(lambda values: compute_bin_edges(values, bins))
    )
    edges = np.array(
        [input_edges for _, input_edges in sorted(edges_by_input.collect())]
    )

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (bin_record_batch(batch, edges) for batch in batches)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in build_blocks(batches, edges, bool(grouped_partition_count)):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def materialize_blocks(partitioned_df: DataFrame) -> RDD:
        return materialize(
            partitioned_df.mapInArrow(serialize_blocks, "block binary")
        ).rdd.map(lambda row: pickle.loads(row.block))

    binned_df = rows.mapInArrow(
        bin_batches, "key bigint, label double, weight double, codes binary"
    )
    if not grouped_partition_count:
        return (
            materialize_blocks(
                binned_df.repartition(choose_partition_count(rows, row_count), "key")
            ),
            edges,
        )
    # Range partitioning makes an extra pass to find its boundaries, so cache to avoid binning twice.
    with cached(binned_df):
        return (
            materialize_blocks(
                binned_df.repartitionByRange(
                    grouped_partition_count, "codes", "key"
                ).sortWithinPartitions("codes")
            ),
            edges,
        )


def prepickle_function(func: Callable) -> Callable:
    """Wrap a function so it is serialised once for many jobs. Pickling code costs far more than pickling bytes."""
    pickled = cloudpickle.dumps(func)
    return lambda *args: pickle.loads(pickled)(*args)


def stack_tree_splits(trees: Sequence[GrowingTree]) -> tuple[np.ndarray, np.ndarray]:
    """Stack the split features and thresholds of trees of equal depth, with each tree's nodes in level order."""
    return tuple(
        np.array(
            [
                np.concatenate(
                    [
                        np.empty(0, np.uint8),
                        *(level[component] for level in tree.levels),
                    ]
                )
                for tree in trees
            ]
        )
        for component in range(2)
    )


def build_ensemble(
    trees: Sequence[GrowingTree], edges: np.ndarray, base_score: float = 0.0
) -> Ensemble:
    """Assemble finished trees into an ensemble model."""
    split_features, thresholds = stack_tree_splits(trees)
    gains = np.bincount(
        split_features.ravel(), np.ravel([tree.gains for tree in trees]), len(edges)
    )
    return Ensemble(
        base_score,
        edges,
        split_features,
        thresholds,
        np.array([tree.leaves for tree in trees]),
        gains,
    )


def score(trees: Ensemble, inputs: Column) -> Column:
    """Score a feature array column with the ensemble, using a vectorised Arrow UDF."""

    def score_batch(batch: pa.Array) -> pa.Array:
        retain_freed_memory()
        return pa.array(trees.score(batch))

    return arrow_udf(score_batch, "double")(inputs)


def save_trees(spark: SparkSession, trees: Ensemble, path: str) -> None:
    """Write the ensemble to a single file, overwriting any existing one."""
    files.write_bytes(spark, path, trees.to_bytes())


def load_trees(spark: SparkSession, path: str) -> Ensemble:
    """Read a saved ensemble."""
    return Ensemble.from_bytes(files.read_bytes(spark, path))
