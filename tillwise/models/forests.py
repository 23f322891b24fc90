"""Distributed random forest regression, with all trees grown by one level in the same Spark job.

Bootstrap counts and node assignments are recomputed in each job, so cache size is independent of the number of trees.
Histograms are built only for the sibling with less weight; the other is derived by subtraction from the parent.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tillwise.models.ensembles import (
    GrowingTree,
    build_ensemble,
    build_binned_blocks,
    stack_tree_splits,
)
from tillwise.models.histograms import (
    Ensemble,
    add_to_tally,
    best_splits,
    bootstrap_mask,
    compute_leaf_values,
    pair_feature_bins,
    prepare_worker,
    bootstrap_counts,
    unpair_histogram,
    traverse_trees,
)
from tillwise.models.training import ForestParams

# Deep trees are grown in batches, so that each batch's histograms stay within this many 16-byte cells.
_MAX_CELLS = 4_000_000
# Above this many bins, the joint histogram of two features would not fit in a core's CPU cache.
_MAX_PAIRED_BINS = 32


def fit_random_forest(
    examples_df: DataFrame, row_count: int, settings: ForestParams
) -> Ensemble:
    """Fit each tree on a bootstrap sample, considering sqrt(feature count) candidate features at each node.

    Each leaf stores its mean label, so the forest's prediction is its score divided by the number of trees.
    """
    blocks, edges = build_binned_blocks(examples_df, settings.bins, row_count=row_count)
    trees = [GrowingTree.start(index, settings.seed) for index in range(settings.trees)]
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for tree_batch in batched(
            trees,
            max(1, 2 * _MAX_CELLS // (len(edges) * settings.bins << settings.depth)),
        ):
            _grow_trees(blocks, tree_batch, len(edges), settings)
    finally:
        blocks.unpersist()
    return build_ensemble(trees, edges)


def _grow_trees(
    blocks: RDD, trees: Sequence[GrowingTree], input_count: int, settings: ForestParams
) -> None:
    histograms = _tallies(
        blocks, trees, [np.ones(1, bool)] * len(trees), input_count, settings.bins
    )
    for tree, root_histogram in zip(trees, histograms):
        # Summing the bins of any single feature gives the root's totals.
        tree.leaves = compute_leaf_values(root_histogram[0].sum(axis=1))
    for level in range(1, settings.depth + 1):
        smaller_child_masks = [
            _add_tree_level(tree, histogram, settings.min_leaf_rows)
            for tree, histogram in zip(trees, histograms)
        ]
        if level < settings.depth:
            child_histograms = _tallies(
                blocks, trees, smaller_child_masks, input_count, settings.bins
            )
            histograms = list(
                map(
                    _derive_sibling_histograms,
                    child_histograms,
                    smaller_child_masks,
                    histograms,
                )
            )


def _add_tree_level(
    tree: GrowingTree, histogram: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Add a level of splits and their leaves, and return a mask of the leaf with less weight in each sibling pair."""
    input_count, node_count, bins = histogram.shape
    candidates = tree.draw_inputs(
        math.ceil(math.sqrt(input_count)), input_count, node_count
    )
    (split_features, thresholds), gains = best_splits(
        histogram[candidates, np.arange(node_count)],
        candidates,
        least_weight=min_leaf_rows,
    )
    split_histograms = histogram[split_features, np.arange(node_count)]
    goes_right = np.arange(bins) > thresholds[:, None]
    child_sums = np.stack(
        [
            split_histograms.sum(axis=1, where=side)
            for side in (~goes_right, goes_right)
        ],
        axis=1,
    )
    tree.deepen((split_features, thresholds), gains)
    tree.leaves = compute_leaf_values(child_sums.ravel())
    return (child_sums.imag.argmin(axis=1, keepdims=True) == [0, 1]).ravel()


def _derive_sibling_histograms(
    tallied: np.ndarray, is_tallied: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Return the histograms of a full level, deriving each missing sibling as its parent minus the computed child."""
    level_histograms = (parents - tallied).repeat(2, axis=1)
    level_histograms[:, is_tallied] = tallied
    return level_histograms


def _tallies(
    blocks: RDD,
    trees: Sequence[GrowingTree],
    wanted: Sequence[np.ndarray],
    input_count: int,
    bins: int,
) -> list[np.ndarray]:
    """Sum each tree's bootstrapped labels and weights by feature, ``wanted`` leaf (one per sibling pair) and bin."""
    salts = [tree.salt for tree in trees]
    splits = stack_tree_splits(trees)
    pair_features = bins <= _MAX_PAIRED_BINS
    histogram_count, width = (
        (math.ceil(input_count / 2), bins * bins)
        if pair_features
        else (input_count, bins)
    )

    def build_histograms(
        partition: Iterator[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        prepare_worker()
        # Partition size is bounded, so buffer the partition and finish each tree's histogram before starting the next.
        buffered_blocks = [
            (
                traverse_trees(codes, *splits),
                pair_feature_bins(codes, bins) if pair_features else codes,
                keys,
                weights * (labels + 1j),
            )
            for codes, keys, labels, weights in partition
        ]
        for index, (salt, node_mask) in enumerate(zip(salts, wanted)):
            histogram = np.zeros((histogram_count, node_mask.sum(), width), complex)
            for traversals, codes, keys, row_stats in buffered_blocks:
                node_ids = next(traversals)
                row_indices = np.flatnonzero(
                    bootstrap_mask(keys, salt) & node_mask.take(node_ids)
                )
                sampled_stats = row_stats.take(row_indices) * bootstrap_counts(
                    keys.take(row_indices), salt
                )
                add_to_tally(
                    histogram,
                    codes.take(row_indices, axis=1),
                    node_ids.take(row_indices) // 2,
                    sampled_stats,
                )
            yield index, (
                unpair_histogram(histogram, input_count) if pair_features else histogram
            )

    histograms_by_tree = (
        blocks.mapPartitions(build_histograms)
        .reduceByKey(np.add, min(len(trees), blocks.getNumPartitions()))
        .collectAsMap()
    )
    return [histograms_by_tree[index] for index in range(len(trees))]
