"""Distributed gradient-boosted trees, trained in far fewer Spark jobs than the total number of tree levels.

Training is pipelined: every job starts a few trees, adds a level to those in progress, and finishes the oldest. Splits
therefore use the residuals of the trees finished so far, which change slowly at a small learning rate. Leaf values are
fitted last, on the residuals of all earlier trees, including those finished in the same job.

Rows with identical bins follow the same path through every tree, so they are scored and aggregated as one group.
Gradients and random sampling are still computed per row.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tillwise.models.ensembles import (
    GrowingTree,
    build_ensemble,
    build_binned_blocks,
    choose_partition_count,
    prepickle_function,
    stack_tree_splits,
)
from tillwise.models.histograms import (
    Ensemble,
    add_bundles_to_histogram,
    add_packed_histograms,
    add_to_tally,
    best_splits,
    sum_sampled_by_group,
    find_feature_bundles,
    retain_freed_memory,
    compute_leaf_values,
    pack_histograms,
    prepare_worker,
    traverse_trees,
)
from tillwise.models.small_trees import L2_PENALTY
from tillwise.models.training import BoostingParams

# Maximum combined learning rate of the trees started in one job, unless a single tree already exceeds it.
_RATE_PER_JOB = 0.25
_MAX_TREES_PER_JOB = 8
# Between refreshes of the cached scores, each job reapplies the trees finished since the last refresh.
_JOBS_PER_UPDATE = 10
_JOBS_PER_CHECKPOINT = 40
# Above this many partitions, histograms are merged on the executors before being collected.
_MERGE_FAN_IN = 64


def fit_boosted_trees(
    examples_df: DataFrame,
    row_count: int,
    settings: BoostingParams,
    logistic: bool = False,
    fits_at_once: int = 1,
) -> Ensemble:
    """Fit boosted trees on weighted squared error, or on ``logistic`` loss for 0/1 labels, giving log-odds scores.

    The first tree is the initial estimate: it is grown alone, without shrinkage. Later trees have L2-penalised leaves.
    The examples are scanned several times before training starts, so cache them if they are expensive to compute.
    """
    sums = examples_df.selectExpr(
        "sum(weight)", "sum(weight * label)", "sum(weight * label * label)"
    ).first()
    if not all(value is not None and math.isfinite(value) for value in sums):
        raise ValueError("Boosted trees need finite labels and weights")
    num_partitions = choose_partition_count(examples_df, row_count, fits_at_once)
    blocks, edges = build_binned_blocks(
        examples_df, settings.bins, num_partitions, row_count
    )
    weight_sum, label_sum, squared_label_sum = sums
    # Round to nine significant digits so that summation order does not affect the model.
    mean = float(f"{label_sum / weight_sum:.9g}")
    base_score = math.log(mean / (1 - mean)) if logistic else mean
    gradient_fn = _make_gradient_fn(
        logistic, math.sqrt(weight_sum * squared_label_sum), weight_sum
    )
    state = blocks.map(
        lambda block: (
            (*block, find_feature_bundles(block[0])),
            np.full(block[0].shape[1], base_score),
        )
    )
    return build_ensemble(
        _grow_trees(state, len(edges), gradient_fn, settings), edges, base_score
    )


def _grow_trees(
    state: RDD, input_count: int, gradient_fn: Callable, settings: BoostingParams
) -> list[GrowingTree]:
    """Grow all trees. ``state`` pairs each block with its per-group scores, which exclude the ``pending`` trees."""
    trees_per_job = max(
        1, int(_RATE_PER_JOB / max(settings.rate, _RATE_PER_JOB / _MAX_TREES_PER_JOB))
    )
    sampled_input_count = max(1, int(settings.feature_sampling * input_count))
    trees, growing, pending, job_count = [], [], [], 0
    update_scores = prepickle_function(_make_score_updater())
    build_histograms = prepickle_function(
        _make_histogram_builder(gradient_fn, settings.row_sampling)
    )
    retain_freed_memory()
    persisted_rdds = [state.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        while growing or len(trees) < settings.trees:
            if not trees or trees[0].leaves is not None:
                tree_indices = range(len(trees), settings.trees)[
                    : trees_per_job if trees else 1
                ]
                new_trees = [
                    GrowingTree.start(index, settings.seed) for index in tree_indices
                ]
                trees, growing = trees + new_trees, growing + new_trees
            leaves = np.array([tree.leaves for tree in pending])
            scored = (
                state.map(partial(update_scores, stack_tree_splits(pending), leaves))
                if pending
                else state
            )
            if (
                job_count := job_count + 1
            ) % _JOBS_PER_UPDATE == 0 or job_count % _JOBS_PER_CHECKPOINT == 0:
                state, pending = (
                    scored.mapPartitions(iter).persist(StorageLevel.MEMORY_AND_DISK),
                    [],
                )
                persisted_rdds.append(scored := state)
            if job_count % _JOBS_PER_CHECKPOINT == 0:
                state.checkpoint()
            finished = [tree for tree in growing if len(tree.levels) == settings.depth]
            growing = growing[len(finished) :]
            candidates = [
                tree.draw_inputs(sampled_input_count, input_count) for tree in growing
            ]
            leaf_sums, overlaps, *histograms = _tallies(
                scored, finished, growing, candidates, build_histograms, settings
            )
            if len(persisted_rdds) > 1:
                persisted_rdds.pop(0).unpersist()
            _fit_leaves(finished, leaf_sums, overlaps, settings.rate)
            pending = pending + finished
            for tree, histogram, inputs in zip(growing, histograms, candidates):
                tree.deepen(
                    *best_splits(histogram, inputs, L2_PENALTY if tree.number else 0)
                )
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()
    return trees


def _make_gradient_fn(
    logistic: bool, gradient_bound: float, weight_bound: float
) -> Callable:
    """Return a function that packs each row's weighted negative gradient and Hessian into one complex number.

    Both are rounded so that sums within the bounds are exact, which makes the model independent of summation order.
    """
    rounding_offset = complex(
        *(
            6 * 2.0 ** math.frexp(1.3 * bound)[1]
            for bound in (gradient_bound, weight_bound)
        )
    )

    def compute_gradients(
        scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        predicted = (1 + np.tanh(scores / 2)) / 2 if logistic else scores
        hessian = predicted * (1 - predicted) if logistic else 1
        return (
            weights * (labels - predicted + 1j * hessian)
            + rounding_offset
            - rounding_offset
        )

    return compute_gradients


def _make_score_updater() -> Callable:
    """Return a function that adds the predictions of finished trees to a block's scores."""

    def update_scores(splits: tuple, leaves: np.ndarray, scored_block: tuple) -> tuple:
        block, scores = scored_block
        for leaf_values, nodes in zip(leaves, traverse_trees(block[0], *splits)):
            scores = scores + leaf_values.take(nodes)
        return block, scores

    return update_scores


def _make_histogram_builder(gradient_fn: Callable, sample_fraction: float) -> Callable:
    """Return a function that builds one partition's histograms for the finished and growing trees, given their salts."""

    def build_histograms(
        make_buffers: Callable,
        finished_salts: list,
        growing_specs: list,
        splits_by_depth: list,
        partition: Iterator,
    ) -> Iterator[tuple]:
        prepare_worker()
        leaf_sums, overlaps, *histograms = make_buffers()
        salts = [*finished_salts, *(salt for salt, _ in growing_specs)]
        for (codes, keys, labels, weights, groups, bundles), scores in partition:
            groups = groups.astype(np.intp)
            gradients = gradient_fn(scores.take(groups), labels, weights)
            sampled_sums = sum_sampled_by_group(
                gradients, groups, keys, salts, sample_fraction
            )
            nodes = [
                node_ids
                for splits in splits_by_depth
                for node_ids in traverse_trees(codes, *splits)
            ]
            for index, group_sums in zip(range(len(finished_salts)), sampled_sums):
                np.add.at(leaf_sums[index], nodes[index].astype(np.intp), group_sums)
                if index:
                    add_to_tally(
                        overlaps[math.comb(index, 2) :][:index],
                        nodes[:index],
                        nodes[index],
                        group_sums.imag,
                    )
            for histogram, (_, inputs), node_ids, group_sums in zip(
                histograms, growing_specs, nodes[len(finished_salts) :], sampled_sums
            ):
                add_bundles_to_histogram(
                    histogram, inputs, codes, bundles, node_ids, group_sums
                )
        yield pack_histograms([leaf_sums, overlaps, *histograms])

    return build_histograms


def _tallies(
    state: RDD,
    finished: Sequence[GrowingTree],
    growing: Sequence[GrowingTree],
    candidates: Sequence[np.ndarray],
    build_histograms: Callable,
    settings: BoostingParams,
) -> list[np.ndarray]:
    """Aggregate leaf sums and pairwise leaf overlaps for the finished trees, and histograms for the growing trees."""
    leaf_count = 2**settings.depth
    finished_salts = [tree.salt for tree in finished]
    growing_specs = [
        (tree.salt, inputs[:, 0]) for tree, inputs in zip(growing, candidates)
    ]
    splits_by_depth = [
        stack_tree_splits(list(trees))
        for _, trees in groupby([*finished, *growing], lambda tree: len(tree.levels))
    ]
    shapes = [
        (len(inputs), 2 ** len(tree.levels), settings.bins)
        for tree, inputs in zip(growing, candidates)
    ]

    def make_buffers() -> list[np.ndarray]:
        leaf_sums = np.zeros((len(finished_salts), leaf_count), complex)
        overlaps = np.zeros((math.comb(len(finished_salts), 2), leaf_count, leaf_count))
        return [leaf_sums, overlaps, *(np.zeros(shape, complex) for shape in shapes)]

    partial_sums = state.mapPartitions(
        partial(
            build_histograms,
            make_buffers,
            finished_salts,
            growing_specs,
            splits_by_depth,
        )
    )
    while (num_partitions := partial_sums.getNumPartitions()) > _MERGE_FAN_IN:
        repartitioned = partial_sums.repartition(
            math.ceil(num_partitions / _MERGE_FAN_IN)
        )
        partial_sums = repartitioned.mapPartitions(
            lambda partition: [
                pack_histograms(add_packed_histograms(make_buffers(), partition))
            ]
        )
    return add_packed_histograms(make_buffers(), partial_sums.collect())


def _fit_leaves(
    trees: Sequence[GrowingTree],
    leaf_sums: np.ndarray,
    overlaps: np.ndarray,
    learning_rate: float,
) -> None:
    """Fit leaf values tree by tree, using the weight shared between leaves to subtract earlier trees' contributions."""
    overlap_iter = iter(overlaps)
    for index, (tree, sums) in enumerate(zip(trees, leaf_sums)):
        residuals = sums - sum(
            (next(overlap_iter) * earlier.leaves).sum(axis=1)
            for earlier in trees[:index]
        )
        tree.leaves = (
            learning_rate * compute_leaf_values(residuals, L2_PENALTY)
            if tree.number
            else compute_leaf_values(residuals)
        )
