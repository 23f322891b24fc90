"""Tests comparing random forests with a brute-force split search over each tree's bootstrap sample."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.support import physical_plan
from tillwise.models import ensembles, forests
from tillwise.models.ensembles import GrowingTree
from tillwise.models.forests import fit_random_forest
from tillwise.models.histograms import (
    add_to_tally,
    best_splits,
    bin_features,
    bootstrap_counts,
)
from tillwise.models.training import ForestParams


def test_each_stump_is_optimal_for_its_bootstrap_sample(spark, monkeypatch):
    monkeypatch.setattr("tillwise.models.ensembles._MIN_PARTITION_ROWS", 200)
    rng = np.random.default_rng(1)
    keys = rng.integers(2**32, size=600)
    inputs = rng.integers(10, size=(600, 2)).astype(float)
    label = (rng.random(600) < inputs.sum(axis=1) / 18).astype(float)
    table = pa.table(
        {"key": keys, "inputs": inputs.tolist(), "label": label, "weight": np.ones(600)}
    )
    forest = fit_random_forest(
        spark.createDataFrame(table),
        600,
        ForestParams(trees=5, depth=1, bins=32, min_leaf_rows=200, seed=7),
    )

    def predict_best_stump(tree_index: int) -> np.ndarray:
        counts = bootstrap_counts(
            keys.astype(np.uint32), GrowingTree.start(tree_index, 7).salt
        )
        assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.25)
        splits = [
            (column <= threshold, column > threshold)
            for column in inputs.T
            for threshold in range(9)
        ]
        valid_splits = [
            split
            for split in splits
            if min(counts[mask].sum() for mask in split) >= 200
        ]
        stumps = [
            np.where(
                split[0], *(np.average(label, weights=counts * mask) for mask in split)
            )
            for split in valid_splits
        ]
        return min(stumps, key=lambda predictions: counts @ (label - predictions) ** 2)

    assert forest.score(table["inputs"].combine_chunks()) == pytest.approx(
        sum(map(predict_best_stump, range(5)))
    )


@pytest.mark.parametrize(("depth", "passes"), [(0, 1), (3, 3)])
def test_leaf_values_equal_sample_means_without_extra_pass(
    spark, monkeypatch, depth, passes
):
    monkeypatch.setattr(
        forests, "_tallies", histogram_spy := Mock(wraps=forests._tallies)
    )
    rng = np.random.default_rng(1)
    keys = rng.integers(2**32, size=600)
    inputs = rng.normal(size=(600, 5))
    label = (rng.normal(size=600) < inputs[:, 0] * inputs[:, 3]).astype(float)
    table = pa.table(
        {"key": keys, "inputs": inputs.tolist(), "label": label, "weight": np.ones(600)}
    )
    forest = fit_random_forest(
        spark.createDataFrame(table),
        600,
        ForestParams(1, depth, bins=32, min_leaf_rows=60, seed=7),
    )
    feature_array = table["inputs"].combine_chunks()
    counts = bootstrap_counts(keys.astype(np.uint32), GrowingTree.start(0, 7).salt)
    leaf_ids = (
        replace(forest, leaves=[np.arange(2**depth)]).score(feature_array).astype(int)
    )
    label_sums, leaf_sizes = (
        np.bincount(leaf_ids, weights)[leaf_ids] for weights in (counts * label, counts)
    )
    assert forest.score(feature_array) == pytest.approx(label_sums / leaf_sizes)
    assert histogram_spy.call_count == passes


def test_rows_are_binned_before_shuffle_and_never_cached_unbinned(spark, monkeypatch):
    monkeypatch.setattr(
        ensembles, "materialize", materialize_spy := Mock(wraps=ensembles.materialize)
    )
    columns = (
        "xxhash64(id) AS key",
        "array(id / 7) AS inputs",
        "double(id % 2) AS label",
        "1D AS weight",
    )
    fit_random_forest(
        spark.range(100).selectExpr(*columns), 100, ForestParams(1, 1, bins=32)
    )
    plan = physical_plan(materialize_spy.call_args.args[0])
    assert "MapInArrow" in plan.rpartition("Exchange")[2]
    assert "InMemory" not in plan


def generate_conversions(num_rows: int) -> pa.Table:
    rng = np.random.default_rng(1)
    keys = rng.integers(2**32, size=num_rows)
    inputs = rng.normal(size=(num_rows, 5))
    label = (
        rng.normal(size=num_rows) < inputs[:, 0] + inputs[:, 3] * inputs[:, 4]
    ).astype(float)
    return pa.table(
        {
            "key": keys,
            "inputs": inputs.tolist(),
            "label": label,
            "weight": np.ones(num_rows),
        }
    )


def test_histograms_below_root_aggregate_at_most_half_of_sample_per_level(
    spark, monkeypatch
):
    table = generate_conversions(600)
    aggregated_weight = spark.sparkContext.accumulator(0.0)

    def track_histogram_update(tally, codes, nodes, amounts):
        aggregated_weight.add(float(amounts.imag.sum()))
        add_to_tally(tally, codes, nodes, amounts)

    monkeypatch.setattr(forests, "add_to_tally", track_histogram_update)
    fit_random_forest(
        spark.createDataFrame(table), 600, ForestParams(1, depth=3, bins=32, seed=7)
    )
    sample_size = bootstrap_counts(
        table["key"].to_numpy().astype(np.uint32), GrowingTree.start(0, 7).salt
    ).sum()
    assert sample_size < aggregated_weight.value <= 2 * sample_size


@pytest.mark.parametrize("bins", [16, 300])
def test_splits_match_those_from_full_node_histograms(spark, monkeypatch, bins):
    monkeypatch.setattr("tillwise.models.ensembles._MIN_PARTITION_ROWS", 300)
    table = generate_conversions(600)
    forest = fit_random_forest(
        spark.createDataFrame(table),
        600,
        ForestParams(3, 4, bins, min_leaf_rows=40, seed=7),
    )
    bin_indices = bin_features(table["inputs"].combine_chunks(), forest.edges)
    for tree_index in range(3):
        tree = GrowingTree.start(tree_index, 7)
        node_ids = np.zeros(600, int)
        row_stats = bootstrap_counts(
            table["key"].to_numpy().astype(np.uint32), tree.salt
        ) * (table["label"].to_numpy() + 1j)
        for num_nodes in (1, 2, 4, 8):
            candidates = tree.draw_inputs(3, 5, num_nodes)
            histograms = np.zeros((3, num_nodes, bins), complex)
            for histogram, feature_indices in zip(histograms, candidates):
                np.add.at(
                    histogram,
                    (node_ids, bin_indices[feature_indices[node_ids], range(600)]),
                    row_stats,
                )
            (split_features, split_bins), _ = best_splits(
                histograms, candidates, least_weight=40
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            assert np.array_equal(
                [forest.tested[tree_index, level], forest.cuts[tree_index, level]],
                [split_features, split_bins],
            )
            node_ids = 2 * node_ids + (
                bin_indices[split_features[node_ids], range(600)] > split_bins[node_ids]
            )
