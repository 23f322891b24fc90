"""Train a separate boosted-tree model for each short series in a batch, within a single task.

An MLlib fit runs a chain of cluster-wide jobs, which does not scale to a million series. Array operations
are vectorized across the batch for speed, but each series' model is independent of the other series' values.

Each feature value is encoded as ``feature * bins + bin``. A row goes right at a node if its code for
that feature is greater than the node's split code. A model stores only the nodes that exist, in level order across all
its trees, so the child indices of its n-th split can be derived from n.
"""

import io
import math
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

L2_PENALTY = 1.0
_MIN_RELATIVE_GAIN = 1e-6
# Small enough that a batch's node indices for all trees fit in the CPU cache.
_TRAVERSAL_BATCH_ROWS = 16


@dataclass(frozen=True)
class SmallTrees:
    """The boosted-tree model for a single series."""

    base: float
    edges: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the model as a NumPy archive."""
        archive = io.BytesIO()
        np.savez(archive, **asdict(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "SmallTrees":
        """Deserialize a model produced by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(archive)))

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return a prediction for each row, traversing all trees at once in small batches of rows."""
        codes = _bin_inputs(inputs, self.edges)
        bins = self.edges.shape[1] + 1
        tree_count, left_child, values = self._links
        depth, level_end = 0, tree_count
        while level_end < len(self.splits):
            depth = depth + 1
            level_end = tree_count + 2 * np.count_nonzero(
                self.splits[:level_end] != bins - 1
            )
        # Bit-pack each node's left child, threshold and feature. Adding a code above the threshold increments the child.
        splits = self.splits.astype(np.int64)
        code_bits = (codes.shape[1] * bins).bit_length()
        packed_nodes = (
            (left_child + 1 << code_bits) - 1 - splits << code_bits
        ) + splits // bins
        sums = np.empty(len(inputs))
        for start in range(0, len(inputs), _TRAVERSAL_BATCH_ROWS):
            batch = codes[start : start + _TRAVERSAL_BATCH_ROWS] << code_bits
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.tile(np.arange(tree_count), (len(batch), 1))
            for _ in range(depth):
                node = packed_nodes.take(node)
                node += batch.take((node & 2**code_bits - 1) + row_offsets)
                node >>= 2 * code_bits
            sums[start : start + _TRAVERSAL_BATCH_ROWS] = values.take(node).sum(
                axis=1, dtype=np.float64
            )
        return self.base + sums

    @cached_property
    def _links(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The tree count, and each node's left child index and value. Leaves point to themselves."""
        is_leaf = self.splits == self.edges.shape[1]
        tree_count = 2 * len(self.leaves) - len(self.splits)
        values = np.zeros(len(self.splits), np.float32)
        values[is_leaf] = self.leaves
        return (
            tree_count,
            np.where(
                is_leaf,
                np.arange(len(values)),
                tree_count + 2 * (np.cumsum(~is_leaf) - 1),
            ),
            values,
        )


def fit_series_batch(
    series: list[tuple[np.ndarray, np.ndarray]],
    trees: int,
    depth: int,
    rate: float,
    row_sampling: float,
    feature_sampling: float,
    bins: int,
    seed: int,
) -> list[SmallTrees]:
    """Fit squared-error boosted trees to each (inputs, target) pair. Every series must be non-empty."""
    edges = [
        np.quantile(inputs, np.arange(1, bins) / bins, axis=0).T for inputs, _ in series
    ]
    bases = [float(target.mean()) for _, target in series]
    codes = np.concatenate(
        [
            _bin_inputs(inputs, series_edges)
            for (inputs, _), series_edges in zip(series, edges)
        ]
    )
    residual = np.concatenate(
        [target - base for (_, target), base in zip(series, bases)]
    )
    lengths = [len(target) for _, target in series]
    series_index = np.repeat(np.arange(len(series)), lengths)
    row_in_series = np.concatenate([np.arange(length) for length in lengths])
    feature_count = codes.shape[1]
    subset_size = max(1, int(feature_sampling * feature_count))
    row_offsets = np.arange(len(codes)) * feature_count
    lane_offsets = np.ascontiguousarray(codes.T % bins * subset_size)
    split_finder = _SplitFinder(
        bins, subset_size, min(len(codes) // 2, len(series) << depth >> 1)
    )
    codes = codes.ravel()

    splits = np.empty((len(series), trees, 2**depth - 1), dtype=np.uint16)
    leaves = np.empty((len(series), trees, 2**depth), dtype=np.float32)
    for tree in range(trees):
        rng = np.random.default_rng([seed, tree])
        features = np.sort(rng.permutation(feature_count)[:subset_size])
        sampled_rows = np.flatnonzero(
            (rng.random(max(lengths)) < row_sampling).take(row_in_series)
        )
        lanes = (
            lane_offsets[features].take(sampled_rows, axis=1)
            + np.arange(subset_size)[:, None]
        )
        lane_codes, sampled_residual = (
            np.arange(bins)[:, None] + features * bins
        ).ravel(), residual.take(sampled_rows)
        row_stats = np.tile(sampled_residual + 1j, subset_size)
        node = series_index
        is_active = np.ones(len(series), bool)
        for level in range(depth):
            best = split_finder.best_splits(
                node.take(sampled_rows), is_active, lanes, row_stats, lane_codes
            )
            is_active = np.repeat(best != bins - 1, 2)
            splits[:, tree, 2**level - 1 : 2 ** (level + 1) - 1] = best.reshape(
                len(series), -1
            )
            node = (
                node
                + node
                + (
                    codes.take((best // bins).take(node) + row_offsets)
                    > best.take(node)
                )
            )
        sampled_leaves = node.take(sampled_rows)
        sums, counts = (
            np.bincount(sampled_leaves, weights, len(series) << depth)
            for weights in (sampled_residual, None)
        )
        leaf_values = (rate * sums / (counts + L2_PENALTY)).astype(np.float32)
        leaves[:, tree] = leaf_values.reshape(len(series), -1)
        residual -= leaf_values.take(node)
    return [
        SmallTrees(base, bin_edges, *_compact_trees(*dense, bins))
        for base, bin_edges, *dense in zip(bases, edges, splits, leaves)
    ]


def _compact_trees(
    splits: np.ndarray, leaves: np.ndarray, bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split codes and leaf values of complete trees, pruning the descendants of nodes that do not split."""
    depth = splits.shape[1].bit_length()
    tree = np.arange(len(splits))
    position = np.zeros(len(splits), int)
    codes = []
    values = []
    for level in range(depth + 1):
        codes.append(
            splits[tree, 2**level - 1 + position]
            if level < depth
            else np.full(len(tree), bins - 1)
        )
        is_leaf = codes[-1] == bins - 1
        values.append(leaves[tree[is_leaf], position[is_leaf] << depth - level])
        tree = np.repeat(tree[~is_leaf], 2)
        position = (2 * position[~is_leaf, None] + [0, 1]).ravel()
    codes = np.concatenate(codes)
    return codes.astype(np.min_scalar_type(max(bins, codes.max()))), np.concatenate(
        values
    )


def _bin_inputs(inputs: np.ndarray, edges: np.ndarray) -> np.ndarray:
    feature_count = len(edges)
    bins = edges.shape[1] + 1
    return (inputs[:, :, None] > edges).sum(axis=2) + np.arange(feature_count) * bins


class _SplitFinder:
    """Finds splits level by level in preallocated buffers, which is much cheaper than allocating new arrays.

    A lane is a flattened (bin, sampled feature) index. Row statistics are complex: the residual, plus 1j as the count.
    """

    def __init__(self, bins: int, features: int, max_nodes: int):
        cell_count = bins * features * (max_nodes + 1)
        self._bins = bins
        self._tally = np.empty(cell_count, complex)
        self._work = np.empty(6 * cell_count, np.float32)
        self._lanes_to_end = np.arange(bins * features)[::-1, None].astype(
            np.min_scalar_type(bins * features)
        )

    def best_splits(
        self,
        node: np.ndarray,
        is_active: np.ndarray,
        lanes: np.ndarray,
        row_stats: np.ndarray,
        lane_codes: np.ndarray,
    ) -> np.ndarray:
        """Return each node's best split code. Nodes with no gain get a last-bin code, which sends all rows left."""
        is_splittable = is_active & (np.bincount(node, minlength=len(is_active)) > 1)
        slot_count = np.count_nonzero(is_splittable) + 1
        cell = lanes * slot_count
        # Nodes that cannot split share slot 0, whose result is discarded.
        cell += (is_splittable.cumsum() * is_splittable).take(node)
        scores = self._fits(
            cell.ravel(), row_stats, len(lane_codes) * slot_count
        ).reshape(-1, slot_count)
        parent_score = scores[-len(lanes) :].max(axis=0)
        max_score = scores.max(axis=0)
        best_codes = lane_codes[::-1].take(
            ((scores == max_score).view(np.uint8) * self._lanes_to_end).max(axis=0)
        )
        split_codes = np.full(len(is_active), self._bins - 1)
        split_codes[is_splittable] = np.where(
            max_score > parent_score * (1 + _MIN_RELATIVE_GAIN),
            best_codes,
            self._bins - 1,
        )[1:]
        return split_codes

    def _fits(
        self, cell: np.ndarray, row_stats: np.ndarray, cell_count: int
    ) -> np.ndarray:
        """Return the combined left and right child score of splitting after each bin, by bin, feature and node."""
        histogram = self._tally[:cell_count]
        buffer = self._work[: 6 * cell_count]
        histogram.view(np.uint8).fill(0)
        np.add.at(histogram, cell, row_stats)
        cumulative = buffer[: 2 * cell_count].reshape(self._bins, -1)
        cumulative[:] = histogram.view(float).reshape(cumulative.shape)
        for previous, current in pairwise(cumulative):
            current += previous
        left, right, left_count, right_count = child_stats = buffer[
            2 * cell_count :
        ].reshape(4, self._bins, -1)
        left[:], left_count[:] = cumulative[:, ::2], cumulative[:, 1::2]
        np.subtract(left[-1], left, out=right)
        np.subtract(left_count[-1] + L2_PENALTY, left_count, out=right_count)
        left_count += L2_PENALTY
        sums, counts = child_stats[:2], child_stats[2:]
        sums *= sums
        sums /= counts
        left += right
        return left
