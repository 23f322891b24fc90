"""Task-level routines for the trees trained by ``ensembles``: feature binning, tree traversal and histogram building.

Histograms are complex arrays. The real part sums the rows' residuals and the imaginary part their weights, so a single
scatter-add accumulates both. Trees are complete: a node that does not split sends all its rows to its left child.
"""

import gc
import io
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa

# The split feature and threshold (the last bin that goes left) of every node in one tree level.
Level = tuple[np.ndarray, np.ndarray]
# Feature indices, their non-empty (feature, bin) cells, a cell-by-pattern membership matrix, and each row's pattern ID.
FeatureBundle = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_MIN_RELATIVE_GAIN = 1e-12
# Row blocks and tree batches are small enough to fit the CPU cache but large enough to amortize NumPy call overhead.
_BLOCK_BYTES = 2_000_000
_GROUPED_BLOCK_BYTES = 6_000_000
_TRAVERSAL_BATCH_BITS = 2**22
_RETAINED_MEMORY_BYTES = 30_000_000
_GC_FREEZE_THRESHOLD = 10_000
_MIN_BUNDLED_INPUTS = 3
_MAX_PATTERNS = 256
_RANDOM_BITS = 12
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(8)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
).astype(np.uint8)


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble. ``tested`` and ``cuts`` hold each tree's split features and thresholds in level order."""

    base: float
    edges: np.ndarray
    tested: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    gain_by_input: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the model as a compressed NumPy archive."""
        archive = io.BytesIO()
        np.savez_compressed(archive, **asdict(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "Ensemble":
        """Deserialize a model produced by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(archive)))

    def score(self, inputs: pa.Array) -> np.ndarray:
        """Return the score for each row of feature values."""
        codes = bin_features(inputs, self.edges)
        scores = np.full(len(inputs), self.base)
        for leaf_values, leaf_ids in zip(
            self.leaves, traverse_trees(codes, self.tested, self.cuts)
        ):
            scores += leaf_values.take(leaf_ids)
        return scores


def retain_freed_memory() -> None:
    """Make this process reuse the memory of temporary arrays. Allocating new pages costs more than the arithmetic.

    glibc only returns free memory to the OS once it exceeds twice the largest array freed so far (up to 32 MB).
    """
    np.empty(_RETAINED_MEMORY_BYTES, np.uint8)


def prepare_worker() -> None:
    """Tune a Python worker for running many short tasks.

    Workers run garbage collection after every task, which would otherwise rescan all objects of the imported modules.
    """
    retain_freed_memory()
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def compute_bin_edges(values: Sequence[float], bins: int) -> np.ndarray:
    """Return edges of roughly equal-frequency bins, midway between distinct values. Unused edges are infinite."""
    values = np.array(values, float)
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    edges = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > bins:
        cum_counts = np.cumsum(np.minimum(counts, counts.sum() / bins))
        edges = np.unique(
            edges.take(
                np.searchsorted(cum_counts, np.arange(1, bins) * cum_counts[-1] / bins),
                mode="clip",
            )
        )
    return np.pad(edges, (0, bins - 1 - len(edges)), constant_values=np.inf)


def bin_features(inputs: pa.Array, edges: np.ndarray) -> np.ndarray:
    """Return the bin index of every value, with shape (features, rows). Missing values go in the last bin."""
    values = (
        inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), len(edges))
    )
    return np.array(
        list(map(np.searchsorted, edges, values.T)), np.min_scalar_type(edges.shape[1])
    )


def bin_record_batch(batch: pa.RecordBatch, edges: np.ndarray) -> pa.RecordBatch:
    """Replace the ``inputs`` column with ``codes``, each row's bin indices encoded as bytes."""
    codes = np.ascontiguousarray(bin_features(batch["inputs"], edges).T)
    as_bytes = pa.Array.from_buffers(
        pa.binary(len(edges) * codes.itemsize), len(codes), [None, pa.py_buffer(codes)]
    )
    return batch.select(["key", "label", "weight"]).append_column(
        "codes", as_bytes.cast(pa.binary())
    )


def build_blocks(
    batches: Iterator[pa.RecordBatch], edges: np.ndarray, grouped: bool
) -> Iterator[tuple]:
    """Concatenate batches from ``bin_record_batch`` into blocks of codes, keys, labels and weights.

    If ``grouped``, identical rows of codes are deduplicated and each row's group index is appended to the block.
    """
    dtype = np.min_scalar_type(edges.shape[1])
    target_bytes = _GROUPED_BLOCK_BYTES if grouped else _BLOCK_BYTES
    for first_batch in batches:
        parts, size = [first_batch], first_batch.nbytes
        while size < target_bytes and (batch := next(batches, None)) is not None:
            parts.append(batch)
            size += batch.nbytes
        keys, labels, weights, codes = map(
            pa.concat_arrays, zip(*(part.columns for part in parts))
        )
        columns = [
            keys.to_numpy().astype(np.uint32),
            labels.to_numpy(),
            weights.to_numpy(),
        ]
        if grouped:
            groups = codes.dictionary_encode()
            # Shuffle the groups: in sorted order, consecutive updates hit the same histogram cell and stall the CPU.
            permutation = np.random.default_rng(0).permutation(len(groups.dictionary))
            codes = groups.dictionary.take(permutation.argsort())
            columns.append(
                permutation.take(groups.indices.to_numpy()).astype(
                    np.min_scalar_type(len(codes))
                )
            )
        buffer = codes.cast(pa.binary(len(edges) * dtype.itemsize)).buffers()[1]
        yield np.frombuffer(buffer, dtype, len(codes) * len(edges)).reshape(
            -1, len(edges)
        ).T.copy(), *columns


def subsample_mask(keys: np.ndarray, salt: np.uint32, fraction: float) -> np.ndarray:
    """Return a mask that samples a fraction of the rows, determined only by each row's hashed key and an odd salt."""
    return keys * salt < int(fraction * 2**32)


def sum_sampled_by_group(
    row_stats: np.ndarray,
    groups: np.ndarray,
    keys: np.ndarray,
    salts: Iterable[np.uint32],
    fraction: float,
) -> Iterator[np.ndarray]:
    """Yield per-group sums of the sampled rows for each salt, by subtracting the few excluded rows from the totals."""
    totals = np.zeros(groups.max() + 1, complex)
    np.add.at(totals, groups, row_stats)
    # np.flatnonzero is much faster when more than 10% of the mask is set, which the padding guarantees.
    padding = len(keys) // 8 + 1
    is_excluded = np.ones(len(keys) + padding, bool)
    for salt in salts:
        np.logical_not(subsample_mask(keys, salt, fraction), out=is_excluded[:-padding])
        sums = totals.copy()
        excluded_rows = np.flatnonzero(is_excluded)[:-padding]
        np.subtract.at(sums, groups.take(excluded_rows), row_stats.take(excluded_rows))
        yield sums


def bootstrap_counts(keys: np.ndarray, salt: np.uint32) -> np.ndarray:
    """Return each row's count in a Poisson bootstrap sample. Deterministic in the same way as ``subsample_mask``."""
    return _POISSON_LOOKUP.take(keys * salt >> 32 - _RANDOM_BITS)


def bootstrap_mask(keys: np.ndarray, salt: np.uint32) -> np.ndarray:
    """Return a mask equal to ``bootstrap_counts(keys, salt) > 0``, at a fraction of the cost."""
    return (
        keys * salt
        >= int(_POISSON_LOOKUP.searchsorted(np.uint8(1))) << 32 - _RANDOM_BITS
    )


def traverse_trees(
    codes: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each tree, the index of the last-level node that every row reaches. Trees must have equal depth.

    Row sets are stored as bitsets. Each distinct split is evaluated only once, and there are no per-row node lookups.
    """
    row_count = codes.shape[1]
    depth = thresholds.shape[1].bit_length()
    splits, split_ids = np.unique(
        split_features.astype(np.int64) << 32 | thresholds, return_inverse=True
    )
    goes_right = np.empty((len(splits), math.ceil(row_count / 8)), np.uint8)
    for bitset, split in zip(goes_right, splits.tolist()):
        bitset[:] = np.packbits(codes[split >> 32] > split % 2**32)
    batch_size = max(1, (_TRAVERSAL_BATCH_BITS >> depth) // max(1, row_count))
    # Each level's bitsets overwrite their parents' in place: all left children first, then all right children.
    node_order = [np.zeros(1, np.intp)]
    for _ in range(1, depth):
        node_order.append(
            np.concatenate([2 * node_order[-1] + 1, 2 * node_order[-1] + 2])
        )
    for start in range(0, len(thresholds), batch_size):
        batch_splits = split_ids.reshape(thresholds.shape)[start : start + batch_size]
        bitsets = np.empty((2**depth, len(batch_splits), goes_right.shape[1]), np.uint8)
        bitsets[0], nodes = 255, np.zeros(
            (len(batch_splits), row_count), np.min_scalar_type(thresholds.shape[1])
        )
        for parents in node_order[:depth]:
            left = bitsets[: len(parents)]
            right = bitsets[len(parents) : 2 * len(parents)]
            goes_right.take(batch_splits.T[parents], axis=0, out=right, mode="clip")
            right &= left
            nodes += nodes
            nodes += np.unpackbits(np.bitwise_or.reduce(right), axis=1, count=row_count)
            if parents is not node_order[-1]:
                left ^= right
        yield from nodes


def add_to_tally(
    histogram: np.ndarray,
    codes: Iterable[np.ndarray | None],
    nodes: np.ndarray,
    row_stats: np.ndarray,
) -> None:
    """Accumulate rows into a (candidate feature, node, bin) histogram, skipping features whose codes are None."""
    offsets = (
        nodes.astype(
            np.min_scalar_type(histogram.shape[1] * histogram.shape[2]), copy=False
        )
        * histogram.shape[2]
    )
    for cells, bins in zip(histogram.reshape(len(histogram), -1), codes):
        if bins is not None:
            np.add.at(cells, (offsets + bins).astype(np.intp), row_stats)


def pair_feature_bins(codes: np.ndarray, bins: int) -> np.ndarray:
    """Combine the bins of each pair of features into one joint index, so a single scatter-add covers both."""
    pairs = codes[::2].astype(np.min_scalar_type(bins * bins)) * bins
    pairs[: len(codes) // 2] += codes[1::2]
    return pairs


def unpair_histogram(histogram: np.ndarray, feature_count: int) -> np.ndarray:
    """Marginalize a joint histogram over ``pair_feature_bins`` codes into per-feature histograms."""
    node_count = histogram.shape[1]
    bins = math.isqrt(histogram.shape[2])
    joint = histogram.reshape(len(histogram), node_count, bins, bins)
    return np.stack([joint.sum(axis=3), joint.sum(axis=2)], axis=1).reshape(
        -1, node_count, bins
    )[:feature_count]


def find_feature_bundles(codes: np.ndarray) -> list[FeatureBundle]:
    """Bundle features with few distinct bin combinations (patterns), e.g. one-hot flags, or weekday and weekend flag."""
    groups = [([], np.zeros(codes.shape[1], np.intp))]
    cardinalities = [max(2, np.count_nonzero(np.bincount(bins))) for bins in codes]
    for feature in np.argsort(cardinalities, kind="stable"):
        inputs, patterns = groups[-1]
        joint_codes = (int(codes[feature].max()) + 1) * patterns + codes[feature]
        dense_ids = np.cumsum(np.bincount(joint_codes) > 0) - 1
        if dense_ids[-1] < _MAX_PATTERNS:
            groups[-1] = [*inputs, feature], dense_ids.take(joint_codes)
        elif codes[feature].max() < _MAX_PATTERNS:
            groups.append(([feature], codes[feature].astype(np.intp)))
    return [
        _build_bundle(codes, inputs, patterns)
        for inputs, patterns in groups
        if len(inputs) >= _MIN_BUNDLED_INPUTS
    ]


def _build_bundle(
    codes: np.ndarray, inputs: Sequence[int], patterns: np.ndarray
) -> FeatureBundle:
    bins = codes[:, np.unique(patterns, return_index=True)[1]]
    cells = np.array(
        [(feature, bin_id) for feature in inputs for bin_id in np.unique(bins[feature])]
    )
    return (
        np.array(inputs),
        cells,
        bins[cells[:, 0]] == cells[:, 1:],
        patterns.astype(np.uint8),
    )


def add_bundles_to_histogram(
    histogram: np.ndarray,
    candidates: np.ndarray,
    codes: np.ndarray,
    bundles: Sequence[FeatureBundle],
    nodes: np.ndarray,
    row_stats: np.ndarray,
) -> None:
    """Like ``add_to_tally``, but aggregate rows by pattern once per bundle instead of once per feature."""
    positions = np.full(len(codes), -1)
    positions[candidates] = np.arange(len(candidates))
    for inputs, cells, membership, patterns in bundles:
        by_pattern = np.zeros((1, membership.shape[1], histogram.shape[1]), complex)
        is_candidate = positions[cells[:, 0]] >= 0
        add_to_tally(by_pattern, [nodes], patterns, row_stats)
        features, bins = cells[is_candidate].T
        histogram[positions[features], :, bins] += (
            membership[is_candidate] @ by_pattern[0].view(float)
        ).view(complex)
        positions[inputs] = -1
    add_to_tally(
        histogram,
        (codes[feature] if positions[feature] >= 0 else None for feature in candidates),
        nodes,
        row_stats,
    )


def pack_histograms(histograms: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Encode histograms, which are mostly zeros, as a bitmap of the nonzero entries and their values."""
    values = np.concatenate([histogram.ravel().view(float) for histogram in histograms])
    is_nonzero = values != 0
    return np.packbits(is_nonzero), values.compress(is_nonzero)


def add_packed_histograms(
    histograms: Sequence[np.ndarray], packed: Iterable[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Return the element-wise sums of ``histograms`` and any number of same-shaped ``pack_histograms`` results."""
    flat = [histogram.ravel().view(float) for histogram in histograms]
    values = np.concatenate(flat)
    for bitmap, nonzero_values in packed:
        np.add.at(
            values, np.flatnonzero(np.unpackbits(bitmap).view(bool)), nonzero_values
        )
    sums = np.split(values, np.cumsum([len(array) for array in flat]))
    return [
        total.view(histogram.dtype).reshape(histogram.shape)
        for total, histogram in zip(sums, histograms)
    ]


def best_splits(
    histogram: np.ndarray,
    candidates: np.ndarray,
    l2_penalty: float = 0,
    least_weight: float = 0,
) -> tuple[Level, np.ndarray]:
    """Return each node's best split and its gain. ``candidates`` holds feature indices, either per node or shared."""
    _, node_count, bins = histogram.shape
    left = histogram.cumsum(axis=2).swapaxes(0, 1)
    total = left[:, :1, -1:]
    right = total - left
    parent_score, left_score, right_score = (
        sums.real * compute_leaf_values(sums, l2_penalty)
        for sums in (total, left, right)
    )
    gains = left_score + right_score - parent_score
    is_valid = (gains > _MIN_RELATIVE_GAIN * parent_score) & (
        np.minimum(left.imag, right.imag) >= least_weight
    )
    gains = np.where(is_valid, gains, 0).reshape(node_count, -1)
    best_candidates, thresholds = np.divmod(gains.argmax(axis=1), bins)
    features = np.broadcast_to(candidates, histogram.shape[:2])[
        best_candidates, np.arange(node_count)
    ]
    gains = gains.max(axis=1)
    return (
        features.astype(np.int32),
        np.where(gains > 0, thresholds, bins - 1).astype(np.min_scalar_type(bins - 1)),
    ), gains


def compute_leaf_values(sums: np.ndarray, l2_penalty: float = 0) -> np.ndarray:
    """Return the optimal leaf value for each sum of residuals and weights, or 0 for an empty leaf."""
    return sums.real / np.where(sums.imag > 0, sums.imag + l2_penalty, np.inf)
