"""64-bit SimHash over sliding windows of features, with blocking keys to find all similar fingerprints. JVM only.

A window spans two segments of ``stride`` features and slides by one segment. A segment's 64 vote counters are packed
into the bytes of eight longs (lanes), so counting a feature takes eight additions. Segments for larger strides are
summed from those of smaller strides, so each feature is counted once regardless of the number of window sizes.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from tillwise.functions.values import record
from tillwise.llm.expressions import indices, let

# Number of features per window. Each counter holds at most 127 votes.
WINDOW_SIZES = (1, 2, 4, 8, 16, 32, 64)
BLOCKS = 4

# Shorter windows often match across unrelated texts.
_MIN_HALF_SIZE = 8
_BLOCK_BITS = 64 // BLOCKS
_BYTE_LSB_MASK = 0x0101010101010101
_LANES = range(8)


def window_stride(size: int) -> int:
    """Return the number of features between the starts of consecutive windows."""
    return max(1, size // 2)


def max_window_size(n_features: Column) -> Column:
    """Return the largest window size for which a passage contains a full window regardless of its start offset."""
    return greatest(
        *[
            when(n_features >= size + window_stride(size) - 1, size)
            for size in WINDOW_SIZES
        ]
    )


def candidate_window_sizes(size: Column) -> Column:
    """Return an array of ``size`` and, unless it is below the minimum, half of ``size``.

    If ``size`` fits a passage, at least one half-size window is unaffected by any single edit.
    """
    half_size = shiftright(size, 1)
    return when(half_size >= _MIN_HALF_SIZE, array(size, half_size)).otherwise(
        array(size)
    )


def strided_simhashes(features: Column, sizes: Sequence[int]) -> Column:
    """Return one (size, stride, simhashes) struct per window size from an array of hashes. ``sizes`` must ascend."""

    def build_levels(
        parts: Column,
        part_size: int,
        get_votes: Callable,
        remaining_sizes: Sequence[int],
    ) -> Column:
        size, *larger_sizes = remaining_sizes
        stride = window_stride(size)
        parts_per_segment = stride // part_size

        def hash_segments(segments: Column) -> Column:
            simhashes = _combine_sliding_windows(
                segments,
                size // stride,
                1,
                lambda window: _majority_bits(_sum_votes(window, _segment_votes), size),
            )
            level = array(
                record(size=lit(size), stride=lit(stride), simhashes=simhashes)
            )
            return (
                concat(
                    level, build_levels(segments, stride, _segment_votes, larger_sizes)
                )
                if larger_sizes
                else level
            )

        return let(
            _combine_sliding_windows(
                parts,
                parts_per_segment,
                parts_per_segment,
                lambda window: _pack_segment(_sum_votes(window, get_votes)),
            ),
            hash_segments,
        )

    return let(
        features,
        lambda bound_features: build_levels(bound_features, 1, _feature_votes, sizes),
    )


def simhash_at(features: Column, start: Column, size: Column) -> Column:
    """Compute the SimHash of a single window. ``features`` must be a materialized column or a bound variable."""

    def add_votes(acc: Column, offset: Column) -> Column:
        return _pack_segment(
            [
                _segment_votes(acc, lane)
                + _feature_votes(features[start + offset], lane)
                for lane in _LANES
            ]
        )

    def to_simhash(acc: Column) -> Column:
        return _majority_bits([_segment_votes(acc, lane) for lane in _LANES], size)

    return aggregate(
        indices(size),
        _pack_segment([lit(0).cast("long") for _ in _LANES]),
        add_votes,
        to_simhash,
    )


def block_keys(simhash: Column, size: Column) -> Column:
    """Return one join key per fingerprint block. Keys only match between windows of the same size."""
    block_values = [
        shiftright(simhash, block * _BLOCK_BITS).bitwiseAND(2**_BLOCK_BITS - 1)
        for block in range(BLOCKS)
    ]
    return array(
        *[
            shiftleft(size * BLOCKS + block, _BLOCK_BITS) + value
            for block, value in enumerate(block_values)
        ]
    )


def block_flip_masks(radius: int) -> list[int]:
    """Return all XOR masks by which the closest block of two fingerprints within Hamming ``radius`` can differ."""
    bit_combinations = (
        bits
        for n_flips in range(radius // BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _combine_sliding_windows(
    parts: Column, length: int, step: int, combine: Callable[[list[Column]], Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``length`` elements, advancing by ``step``."""
    field_names = [f"part{offset}" for offset in range(length)]
    last_start = F.size(parts) - length
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(step))).otherwise(
        indices(lit(0))
    )
    windows = transform(
        starts,
        lambda start: record(
            **{name: parts[start + offset] for offset, name in enumerate(field_names)}
        ),
    )
    return transform(
        windows, lambda window: combine([window[name] for name in field_names])
    )


def _feature_votes(feature: Column, lane: int) -> Column:
    return shiftright(feature, lane).bitwiseAND(_BYTE_LSB_MASK)


def _segment_votes(segment: Column, lane: int) -> Column:
    return segment[f"lane{lane}"]


def _pack_segment(lanes: list[Column]) -> Column:
    return struct(*[votes.alias(f"lane{lane}") for lane, votes in enumerate(lanes)])


def _sum_votes(
    parts: list[Column], get_votes: Callable[[Column, int], Column]
) -> list[Column]:
    return [reduce(add, [get_votes(part, lane) for part in parts]) for lane in _LANES]


def _majority_bits(lanes: list[Column], size: Column | int) -> Column:
    """Return the bits set in more than half of ``size`` features. The bias makes only those counters reach 64."""
    bias = (63 - shiftright(lit(size), 1)) * lit(_BYTE_LSB_MASK)
    lane_bits = [
        shiftleft(shiftright(votes + bias, 6).bitwiseAND(_BYTE_LSB_MASK), lane)
        for lane, votes in enumerate(lanes)
    ]
    return reduce(lambda acc, bits: acc.bitwiseOR(bits), lane_bits)
