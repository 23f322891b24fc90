"""Exact ranks, top-fraction cutoffs and running totals for tables too large to sort in a single task.

Rows are range-partitioned by sort key. Per-range row counts give each range's offset, so ranges can
be sorted independently, and a top-fraction cutoff needs to sort only one of them.
Range assignment depends only on a row's own values, so it is deterministic across task retries.

A sort order is a list of ascending columns, nulls first. End it with a unique id to make the result
deterministic and to avoid skew when many rows have the same score.
"""

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    isnull,
    lit,
    negative,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tillwise.functions.targeting import fraction_to_count
from tillwise.functions.values import ColumnOrName, column, record

# These limit what is collected to the driver: at most MAX_RANGES * SAMPLES_PER_RANGE * 2 keys.
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 16
RANGES_PER_CORE = 8
MIN_RANGE_ROWS = 1_000
TARGET_RANGE_ROWS = 1_000_000

_RANGE_COLUMN = "_range"
# JSON timestamps default to millisecond precision, but keys must round-trip exactly.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

SortOrder = Sequence[ColumnOrName]


def descending_score_order(
    score: ColumnOrName, *tiebreakers: ColumnOrName
) -> SortOrder:
    """Build a sort order by descending score, then ``tiebreakers``. Null scores become NaN, which sorts last."""
    return [when(isnull(score), math.nan).otherwise(negative(score)), *tiebreakers]


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning of a sort order. ``boundaries`` holds the JSON lower bound of each range but the first."""

    order: SortOrder
    key_type: StructType
    boundaries: Sequence[str] = ()

    @classmethod
    def sampled(cls, rows: DataFrame, order: SortOrder) -> "KeyRanges":
        """Estimate ranges of roughly equal size from a sample. Sampling affects balance only, never results."""
        single_range = cls._undivided(rows, order)
        row_count = rows.count()
        num_ranges = _choose_range_count(rows, row_count)
        sample_size = num_ranges * SAMPLES_PER_RANGE
        sample = (
            rows.sample(sample_size / max(sample_size, row_count), seed=0)
            .select(single_range.key.alias("key"))
            .limit(2 * sample_size)
        )
        keys = [
            key
            for (key,) in sample.sortWithinPartitions("key")
            .select(to_json("key", _LOSSLESS_JSON_OPTIONS))
            .collect()
        ]
        return replace(
            single_range,
            boundaries=[
                keys[len(keys) * range_id // num_ranges]
                for range_id in range(1, num_ranges)
                if keys
            ],
        )

    @classmethod
    def hashed(cls, rows: DataFrame, order: SortOrder) -> "KeyRanges":
        """Build equal-width ranges, without sampling, for a sort order that starts with a 64-bit hash."""
        num_ranges = _choose_range_count(rows, rows.count())
        lower_bounds = [
            range_id * 2**64 // num_ranges - 2**63 for range_id in range(1, num_ranges)
        ]
        return replace(
            cls._undivided(rows, order),
            boundaries=[json.dumps({"k0": bound}) for bound in lower_bounds],
        )

    @classmethod
    def _undivided(cls, rows: DataFrame, order: SortOrder) -> "KeyRanges":
        schema = rows.select(*order).schema
        return cls(
            order,
            StructType(
                [
                    StructField(f"k{index}", field.dataType)
                    for index, field in enumerate(schema)
                ]
            ),
        )

    @property
    def key(self) -> Column:
        """The sort columns as a single comparable struct."""
        return record(**dict(zip(self.key_type.names, map(column, self.order)))).cast(
            self.key_type
        )

    def literal(self, key_json: str) -> Column:
        """Parse a collected JSON key into a constant column that can be compared with ``key``."""
        return from_json(lit(key_json), self.key_type, _LOSSLESS_JSON_OPTIONS)

    def prefix(self, length: int) -> "KeyRanges":
        """Return ranges with the same boundaries, using only the first ``length`` sort columns."""
        return replace(self, order=self.order[:length], key_type=self.key_type[:length])

    def before(self, range_id: int) -> Column:
        """Return a predicate matching rows in the ranges before ``range_id``."""
        if not 0 < range_id <= len(self.boundaries):
            return lit(range_id > 0)
        return self.key < self.literal(self.boundaries[range_id - 1])

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's range id, using a binary search that is unrolled to allow Spark code generation."""
        lower_bounds = from_json(
            lit(f"[{','.join(self.boundaries)}]"),
            ArrayType(self.key_type),
            _LOSSLESS_JSON_OPTIONS,
        )
        rows = rows.withColumns(
            {"_key": self.key, "_starts": lower_bounds, _RANGE_COLUMN: lit(0)}
        )
        for bit in reversed(range(len(self.boundaries).bit_length())):
            step = (
                f"if(_key >= get(_starts, {_RANGE_COLUMN} + {2**bit - 1}), {2**bit}, 0)"
            )
            rows = rows.withColumn(_RANGE_COLUMN, expr(f"{_RANGE_COLUMN} + {step}"))
        return rows.drop("_key", "_starts")


class Ranking:
    """Global row numbering for a sort order. The input is scanned more than once, so it must be deterministic."""

    def __init__(self, rows: DataFrame, order: SortOrder | KeyRanges):
        self._rows = rows
        self._ranges = _as_ranges(rows, order)
        (self._starts,) = _compute_range_offsets(rows, self._ranges, [lit(True)])

    @property
    def total(self) -> int:
        """The total row count."""
        return self._starts[-1]

    def numbered(
        self, output_col: str, start: int = 1, limit: int | None = None
    ) -> DataFrame:
        """Add consecutive row numbers from ``start``. Ranges beyond ``limit`` rows are pruned before the shuffle."""
        rows = self._rows
        if limit is not None:
            rows = rows.filter(self._ranges.before(bisect_left(self._starts, limit)))
        offsets = ", ".join(
            f"{rows_before + start - 1}L" for rows_before in self._starts
        )
        local_rank = F.row_number().over(
            Window.partitionBy(_RANGE_COLUMN).orderBy(*self._ranges.order)
        )
        ranked = self._ranges.assign(rows).withColumn(
            output_col, expr(f"array({offsets})[{_RANGE_COLUMN}]") + local_rank
        )
        return (
            ranked if limit is None else ranked.filter(col(output_col) < start + limit)
        ).drop(_RANGE_COLUMN)


@dataclass(frozen=True)
class Cutoff:
    """A shuffle-free predicate, ``selected``, that matches the first ``taken`` of a group's ``total`` rows."""

    total: int
    taken: int
    selected: Column


def find_cutoffs(
    rows: DataFrame,
    order: SortOrder | KeyRanges,
    group_filters: Sequence[Column],
    limits_fn: Callable[[list[int]], Sequence[int]],
) -> list[Cutoff]:
    """Find top-N cutoffs for several groups at once. The sort key must be unique within each group.

    ``group_filters`` are predicates that may overlap; ``limits_fn`` maps the group sizes to a row limit per group.
    """
    ranges = _as_ranges(rows, order)
    offsets = _compute_range_offsets(rows, ranges, group_filters)
    totals = [group_offsets[-1] for group_offsets in offsets]
    selected_counts = [
        min(limit, total)
        for limit, total in zip(limits_fn(totals), totals, strict=True)
    ]

    cutoff_positions = {}
    for index, group_offsets in enumerate(offsets):
        if 0 < selected_counts[index] < totals[index]:
            range_id = bisect_left(group_offsets, selected_counts[index]) - 1
            cutoff_positions[index] = (
                range_id,
                selected_counts[index] - group_offsets[range_id],
            )
    cutoff_keys = _lookup_keys_at(rows, ranges, group_filters, cutoff_positions)

    def build_predicate(index: int) -> Column:
        within_cutoff = (
            ranges.key <= cutoff_keys[index]
            if index in cutoff_positions
            else lit(selected_counts[index] > 0)
        )
        return coalesce(group_filters[index] & within_cutoff, lit(False))

    return [
        Cutoff(totals[index], selected_counts[index], build_predicate(index))
        for index in range(len(group_filters))
    ]


def find_cutoff(
    rows: DataFrame, order: SortOrder | KeyRanges, limit_fn: Callable[[int], int]
) -> Cutoff:
    """Find the cutoff that selects the first ``limit_fn(row_count)`` rows."""
    return find_cutoffs(rows, order, [lit(True)], lambda totals: [limit_fn(totals[0])])[
        0
    ]


def find_top_fraction_cutoff(
    rows: DataFrame, order: SortOrder | KeyRanges, fraction: float
) -> Cutoff:
    """Find the cutoff that selects exactly the first ``ceil(n * fraction)`` rows."""
    return find_cutoff(rows, order, lambda total: fraction_to_count(total, fraction))


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    output_col: str = "row_no",
) -> DataFrame:
    """Return the first ``n`` rows per group, numbered from 1. ``order`` may include descending columns.

    For ``n`` up to 1,000, Spark applies the limit before the shuffle, which keeps skewed groups small.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(output_col, row_number).filter(col(output_col) <= n)


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, Column],
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Compute running totals for groups of any size, with one row per group and distinct value of ``order``.

    ``aggs`` must be additive aggregates. Each is returned with ``<name>_upto``, its cumulative sum within
    the group including the current value, and ``<name>_total``, its sum over the whole group.
    """
    ranges = ranges or KeyRanges.sampled(rows, order)
    aggregated = rows.groupBy(*by, *order).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    # Wrap the group keys in a struct to make the join null-safe.
    aggregated = ranges.assign(aggregated).withColumn("_group", struct(*by))

    group_window = Window.partitionBy("_group").orderBy(_RANGE_COLUMN)
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        aggregated.groupBy("_group", _RANGE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in aggs])
        .select(
            "_group",
            _RANGE_COLUMN,
            *[
                F.sum(name).over(preceding_ranges).alias(f"{name}_upto")
                for name in aggs
            ],
            *[F.sum(name).over(all_ranges).alias(f"{name}_total") for name in aggs],
        )
    )

    cumulative_window = (
        Window.partitionBy("_group", _RANGE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{name}_upto": zeroifnull(f"{name}_upto") + F.sum(name).over(cumulative_window)
        for name in aggs
    }
    return (
        aggregated.join(offsets, ["_group", _RANGE_COLUMN])
        .withColumns(running_sums)
        .drop("_group", _RANGE_COLUMN)
    )


def _as_ranges(rows: DataFrame, order: SortOrder | KeyRanges) -> KeyRanges:
    return order if isinstance(order, KeyRanges) else KeyRanges.sampled(rows, order)


def _choose_range_count(rows: DataFrame, row_count: int) -> int:
    """Choose enough ranges to use all cores and keep each sort small, while avoiding tiny ranges."""
    target_count = max(
        RANGES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism,
        row_count // TARGET_RANGE_ROWS,
    )
    return max(2, min(target_count, row_count // MIN_RANGE_ROWS, MAX_RANGES))


def _compute_range_offsets(
    rows: DataFrame, ranges: KeyRanges, group_filters: Sequence[Column]
) -> list[list[int]]:
    """Return, per group, the number of rows preceding each range. The last entry is the group's size."""
    counts = (
        ranges.assign(rows)
        .groupBy(_RANGE_COLUMN)
        .agg(array(*map(count_if, group_filters)))
    )
    sizes = dict(counts.collect())
    sizes_by_range = [
        sizes.get(range_id, [0] * len(group_filters))
        for range_id in range(len(ranges.boundaries) + 1)
    ]
    return [
        list(accumulate(group_sizes, initial=0)) for group_sizes in zip(*sizes_by_range)
    ]


def _lookup_keys_at(
    rows: DataFrame,
    ranges: KeyRanges,
    group_filters: Sequence[Column],
    positions: Mapping[int, tuple[int, int]],
) -> dict[int, Column]:
    """Look up one key per group in a single scan. ``positions`` maps a group index to (range id, rank in range)."""
    if not positions:
        return {}
    targets_by_range = defaultdict(list)
    for group_index, (range_id, local_rank) in positions.items():
        targets_by_range[range_id].append(
            f"named_struct('group_no', {group_index}, 'wanted', {local_rank})"
        )
    when_clauses = " ".join(
        f"WHEN {range_id} THEN array({', '.join(targets)})"
        for range_id, targets in targets_by_range.items()
    )
    matched_keys = (
        ranges.assign(rows)
        .select(
            ranges.key.alias("key"),
            array(*group_filters).alias("is_member"),
            expr(f"inline(CASE {_RANGE_COLUMN} {when_clauses} END)"),
        )
        .filter("is_member[group_no]")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("group_no").orderBy("key"))
        )
        .filter("place = wanted")
        .select("group_no", to_json("key", _LOSSLESS_JSON_OPTIONS))
    )
    return {
        group_index: ranges.literal(key) for group_index, key in matched_keys.collect()
    }
