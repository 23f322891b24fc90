"""Split arbitrarily large groups into tiles of bounded size, so that one task can run each tile's comparisons.

Members are grouped by ``leader`` and have ``node``, ``size`` and ``label`` columns. Each group is hash-partitioned into
parts of roughly ``load`` shingles. A tile is a pair of parts, ``low`` and ``high``, and each member is replicated to
every tile that includes its part.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.expressions import indices
from tillwise.llm.frames import stored

# Fixed cost added to each member's size, which also bounds the number of members per part.
_MEMBER_OVERHEAD = 250


def star_tiles(members: DataFrame, load: int) -> DataFrame:
    """Pair the first part of each group with every other part. The cost is linear in the group size."""
    n_parts = greatest(ceil(F.sum(_member_cost()) / load), lit(2)).alias("parts")
    members = members.join(stored(members.groupBy("leader").agg(n_parts)), "leader")
    partitioned_df = members.withColumn("part", pmod(xxhash64("node"), "parts"))
    return _assign_tiles(
        partitioned_df.selectExpr(
            "*", "least(part, 1) AS first", "if(part = 0, 1, parts) AS end"
        )
    )


def covering_tiles(members: DataFrame, load: int) -> DataFrame:
    """Assign tiles so that every pair of members in a group shares at least one tile.

    Pairs are exempt if both members have the group's highest-cost label or both are flagged ``is_aloof``.
    """
    flagged_cost = when(col("is_aloof"), _member_cost()).otherwise(0)
    label_costs_df = members.groupBy("leader", "label").agg(
        F.sum(_member_cost()).alias("load"), F.sum(flagged_cost).alias("aloof")
    )
    dominant_label = F.max(struct("load", "label", "aloof"))
    remaining_flagged_cost = F.sum("aloof") - dominant_label["aloof"]
    part_counts_df = label_costs_df.groupBy("leader").agg(
        dominant_label["label"].alias("heaviest"),
        ceil(dominant_label["load"] / load).alias("settled_parts"),
        ceil(remaining_flagged_cost / load).alias("aloof_parts"),
        ceil(
            (F.sum("load") - dominant_label["load"] - remaining_flagged_cost) / load
        ).alias("other_parts"),
    )
    part_range_expr = """inline(array(CASE
        WHEN label = heaviest THEN struct(0L AS start, settled_parts AS width, false AS meets_own_kind)
        WHEN is_aloof THEN struct(settled_parts AS start, aloof_parts AS width, false AS meets_own_kind)
        ELSE struct(settled_parts + aloof_parts AS start, other_parts AS width, true AS meets_own_kind) END))"""
    part_ranges_df = members.join(stored(part_counts_df), "leader").selectExpr(
        "*", part_range_expr
    )
    partitioned_df = part_ranges_df.withColumn(
        "part", col("start") + pmod(xxhash64("node"), "width")
    ).selectExpr(
        "*",
        "settled_parts + aloof_parts + other_parts AS parts",
        "if(meets_own_kind, part, start) AS first",
        "if(meets_own_kind, part + 1, start + width) AS end",
    )
    return _assign_tiles(partitioned_df)


def _member_cost() -> Column:
    return col("size") + _MEMBER_OVERHEAD


def _assign_tiles(partitioned_df: DataFrame) -> DataFrame:
    """Pair each member's ``part`` with every part in ``[0, parts)`` outside the range ``[first, end)``."""
    trailing_parts = transform(
        indices(col("parts") - col("end")), lambda offset: col("end") + offset
    )
    paired_df = partitioned_df.withColumn(
        "mate", explode(concat(indices(col("first")), trailing_parts))
    )
    low = least("part", "mate").alias("low")
    high = greatest("part", "mate").alias("high")
    return paired_df.select("leader", low, high, "node", "label")
