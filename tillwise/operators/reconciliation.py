"""Reconcile total, region, category and region-category forecasts so that they sum consistently.

Uses weighted least squares: it minimizes the sum of squared adjustments, each divided by the size of its series, so
larger series absorb more of the adjustment. At the optimum, each region-category forecast changes by its size times the
sum of a region term and a category term. The category terms are eliminated in Spark, so any number of categories is
supported; this leaves a small linear system with one unknown per region, which is solved on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from tillwise.operators.sales import GRAIN_KEYS, at_every_grain
from tillwise.scratch import materialize

MAX_REGIONS = 1_000


def reconcile(base_forecasts: DataFrame, max_regions: int = MAX_REGIONS) -> DataFrame:
    """Add the reconciled ``yhat`` to an input with ``GRAIN_KEYS`` and ``base_yhat``, one row per series.

    Aggregate series with no underlying region-category rows get 0.
    """
    weighted = base_forecasts.withColumn("size", expr("greatest(abs(base_yhat), 1D)"))
    regions = (
        weighted.filter("grain = 'region'")
        .orderBy("sales_region")
        .take(max_regions + 1)
    )
    if len(regions) > max_regions:
        raise ValueError(
            f"There are more than {max_regions} regions; raise max_regions"
        )
    categories = weighted.filter("grain = 'category'").selectExpr(
        "category", "base_yhat AS own_yhat", "size AS own_size"
    )
    category_window = Window.partitionBy("category")
    bottom_level = materialize(
        weighted.filter("grain = 'region_category'")
        .join(categories, "category")
        .withColumn("stiffness", col("own_size") + F.sum("size").over(category_window))
        .withColumn("gap", col("own_yhat") - F.sum("base_yhat").over(category_window))
    )
    terms = (
        _solve_region_terms(
            bottom_level, regions, weighted.filter("grain = 'total'").first()
        )
        if regions
        else {"": 0.0}
    )
    region_term = map_from_arrays(lit(list(terms)), lit(list(terms.values())))[
        col("sales_region")
    ]
    category_term = (
        col("gap") - F.sum(col("size") * region_term).over(category_window)
    ) / col("stiffness")
    adjusted_yhat = (
        col("base_yhat") + col("size") * (region_term + category_term)
    ).alias("yhat")
    all_grains = at_every_grain(
        bottom_level.select("sales_region", "category", adjusted_yhat)
    )
    reconciled = all_grains.groupBy(*GRAIN_KEYS).agg(F.sum("yhat").alias("yhat"))
    return base_forecasts.join(reconciled, list(GRAIN_KEYS), "left").fillna(
        0.0, ["yhat"]
    )


def _solve_region_terms(
    bottom_level: DataFrame, regions: list, total_row
) -> dict[str, float]:
    """Solve the linear system for the region terms. The last unknown is the Lagrange multiplier for the total."""
    region_index = {region.sales_region: index for index, region in enumerate(regions)}
    num_regions = len(regions)
    coefficients = np.zeros((num_regions, num_regions))
    residuals = np.array([region.base_yhat for region in regions])
    region_sums = (
        bottom_level.groupBy("sales_region")
        .agg(F.sum("size"), expr("sum(base_yhat + size * gap / stiffness)"))
        .collect()
    )
    for name, size, adjusted_sum in region_sums:
        coefficients[region_index[name], region_index[name]] = size
        residuals[region_index[name]] -= adjusted_sum
    region_pairs = bottom_level.join(
        bottom_level.selectExpr(
            "category", "sales_region AS other", "size AS other_size"
        ),
        "category",
    )
    couplings = region_pairs.groupBy("sales_region", "other").agg(
        expr("sum(size * other_size / stiffness)")
    )
    for name, other_name, coupling in couplings.collect():
        coefficients[region_index[name], region_index[other_name]] -= coupling
    sizes = np.array([region["size"] for region in regions])
    system_matrix = np.block(
        [
            [coefficients + np.diag(sizes), -sizes[:, None]],
            [coefficients.sum(axis=0), total_row["size"]],
        ]
    )
    solution = np.linalg.solve(
        system_matrix,
        [
            *residuals,
            total_row.base_yhat - sum(adjusted_sum for *_, adjusted_sum in region_sums),
        ],
    )
    return dict(zip(region_index, solution.tolist()))
