"""Detect feature drift between a model's training data and the data it scores."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    when,
)

from tillwise.functions.values import empty_to_null, double_or_null, quoted
from tillwise.operators.columns import select_features
from tillwise.operators.ranking import running_totals

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
MIN_SHARE = 1e-4


def compute_psi(
    df: DataFrame, is_labelled: Column, exclude: Collection[str], bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) for unlabelled versus labelled rows.

    Numeric features are binned at the exact quantiles of the labelled rows, categorical features get one bin per
    value, and missing values share one bin. ``unseen_rows`` counts rows in bins with no labelled rows. PSI is null if
    either group is empty. By convention, PSI >= 0.1 warrants investigation and PSI >= 0.25 warrants retraining.
    """
    numeric_cols, categorical_cols = select_features(df, exclude)
    bin_edges = (
        _compute_quantile_edges(df.filter(is_labelled), numeric_cols, bins)
        if numeric_cols
        else {}
    )

    def assign_bin(name: str) -> Column:
        if name in categorical_cols:
            return empty_to_null(col(quoted(name)).cast("string")).alias(name)
        value = double_or_null(name)
        bin_index = sum(
            [(value > edge).cast("int") for edge in bin_edges.get(name, ())], lit(0)
        )
        return when(value.isNotNull(), bin_index).cast("string").alias(name)

    binned_df = df.select(
        is_labelled.alias("_labelled"),
        *map(assign_bin, numeric_cols + categorical_cols),
    )
    bin_counts_df = (
        binned_df.unpivot("_labelled", None, "column_name", "bin")
        .groupBy("column_name", "bin")
        .agg(
            expr("count_if(_labelled) AS labelled"),
            expr("count_if(NOT _labelled) AS unlabelled"),
        )
    )
    sizes = dict(
        zip(
            ("labelled", "unlabelled"),
            df.agg(count_if(is_labelled), count_if(~is_labelled)).first(),
        )
    )
    p, q = (
        greatest(col(group) / max(size, 1), lit(MIN_SHARE))
        for group, size in sizes.items()
    )
    return bin_counts_df.groupBy("column_name").agg(
        *[F.sum(group).alias(f"{group}_rows") for group in sizes],
        expr("sum(if(labelled = 0, unlabelled, 0)) AS unseen_rows"),
        when(lit(all(sizes.values())), F.sum((q - p) * log(q / p))).alias("psi"),
    )


def _compute_quantile_edges(
    df: DataFrame, columns: list[str], bins: int
) -> dict[str, list[float]]:
    """Return each column's distinct bin edges, where edge k has rank ceil(k * m / bins) among its m valid values."""
    values_df = df.unpivot(
        [], [double_or_null(name).alias(name) for name in columns], "name", "value"
    ).dropna()
    cumulative_df = running_totals(values_df, ["name"], ["value"], {"n": count("*")})
    edge_rank = f"(k * n_total + {bins - 1}) div {bins}"
    is_edge = f"exists(sequence(1, {bins - 1}), k -> {edge_rank} BETWEEN n_upto - n + 1 AND n_upto)"
    return dict(
        cumulative_df.filter(is_edge)
        .groupBy("name")
        .agg(collect_list("value"))
        .collect()
    )
