"""Profile a DataFrame: shape, missing values, inferred types, value frequencies and summary statistics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    every,
    expr,
    floor,
    inline,
    lit,
    negative,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from tillwise.functions.parsing import BOOLEAN_PATTERN, DECIMAL_PATTERN, INTEGER_PATTERN
from tillwise.functions.values import empty_to_null, double_or_null, quoted, record
from tillwise.operators.ranking import running_totals
from tillwise.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    build_aggs: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``columns`` in a single pass, then unpivot the result to one row per group and column."""
    records = [record(**{label_col: lit(name)}, **build_aggs(name)) for name in columns]
    return (
        df.groupBy(*by)
        .agg(array(*records).alias("records"))
        .select(*by, inline("records"))
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's null (including NaN) and blank string counts, along with the table's shape."""
    dtypes = dict(df.dtypes)
    shape = {"row_count": count("*"), "column_count": lit(len(dtypes))}

    def build_aggs(name: str) -> dict[str, Column]:
        is_nan = (
            f"isnan({quoted(name)})" if dtypes[name] in ("double", "float") else "false"
        )
        is_blank = f"trim({quoted(name)}) = ''" if dtypes[name] == "string" else "false"
        return {
            **shape,
            "null_count": expr(f"count_if({quoted(name)} IS NULL OR {is_nan})"),
            "blank_count": expr(f"count_if({is_blank})"),
        }

    return aggregate_per_column(df, df.columns, "column_name", build_aggs)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer each string column's narrowest type from its non-empty values: integer, decimal, boolean or text."""
    columns = df.columns
    patterns = {
        "integer": INTEGER_PATTERN,
        "decimal": DECIMAL_PATTERN,
        "boolean": BOOLEAN_PATTERN,
    }

    def build_aggs(name: str) -> dict[str, Column]:
        text = empty_to_null(quoted(name))
        candidate_types = [
            when(every(text.rlike(pattern)), type_name)
            for type_name, pattern in patterns.items()
        ]
        return {
            "column_no": lit(columns.index(name) + 1),
            "filled_count": count(text),
            "kind": coalesce(*candidate_types, lit("text")),
        }

    return aggregate_per_column(df, columns, "column_name", build_aggs)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values and rank them by frequency. The columns must share a data type."""
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    counts = materialize(
        values.groupBy("column_name", "value").agg(negative(count("*")).alias("rarity"))
    )
    return running_totals(
        counts, ["column_name"], ["rarity", "value"], {"values": count("*")}
    ).selectExpr(
        "column_name",
        "value",
        "-rarity AS row_count",
        "int(values_upto) AS frequency_rank",
    )


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return a column's sorted distinct non-null values, for use as filter options."""
    return df.select(name).dropna().distinct().orderBy(name)


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles per group and column.

    Spark's exact ``percentile`` collects a group's values in one task; running totals keep the work distributed.
    """
    keys = [*by, "measure"]
    stats = aggregate_per_column(
        df,
        columns,
        "measure",
        lambda name: _summary_aggregates(double_or_null(name)),
        by,
    )
    numeric_df = df.select(*by, *[double_or_null(name).alias(name) for name in columns])
    values = numeric_df.unpivot(list(by), None, "measure", "value").filter(
        "value IS NOT NULL"
    )
    cumulative_counts = running_totals(values, keys, ["value"], {"rows": count("*")})
    quartiles = cumulative_counts.groupBy(struct(*keys).alias("group")).agg(
        *[
            _interpolated_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ]
    )
    summary = stats.withColumn("group", struct(*keys)).join(quartiles, "group", "left")
    return summary.select(
        *keys, "value_count", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``describe`` statistics in a single pass. Quartiles are approximate; the rest are exact."""
    probabilities = lit(list(QUARTILES.values()))

    def build_aggs(name: str) -> dict[str, Column]:
        value = double_or_null(name)
        return {
            **_summary_aggregates(value),
            "quartiles": percentile_approx(value, probabilities, SKETCH_ACCURACY),
        }

    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return aggregate_per_column(df, columns, "measure", build_aggs).selectExpr(
        "measure",
        "value_count",
        "mean",
        "std",
        "min_value",
        *quartile_exprs,
        "max_value",
    )


def _summary_aggregates(value: Column) -> dict[str, Column]:
    return {
        "value_count": count(value),
        "mean": avg(value),
        "std": stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def _interpolated_quantile(probability: float) -> Column:
    """Compute a linearly interpolated quantile from cumulative counts.

    The value at a 0-based sorted position is the smallest one whose cumulative count exceeds that position.
    """
    position = (col("rows_total") - 1) * probability
    lower, upper = (
        F.min(when(col("rows_upto") > round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position % 1)
