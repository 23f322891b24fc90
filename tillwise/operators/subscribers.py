"""Clean the subscriber table and prepare its churn label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from tillwise.operators.columns import (
    coerce_numeric,
    normalize_missing,
    require_columns,
)
from tillwise.operators.profiling import infer_column_types

CUSTOMER_KEY = "customer_id"
CHURN_COLUMN = "churn"
CHARGES_COLUMN = "total_charges"


def clean_subscribers(raw_df: DataFrame) -> DataFrame:
    """Normalize missing values and, if ``total_charges`` exists, cast it to numeric and drop rows where it is null."""
    df = normalize_missing(raw_df)
    if CHARGES_COLUMN not in df.columns:
        return df
    return coerce_numeric(df, [CHARGES_COLUMN]).filter(isnotnull(CHARGES_COLUMN))


def with_label(subscribers_df: DataFrame) -> DataFrame:
    """Replace ``churn`` with ``label``: 1 for exactly ``Yes``, 0 for exactly ``No``, otherwise null."""
    churn = require_columns(subscribers_df, [CHURN_COLUMN], "subscribers")[CHURN_COLUMN]
    return subscribers_df.withColumn(
        "label", when(churn == "Yes", 1).when(churn == "No", 0)
    ).drop(CHURN_COLUMN)


def filter_labelled(subscribers_df: DataFrame) -> DataFrame:
    """Derive ``label`` and keep only the subscribers for which it is not null."""
    return with_label(subscribers_df).filter("label IS NOT NULL")


def class_weights(
    negative_count: Column | int, positive_count: Column | int
) -> dict[str, Column]:
    """Return two weight expressions that balance the classes: one averages 1, the other rescales only the positives."""
    negative_count = lit(negative_count).cast("double")
    positive_count = lit(positive_count).cast("double")
    class_count = when(col("label") == 1, positive_count).otherwise(negative_count)
    return {
        "balanced_weight": (negative_count + positive_count) / (2 * class_count),
        "boosted_weight": negative_count / class_count,
    }


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add both ``class_weights`` columns, computed from the label counts of ``df``."""
    label_counts = df.agg(
        expr("array(count_if(label = 0), count_if(label = 1))")
    ).scalar()
    weights = class_weights(expr("_counts[0]"), expr("_counts[1]"))
    return df.withColumn("_counts", label_counts).withColumns(weights).drop("_counts")


def infer_column_roles(string_df: DataFrame) -> DataFrame:
    """Infer the type and model role (id, label, numeric or categorical) of each column in a subscriber file."""
    column_name = col("column_name")
    role = (
        when(column_name == CUSTOMER_KEY, "id")
        .when(column_name == CHURN_COLUMN, "label")
        .when(col("kind").isin("integer", "decimal"), "numeric")
        .otherwise("categorical")
    )
    return infer_column_types(string_df).withColumn("column_role", role)
