"""Schema-aware operators for validating, normalizing and filtering columns."""

import math
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from tillwise.functions.parsing import parse_unbounded_number
from tillwise.functions.values import nan_to_null, quoted


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return df.toDF(*map(str.strip, df.columns))


def require_columns(
    df: DataFrame, column_names: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise a ValueError listing all missing required columns."""
    existing_columns = df.columns
    if missing := [name for name in column_names if name not in existing_columns]:
        raise ValueError(
            f"The {table_name} lack the column(s) {', '.join(missing)}; found {', '.join(existing_columns)}"
        )
    return df


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: nan_to_null(quoted(name)) for name in float_columns})


def coerce_numeric(
    df: DataFrame, column_names: Iterable[str], default: float | None = None
) -> DataFrame:
    """Cast columns to double: booleans become 0 or 1; null, unparseable and non-finite values become ``default``."""

    def to_double(name: str) -> Column:
        value = col(quoted(name))
        is_boolean = isinstance(df.schema[name].dataType, BooleanType)
        return parse_unbounded_number(value.cast("int") if is_boolean else value)

    def finite_or_default(name: str) -> Column:
        number = when(F.abs(quoted(name)) < math.inf, col(quoted(name)))
        return number if default is None else coalesce(number, lit(default))

    # Use two projections: in a single one, Spark would parse each string twice, to test it and to return it.
    parsed = {name: to_double(name) for name in column_names}
    return df.withColumns(parsed).withColumns(
        {name: finite_or_default(name) for name in parsed}
    )


def select_features(
    df: DataFrame, exclude: Collection[str]
) -> tuple[list[str], list[str]]:
    """Return the numeric and the categorical (string or boolean) column names, ignoring other types."""
    fields = [field for field in df.schema if field.name not in exclude]
    return (
        [field.name for field in fields if isinstance(field.dataType, NumericType)],
        [
            field.name
            for field in fields
            if isinstance(field.dataType, StringType | BooleanType)
        ],
    )


def build_pushdown_filter(
    df: DataFrame, column_name: str, max_values: int = 200
) -> Column:
    """Build an IN filter on the column's distinct values for predicate pushdown; a no-op above ``max_values``."""
    values = [
        value for (value,) in df.select(column_name).distinct().take(max_values + 1)
    ]
    return col(column_name).isin(values) if len(values) <= max_values else lit(True)


def build_multiselect_filter(column_name: str, values: Sequence) -> Column:
    """Build an IN filter on the selected values. An empty selection matches all rows."""
    return col(column_name).isin(*values) if values else lit(True)
