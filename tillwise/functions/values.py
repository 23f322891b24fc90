"""Null handling and column conversion helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, named_struct, nanvl, nullif

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column or table name from a file or user input so it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def record(**fields: Column) -> Column:
    """Build a struct with the given named fields."""
    return named_struct(
        *[part for name, value in fields.items() for part in (lit(name), value)]
    )


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number and propagate it through sums."""
    return nanvl(number, lit(None))


def double_or_null(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null. The name may contain special characters."""
    return expr(f"nanvl(double({quoted(name)}), NULL)")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def sum_or_zero(number: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(number), lit(0))
