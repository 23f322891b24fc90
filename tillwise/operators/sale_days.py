"""A bitmap index of the dates on which each series had sales, used to find the months affected by a change.

Feature windows are row-based and a series can have gaps of any length, so a fixed lookback in days is not enough. The
index has one row per series and year, with a bitmask of days for each month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc, year

SALE_DAYS_SCHEMA = "series_id string, year int, months array<int>"


def build_day_index(df: DataFrame) -> DataFrame:
    """Build the index from a DataFrame with ``series_id`` and ``ds`` columns."""
    masks = ", ".join(
        f"bit_or(if(month(ds) = {month}, shiftleft(1, day(ds) - 1), 0))"
        for month in range(1, 13)
    )
    return df.groupBy("series_id", year("ds").alias("year")).agg(
        expr(f"array({masks}) AS months")
    )


def merge_indexes(partial_indexes: DataFrame) -> DataFrame:
    """Merge index rows for the same series and year with a bitwise OR."""
    masks = ", ".join(f"bit_or(months[{month}])" for month in range(12))
    return partial_indexes.groupBy("series_id", "year").agg(
        expr(f"array({masks}) AS months")
    )


def find_affected_months(
    index: DataFrame, changed_days: DataFrame, window_rows: int
) -> DataFrame:
    """Return each ``series_id`` and ``month`` that contains a change or is within ``window_rows`` rows of a changed month."""
    changed_months = changed_days.select(
        "series_id", trunc("ds", "month").alias("month"), lit(True).alias("is_changed")
    )
    months = (
        index.join(changed_months, "series_id", "left_semi")
        .selectExpr("series_id", "year", "posexplode(months) AS (number, mask)")
        .selectExpr(
            "series_id",
            "make_date(year, number + 1, 1) AS month",
            "bit_count(mask) AS days",
        )
        .filter("days > 0")
        .join(changed_months.distinct(), ["series_id", "month"], "left")
    )
    month_window = Window.partitionBy("series_id").orderBy("month")
    row_ranges = months.withColumn("last", F.sum("days").over(month_window)).withColumn(
        "first", expr("last - days + 1")
    )
    prev_changed_row = F.max(expr("if(is_changed, last, NULL)")).over(month_window)
    next_changed_row = F.min(expr("if(is_changed, first, NULL)")).over(
        month_window.rowsBetween(0, Window.unboundedFollowing)
    )
    is_affected = (col("first") - prev_changed_row <= window_rows) | (
        next_changed_row - col("last") <= window_rows
    )
    return (
        row_ranges.withColumn("is_near", is_affected)
        .filter("is_near")
        .select("series_id", "month")
    )
