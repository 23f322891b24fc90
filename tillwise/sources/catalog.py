"""Catalog tables that expose the forecasting data to analysts and dashboards through SQL."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillwise.functions.values import quoted
from tillwise.operators.merging import union_all
from tillwise.sources import schemas

TABLE_SCHEMAS = {
    "features": schemas.FEATURES,
    "forecasts": schemas.FORECASTS,
    "metrics_monitoring": schemas.METRICS,
}
TIMESTAMP_COLUMNS = ("updated_at", "created_at")

_SERIES_HISTORY_SQL = """
    SELECT 'actual' AS kind, ds, y AS amount, updated_at AS stored_at
    FROM IDENTIFIER(:features) WHERE series_id = :series_id
    UNION ALL
    SELECT 'forecast', ds, yhat, created_at
    FROM IDENTIFIER(:forecasts) WHERE series_id = :series_id AND model_version = :model_version
"""
# Temp view names are session-scoped, so access must be serialized across threads.
_views_lock = threading.RLock()


def create_tables(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace and its three tables if they do not exist. Timestamps default to the insert time."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION :path",
        {"path": location},
    )
    for name, schema in TABLE_SCHEMAS.items():
        columns_ddl = schema.replace(
            "timestamp_ntz", "timestamp_ntz DEFAULT localtimestamp()"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_table_name(namespace, name)} ({columns_ddl}) USING parquet"
        )


def append_rows(df: DataFrame, namespace: str, table: str) -> int:
    """Append rows by column name, using defaults for missing columns, and return the row count."""
    statement = "INSERT INTO IDENTIFIER(:table) BY NAME SELECT * FROM {rows}"
    df.sparkSession.sql(
        statement, {"table": qualified_table_name(namespace, table)}, rows=df
    )
    return df.count()


def get_table_stats(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the number of columns, rows, distinct series and non-null timestamps in each table."""

    def compute_stats(name: str) -> DataFrame:
        df = spark.table(qualified_table_name(namespace, name))
        (timestamp_col,) = set(df.columns) & set(TIMESTAMP_COLUMNS)
        return df.agg(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            count_distinct("series_id").alias("series_count"),
            count(timestamp_col).alias("stamped_rows"),
        )

    return union_all(map(compute_stats, TABLE_SCHEMAS))


def qualified_table_name(namespace: str, table: str) -> str:
    """Return the quoted, namespace-qualified table name for use in SQL."""
    return f"{quoted(namespace)}.{quoted(table)}"


@contextmanager
def named_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register the DataFrames as temp views within the ``with`` block. Queries built there remain valid afterwards."""
    with _views_lock, ExitStack() as stack:
        for name, df in tables.items():
            df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        yield


def read_series_history(
    spark: SparkSession,
    features_table: str,
    forecasts_table: str,
    series_id: str,
    model_version: str,
) -> DataFrame:
    """Return one series' actuals and one model version's forecasts. The IDs are bind parameters, so any string is safe."""
    return spark.sql(
        _SERIES_HISTORY_SQL,
        {
            "features": features_table,
            "forecasts": forecasts_table,
            "series_id": series_id,
            "model_version": model_version,
        },
    )
