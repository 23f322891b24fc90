"""I/O helpers for plain Parquet tables and directories of JSON records."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import schemas

# The library's own tables have fixed schemas, so reads can skip schema inference.
_KNOWN_SCHEMAS = {
    "feature_store": schemas.FEATURES,
    "forecast_log": schemas.FORECASTS,
    "metric_log": schemas.METRICS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` by name."""
    return spark.read.load(
        table_path(data_dir, table_name), "parquet", _KNOWN_SCHEMAS.get(table_name)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet output and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_records(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one JSON record per row, including null fields, and read it back with the same schema."""
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.json(path, rows.schema, mode="FAILFAST")
