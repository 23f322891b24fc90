"""Parquet directories bucketed by a key, so that joins and aggregations on that key avoid a shuffle.

Spark tracks bucketing only in its catalog, so a directory is registered as an external table just while it is written or
opened. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.values import quoted
from tillwise.sources import files

_BUCKET_METADATA_FILE = "_buckets.json"


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Overwrite ``path`` with bucketed Parquet. Each task writes one file per ``pmod(hash(key), num_buckets)`` it holds."""
    spark = df.sparkSession
    with _temporary_table(spark) as table:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    files.write_json_record(
        spark, f"{path}/{_BUCKET_METADATA_FILE}", {"key": key, "buckets": num_buckets}
    )


def read_bucketed(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, int]:
    """Read a bucketed directory from any session and return the DataFrame and its number of buckets."""
    bucket_spec = files.read_json_record(spark, f"{path}/{_BUCKET_METADATA_FILE}")
    bucket_clause = f"CLUSTERED BY ({quoted(bucket_spec['key'])}) INTO {bucket_spec['buckets']:d} BUCKETS"
    with _temporary_table(spark) as table:
        statement = f"CREATE TABLE {table} ({schema}) USING parquet {bucket_clause} LOCATION :path"
        spark.sql(statement, {"path": files.qualify_path(spark, path)})
        return spark.table(table), bucket_spec["buckets"]


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"tillwise_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
