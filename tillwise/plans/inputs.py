"""Cleaned inputs and scratch copies shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.store import Store, import_tables
from tillwise.operators.experiment import clean_exposures
from tillwise.operators.purchases import clean_purchases
from tillwise.operators.subscribers import clean_subscribers
from tillwise.scratch import new_scratch_path
from tillwise.sources.tables import read_table, table_path

STORED_TABLES = ("feature_store", "forecast_log", "metric_log")


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the subscribers table."""
    return clean_subscribers(read_table(spark, data_dir, "subscribers"))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines and keep only valid purchases."""
    return clean_purchases(read_table(spark, data_dir, "invoice_lines"))


def read_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the experiment exposure log."""
    return clean_exposures(read_table(spark, data_dir, "exposures"))


def stored(df: DataFrame) -> str:
    """Write the DataFrame to a scratch directory as Parquet input for a job, and return the path."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return path


def create_trial_store(
    spark: SparkSession, data_dir: str, *tables_to_copy: str
) -> Store:
    """Create a scratch forecasting store seeded with copies of the given ``STORED_TABLES``."""
    store = Store.at(new_scratch_path(spark))
    source_paths = [
        table_path(data_dir, name) if name in tables_to_copy else None
        for name in STORED_TABLES
    ]
    import_tables(spark, store.root, *source_paths)
    return store
