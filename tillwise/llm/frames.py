"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    spark_partition_id,
    substring,
    unhex,
)

from tillwise.scratch import materialize
from tillwise.session import settings_applied

# Maximum number of narrow, fixed-width rows to broadcast: about 100 MB as a hash table.
BROADCAST_ROWS = 1_000_000


def text_or_empty(text_col: str) -> Column:
    """Cast the text column to string, replacing nulls with the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def text_digest(text_col: str) -> Column:
    """Return a 128-bit digest of the text, so that duplicates can be grouped without shuffling the text itself."""
    return unhex(substring(sha2(text_or_empty(text_col), 256), 1, 32))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``id``, ``digest`` and ``text`` of each row."""
    return docs.select(id_col, text_digest(text_col), text_or_empty(text_col)).toDF(
        "id", "digest", "text"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, overwriting existing columns of the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark clean up its upstream shuffle files immediately."""
    with settings_applied(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # This setting is read when a DataFrame is created, so create a new one with select("*").
        return materialize(df.select("*"))


def repartition_if_few_row_groups(df: DataFrame) -> DataFrame:
    """Repartition a table that has too few row groups to keep most cores busy; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) >= parallelism
        or 2 * df.select(spark_partition_id()).distinct().count() >= parallelism
    ):
        return df
    return df.repartition(parallelism)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small; larger ones use a shuffle join."""
    return (
        broadcast(df)
        if (df.count() if row_count is None else row_count) <= BROADCAST_ROWS
        else df
    )
