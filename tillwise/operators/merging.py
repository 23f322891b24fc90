"""Union DataFrames and upsert staged rows into a target table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill_missing``, missing columns are null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def upsert_rows(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``staged`` into ``target`` on ``keys``. Matched rows are fully overwritten, including with nulls."""
    return target.join(staged, list(keys), "left_anti").unionByName(staged)


def with_merge_action(
    after: DataFrame, before: DataFrame, keys: Sequence[str], was_staged: Column
) -> DataFrame:
    """Add ``merge_action``, which labels each row after an upsert as ``kept``, ``updated`` or ``inserted``."""
    existing_keys = before.select(*keys, lit(True).alias("_existed"))
    action = (
        when(~was_staged, "kept").when(col("_existed"), "updated").otherwise("inserted")
    )
    return (
        after.join(existing_keys, list(keys), "left")
        .withColumn("merge_action", action)
        .drop("_existed")
    )
