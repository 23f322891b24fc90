"""Tests for the shared DataFrame helpers."""

from pathlib import Path

from tests.support import assert_same_rows
from tillwise.llm.frames import repartition_if_few_row_groups, stored


def test_stored_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    df = spark.range(1_000).selectExpr("id % 10 AS digit").distinct()
    stored_df = stored(df)
    assert len(stored_df.collect()) == 10
    assert list_shuffle_files() <= files_before
    df.collect()
    assert list_shuffle_files() - files_before


def test_repartitions_only_tables_with_too_few_row_groups(spark, folder, setting):
    def create_table(name: str, num_files: int, **options: int):
        spark.range(0, 20_000, 1, num_files).write.options(**options).parquet(
            f"{folder}/{name}"
        )
        return spark.read.parquet(f"{folder}/{name}")

    setting("spark.sql.files.maxPartitionBytes", "10000")
    single_row_group_df = create_table("one_group", 1)
    repartitioned_df = repartition_if_few_row_groups(single_row_group_df)
    assert (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert_same_rows(repartitioned_df, single_row_group_df)
    for splittable_df in (
        create_table("many_files", 4),
        create_table("many_groups", 1, **{"parquet.block.size": 10_000}),
    ):
        assert repartition_if_few_row_groups(splittable_df) is splittable_df
