"""Test CSV and JSON I/O, catalog tables and the checkpoint directory."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, create_df, write_text
from tillwise import scratch
from tillwise.sources import catalog, files, schemas
from tillwise.sources.csv_files import MAX_ROWS_PER_FILE, LATIN_1, read_csv, write_csv
from tillwise.sources.tables import write_json_records


def test_write_csv_splits_large_partition_at_max_rows_per_file(spark, folder):
    written_df = write_csv(
        spark.range(MAX_ROWS_PER_FILE + 3, numPartitions=1), f"{folder}/out"
    )
    rows_per_file = written_df.groupBy("_metadata.file_name").count().collect()
    assert [count for _, count in sorted(rows_per_file)] == [MAX_ROWS_PER_FILE, 3]
    assert read_csv(spark, f"{folder}/out").distinct().count() == MAX_ROWS_PER_FILE + 3


def test_csv_round_trip_preserves_edge_case_strings(spark, folder):
    # Synthetic test data: strings that naive CSV handling would corrupt.
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " a ",
        " ",
        "a\\",
        'a\\"',
        '""',
        'a,"b"',
        "#x",
        "NA",
        "null",
        "🎁茶é",
        "x" * 30_000,
    ]
    df = create_df(
        spark,
        "first string, n int, last string",
        [(text, n, text) for n, text in enumerate([*texts, None])],
    )
    write_csv(df, f"{folder}/out")
    assert_same_rows(read_csv(spark, f"{folder}/out", "n int"), df)


def test_read_csv_matches_columns_by_trimmed_and_renamed_header(spark, folder):
    path = write_text(
        folder, "in.csv", "extra, Unit.Price ,quantity\n£é,1.5,oops\n,,3\n", "latin-1"
    )
    df = read_csv(
        spark,
        path,
        "quantity bigint, price double, absent int",
        LATIN_1,
        {"Unit.Price": "price"},
    )
    assert df.dtypes == [
        ("extra", "string"),
        ("price", "double"),
        ("quantity", "bigint"),
    ]
    assert df.drop("quantity").collect() == [("£é", 1.5), (None, None)]
    with pytest.raises(
        Exception, match="quantity is missing or not of type bigint: oops"
    ):
        df.collect()


def test_read_csv_infers_types_of_undeclared_columns(spark, folder):
    path = write_text(folder, "in.csv", "a,b,c,d,e\n1,1,true,1,1\n2,2.5,,x,2\n")
    df = read_csv(spark, path, "e string", infer=True)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert df.collect() == [(1, 1.0, True, "1", "1"), (2, 2.5, None, "x", "2")]


def test_read_csv_applies_null_markers_before_schema_inference(spark, folder):
    df = read_csv(
        spark,
        write_text(folder, "in.csv", "a,b\n1,NA\nNA,na\n"),
        infer=True,
        null_words=["NA"],
    )
    assert df.collect() == [(1, None), (None, "na")]


def test_read_csv_rejects_files_with_mismatched_headers(spark, folder):
    write_text(folder, "one.csv", "a,b\n1,2\n")
    write_text(folder, "two.csv", "b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, folder).collect()


def test_json_round_trip_preserves_types_and_nulls(spark, folder):
    df = create_df(
        spark,
        "name string, day date, error double",
        [('"q"\n', date(2024, 2, 29), None), ("", None, 0.1)],
    )
    assert_same_rows(write_json_records(df, f"{folder}/records"), df)


@pytest.mark.parametrize("name", ["", "..", "a/b", "a*", "_hidden"])
def test_rejects_unsafe_path_segments(name):
    with pytest.raises(ValueError, match="must start with"):
        files.validate_path_segment(name)


def test_catalog_timestamps_rows_and_prevents_sql_injection(spark, folder):
    # Synthetic test data: a series id that looks like an SQL injection.
    malicious_id = "x' OR '1'='1' -- ${x} {y} :series_id"
    catalog.create_tables(spark, "shop", folder)
    rows = [
        ("m", date(2024, 1, 1), 1.0, series_id)
        for series_id in (malicious_id, malicious_id, "other")
    ]
    forecasts_df = create_df(
        spark, "model_version string, ds date, yhat double, series_id string", rows
    )
    assert catalog.append_rows(forecasts_df, "shop", "forecasts") == 3
    catalog.create_tables(spark, "shop", folder)

    history = catalog.read_series_history(
        spark, "shop.features", "shop.forecasts", malicious_id, "m"
    ).collect()
    assert [row[:3] for row in history] == [("forecast", date(2024, 1, 1), 1.0)] * 2
    assert all(isinstance(row.stored_at, datetime) for row in history)
    assert (
        catalog.read_series_history(
            spark, "shop.features", "shop.forecasts", "x", "m"
        ).count()
        == 0
    )
    assert (
        spark.table("shop.features").dtypes
        == create_df(spark, schemas.FEATURES, []).dtypes
    )


def test_materialize_checkpoints_to_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert scratch.materialize(spark.range(5)).count() == 5
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert scratch.new_scratch_path(spark).startswith(checkpoint_dir)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
