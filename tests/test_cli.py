"""Tests for CLI argument forwarding and exit codes."""

import json

import pytest

from tests.support import write_text
from tillwise import cli

pytestmark = pytest.mark.usefixtures("spark")


def test_job_prints_json_report(folder, capsys):
    path = write_text(folder, "in.csv", "Day, Takings \n01-01-2024,5\n01-01-2024,x\n")
    column_mapping = json.dumps({"Day": "order_date", "Takings": "sales_amount"})
    assert (
        cli.main(
            [
                "ingest-daily-sales",
                path,
                f"{folder}/daily",
                f"{folder}/export",
                "--rename",
                column_mapping,
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"raw_rows": 2, "daily_rows": 1}


def test_failed_run_reports_failing_step(folder, capsys):
    assert (
        cli.main(
            [
                "run-forecasting",
                write_text(folder, "in.csv", "a,b\n1,2\n"),
                f"{folder}/store",
            ]
        )
        == 1
    )
    assert "failed in step ingest_daily_sales" in capsys.readouterr().err


def test_query_accepts_options_and_writes_output(spark, tiny_dir, folder):
    assert (
        cli.main(
            [
                "backtest-horizon-sweep",
                tiny_dir,
                "--horizons",
                "5",
                "9",
                "--output",
                f"{folder}/out",
            ]
        )
        == 0
    )
    assert {row.horizon for row in spark.read.parquet(f"{folder}/out").collect()} == {
        5,
        9,
    }


def test_query_accepts_model_args_and_where_filter(tiny_dir, capsys):
    model_args = ["--model-weights", '{"lag_1": 0}', "--model-intercept", "12.5"]
    assert (
        cli.main(
            [
                "recursive-forecast-linear",
                tiny_dir,
                *model_args,
                "--where",
                "series_id = 'GLOBAL'",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("12.5") == 14


def test_publish_is_idempotent_for_same_run_id(tiny_dir, folder, capsys):
    command = [
        "publish-forecasts",
        f"{tiny_dir}/feature_store.parquet",
        folder,
        "--run-id",
        "monday",
    ]
    logged_counts = []
    for _ in range(2):
        assert cli.main(command) == 0
        logged_counts.append(json.loads(capsys.readouterr().out)["logged_forecasts"])
    assert logged_counts[0] > logged_counts[1] == 0


def test_training_commands_default_to_full_size_models():
    parser = cli.build_parser()
    tree_counts = {
        "train-forecaster": 800,
        "train-churn": 300,
        "train-lifetime-value": 300,
        "train-uplift": 200,
    }
    assert {
        name: parser.parse_args([name, "in", "out"]).settings_trees
        for name in tree_counts
    } == tree_counts
    assert (
        parser.parse_args(
            ["train-churn", "in", "out", "--settings-rate", "0.5"]
        ).settings_rate
        == 0.5
    )
    assert "follow-rfm" in parser.format_help()
