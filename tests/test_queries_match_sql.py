"""Tests that each deterministic named query matches its reference SQL."""

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql
from tillwise.plans import (
    forecast_trials,
    forecast_trials_sql,
)


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory):
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("odd"))


def test_baseline_backtest_matches_sql_excluding_run_id(spark, odd_dir):
    folds = forecast_trials.baseline_backtest(spark, odd_dir)
    assert folds.select("run_id").distinct().dropna().count() == 1
    assert_matches_sql(
        folds.drop("run_id"),
        odd_dir,
        forecast_trials_sql.BASELINE_BACKTEST_WITHOUT_RUN_ID,
    )
