"""Tests for the sales and forecasting jobs: outputs, crash recovery and idempotency."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import Crash, assert_same_rows, crash_before_commit, day, write_text
from tillwise.jobs import forecasting
from tillwise.jobs.runs import JobResult, RunJournal, StepFailed
from tillwise.operators.features import drop_warmup, build_series_features
from tillwise.plans.inputs import create_trial_store
from tillwise.sources.stored import forecast_log, metric_log
from tillwise.sources.tables import read_table, table_path


def write_sales_csv(folder, days):
    lines = [f"{day(n):%d-%m-%Y},{100 + n % 7 * 10}.5" for n in reversed(days)]
    return write_text(
        folder,
        f"sales-{days.start}-{days.stop}.csv",
        "\n".join([" order_date ,sales_amount ", *lines]),
    )


def test_journal_reports_failed_step_and_skips_completed_steps(spark, folder):
    calls = []

    def run_step(name):
        calls.append(name)
        if calls == ["one", "two"]:
            raise Crash
        return JobResult(None, {"step": name})

    steps = {name: lambda name=name: run_step(name) for name in ("one", "two", "three")}
    journal = RunJournal(spark, folder, "nightly")
    with pytest.raises(StepFailed, match="nightly failed in step two"):
        journal.execute(steps)
    resumed_journal = RunJournal(spark, folder, "nightly")
    assert resumed_journal.run == journal.run
    assert (
        resumed_journal.execute(steps)
        == resumed_journal.execute(steps)
        == {name: {"step": name} for name in steps}
    )
    assert calls == ["one", "two", "two", "three"]


def test_retry_after_crash_during_append_matches_uninterrupted_run(spark, tiny_dir):
    features_path = table_path(tiny_dir, "feature_store")
    reference_store, crashed_store = (
        create_trial_store(spark, tiny_dir, "forecast_log", "metric_log")
        for _ in range(2)
    )
    forecasting.run_baseline(spark, features_path, reference_store.root, "run")
    with crash_before_commit("forecasts"), pytest.raises(
        StepFailed, match="publish_forecasts"
    ):
        forecasting.run_baseline(spark, features_path, crashed_store.root, "run")
    forecasting.run_baseline(spark, features_path, crashed_store.root, "run")
    assert_same_rows(
        *[
            forecast_log(spark, s.forecasts).read().drop("created_at")
            for s in (crashed_store, reference_store)
        ]
    )
    assert_same_rows(
        *[
            metric_log(spark, s.metrics).read().drop("created_at")
            for s in (crashed_store, reference_store)
        ]
    )
