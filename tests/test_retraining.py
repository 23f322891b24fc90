"""Test scheduled retraining: concurrent runs and failures in shared steps."""

from dataclasses import replace
from threading import Barrier
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import localtimestamp

from tests.support import day, create_df, create_series_df
from tillwise.jobs.retraining import retrain_if_due
from tillwise.models.pooled import PooledForecaster
from tillwise.models.training import SALES_BOOSTING
from tillwise.operators.features import drop_warmup, build_series_features
from tillwise.plans.forecast_trials import scheduled_retraining
from tillwise.session import once
from tillwise.sources import schemas
from tillwise.sources.stored import forecast_log

GOOD_FIT_BOOSTING = replace(SALES_BOOSTING, trees=1, depth=4)
UNDERFIT_BOOSTING = replace(SALES_BOOSTING, trees=1, depth=0)


def test_runs_train_concurrently_and_forecast_from_isolated_state(spark, folder):
    features_df = drop_warmup(
        build_series_features(create_series_df(spark, A=[100] * 50))
    )
    order_lines = [
        {"store_code": "B", "order_date": f"{day(n):%d-%m-%Y}", "sales_amount": "300"}
        for n in range(70)
    ]
    tables = {
        "feature_store": features_df.withColumn("updated_at", localtimestamp()),
        "order_lines": create_df(spark, schemas.ORDER_LINES, order_lines),
        "forecast_log": create_df(spark, schemas.FORECASTS, []),
        "metric_log": create_df(spark, schemas.METRICS, []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    barrier = Barrier(2, timeout=120)
    original_fit = PooledForecaster.fit

    def fit_after_barrier(*args):
        barrier.wait()
        return original_fit(*args)

    with patch.object(
        PooledForecaster, "fit", side_effect=fit_after_barrier
    ) as mock_fit:
        runs = (
            scheduled_retraining(spark, folder, 2, UNDERFIT_BOOSTING)
            .orderBy("data_until", "forecast_sales")
            .collect()
        )
    assert mock_fit.call_count == 2
    assert [(row.data_until, row.trigger) for row in runs] == [
        (day(49), "first_model")
    ] + [(day(69), "new_sales")] * 3
    assert [row.forecast_sales for row in runs] == pytest.approx([200, 200, 600, 600])


def test_once_reraises_cached_exception_without_rerunning():
    action = Mock(side_effect=ValueError("no rows"))
    for memoized_action in [once(action)] * 2:
        with pytest.raises(ValueError, match="no rows"):
            memoized_action()
    assert action.call_count == 1
