"""Test feature engineering on daily sales series."""

from datetime import date

import pytest

from tests.support import assert_same_rows, day, create_df, create_series_df
from tillwise.operators import features

LINES_SCHEMA = "store_code string, order_date string, sales_amount string"
DAY = date(2017, 11, 8)


@pytest.mark.parametrize("step", [1, 3])
def test_feature_windows_are_row_based(spark, step):
    rows = (
        features.drop_warmup(
            features.build_series_features(
                create_series_df(spark, step, A=range(1, 11))
            )
        )
        .orderBy("ds")
        .collect()
    )
    assert len(rows) == 3
    assert rows[0][2:7] == (8.0, 7.0, 1.0, 4.0, 4.0)


def test_features_do_not_leak_current_or_future_values(spark):
    values = list(range(40))
    features_df = features.build_series_features(
        create_series_df(spark, A=values, B=values[:35] + [999] * 5)
    ).drop("y")
    early_df = features_df.filter(features_df.ds <= day(35))
    assert_same_rows(
        *[
            early_df.filter(early_df.series_id == series_id).drop("series_id")
            for series_id in "AB"
        ]
    )


def test_recomputes_only_changed_day_and_next_28_rows(spark):
    daily_df = create_series_df(spark, 2, A=range(60), B=range(60), C=range(60))
    changed_df = create_df(
        spark, "series_id string, ds date", [("A", day(20)), ("B", day(0))]
    )
    expected = [("A", day(2 * n)) for n in range(10, 39)] + [
        ("B", day(2 * n)) for n in range(7, 29)
    ]
    assert_same_rows(
        features.recompute_affected_features(daily_df, changed_df).select(
            "series_id", "ds"
        ),
        expected,
    )
