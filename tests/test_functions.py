"""Edge-case tests for column expressions."""

import math
import sys
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from tests.support import create_df, physical_plan
from tillwise.functions import accuracy, dates, parsing, targeting


def evaluate_expression(spark, kind, expression, cases):
    rows = (
        create_df(spark, f"x {kind}", [(value,) for value in cases])
        .select(expression)
        .collect()
    )
    return dict(zip(cases, [row[0] for row in rows]))


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1000e-2": 10.0,
        "1E+3": 1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        None,
        "NaN",
        "Infinity",
        "1e999",
        "7,95",
        "$18.00",
        "7d",
        "0x10",
        "1\n",
        "\t1",
        "١",
    ]
    invalid += [".", "1e", "e1", "+-1", "1 2", "- 1", "1.2.3", "1e1.5"]
    cases = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, "string", parsing.parse_number("x"), cases) == cases
    )


def test_parse_number_detects_overflow_without_slow_modulo_by_infinity(spark):
    cases = {
        repr(sys.float_info.max): sys.float_info.max,
        "-1.8e308": -1.0,
        "1.8e308": -1.0,
        "5e-324": 5e-324,
    }
    assert (
        evaluate_expression(spark, "string", parsing.parse_number("x", -1.0), cases)
        == cases
    )
    assert "% Infinity" not in physical_plan(
        spark.range(1).select(parsing.parse_number("id"))
    )


def test_parse_date_requires_valid_date_in_exact_format(spark):
    valid = {" 08-11-2017  ": date(2017, 11, 8), "29-02-2024": date(2024, 2, 29)}
    invalid = [
        "8-11-2017",
        "08/11/2017",
        "31-02-2017",
        "08-11-2017 00:00",
        "08-11-20177",
        "01-01-0000",
        "",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, "string", parsing.parse_date("x"), cases) == cases
    assert evaluate_expression(
        spark, "string", parsing.parse_date("x", "MM/dd/yyyy"), ["08/11/2017"]
    ) == {"08/11/2017": date(2017, 8, 11)}


def test_parse_timestamp_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        " 2024-03-10 02:30:00",
        "2024-03-10T02:30:00",
        "2024-03-10",
        "2024-03-10 24:00:00",
        "pending",
        None,
    ]
    cases = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        invalid
    )
    assert (
        evaluate_expression(spark, "string", parsing.parse_timestamp("x"), cases)
        == cases
    )


def test_elapsed_days_counts_full_days_across_dst_transition(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    end = dates.timestamp_ntz_literal(datetime(2024, 3, 11, 2, 45))
    cases = {
        datetime(2024, 3, 10, 2, 30): 1,
        datetime(2024, 3, 1, 18): 9,
        datetime(2024, 3, 11, 2, 45): 0,
        None: None,
    }
    assert (
        evaluate_expression(spark, "timestamp_ntz", dates.elapsed_days("x", end), cases)
        == cases
    )


def test_week_starts_on_sunday(spark):
    cases = {
        date(2015, 1, 4): (1, True),
        date(2015, 1, 5): (2, False),
        date(2015, 1, 10): (7, True),
    }
    assert (
        evaluate_expression(
            spark, "date", struct(*dates.calendar_features("x").values()), cases
        )
        == cases
    )


def test_future_dates_rejects_non_positive_horizon(spark):
    with pytest.raises(ValueError, match="at least 1"):
        dates.future_dates("x", 0)


def test_mape_uses_denominator_of_one_for_zero_actuals(spark):
    df = create_df(spark, "y double, yhat double", [(0.0, 2.0), (-10.0, -5.0)])
    assert df.agg(accuracy.mae(), accuracy.mape()).first() == (3.5, 125.0)


def test_uplift_segment_boundaries(spark):
    cases = {0.06: "Persuadable", 0.05: "Sure Thing", -0.06: "Do-Not-Disturb"}
    cases |= dict.fromkeys([0.0, -0.05, math.nan, None], "Lost Cause")
    assert (
        evaluate_expression(spark, "double", targeting.uplift_segment("x"), cases)
        == cases
    )


def test_clip_uplift_returns_null_for_null_and_nan(spark):
    cases = {-0.2: 0.0, 0.3: 0.3, None: None, math.nan: None}
    assert (
        evaluate_expression(spark, "double", targeting.clip_uplift("x"), cases) == cases
    )


@given(st.integers(0, 10**12), st.integers(1, 100))
def test_target_counts_match_integer_ceiling_division(total, percent):
    assert targeting.percent_to_count(total, percent) == (total * percent + 99) // 100
    assert targeting.fraction_to_count(total, 0.2) == (total + 4) // 5
