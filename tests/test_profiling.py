"""Tests for table profiling and column helpers."""

import math
import random

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, run_sql
from tillwise.operators import columns, profiling
from tillwise.plans import experiment_reports, shared_sql


def test_profile_counts_nan_as_null_and_only_empty_or_space_strings_as_blank(spark):
    values = [("", math.nan), ("  ", None), ("\t", 1.0), ("NaN", 2.0), (None, 2.0)]
    df = create_df(spark, "`a.b` string, x double", values)
    assert_same_rows(
        profiling.profile_table(df), [("a.b", 5, 2, 1, 2), ("x", 5, 2, 2, 0)]
    )


def test_type_inference_falls_back_to_text_on_any_unparseable_value(spark):
    schema = "whole string, mixed string, flag string, stray string, empty string"
    df = create_df(
        spark,
        schema,
        [
            ("1", "1", "true", "1", None),
            ("-2", "2.5e1", "false", "n/a", ""),
            (None,) * 5,
        ],
    )
    assert profiling.infer_column_types(df).collect() == [
        ("whole", 1, 2, "integer"),
        ("mixed", 2, 2, "decimal"),
        ("flag", 3, 2, "boolean"),
        ("stray", 4, 2, "text"),
        ("empty", 5, 0, "text"),
    ]


def test_value_counts_breaks_ties_by_value(spark, many_ranges):
    df = create_df(
        spark, "a int, b int", [(2, None), (2, None), (-1, 0), (5, None), (None, None)]
    )
    expected = [("a", 2, 2, 1), ("a", -1, 1, 2), ("a", 5, 1, 3), ("b", 0, 1, 1)]
    assert_same_rows(profiling.value_counts(df, ["a", "b"]), expected)
    assert [row.a for row in profiling.distinct_values(df, "a").collect()] == [-1, 2, 5]


def test_describe_matches_numpy_on_tied_single_and_empty_groups(spark, many_ranges):
    rng = random.Random(3)
    hot_key_values = [rng.choice([4.0, rng.gauss(0, 50)]) for _ in range(402)]
    rows = [("hot", x) for x in hot_key_values] + [
        ("hot", math.nan),
        (None, 7.0),
        ("none", None),
    ]
    expected = [
        (
            "hot",
            "x",
            402,
            np.mean(hot_key_values),
            np.std(hot_key_values, ddof=1),
            *np.quantile(hot_key_values, [0, 0.25, 0.5, 0.75, 1]),
        ),
        (None, "x", 1, 7.0, None, *[7.0] * 5),
        ("none", "x", 0, *[None] * 7),
    ]
    assert_same_rows(
        profiling.describe(
            create_df(spark, "g string, x double", rows), ["x"], by=["g"]
        ),
        expected,
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    clean_exposures = run_sql(data_dir, f"FROM {shared_sql.CLEAN_EXPOSURES}").df()
    profile = experiment_reports.approx_feature_quartiles(spark, data_dir).collect()
    assert len(profile) == 12
    for row in profile:
        values = clean_exposures[row.feature_name]
        count = len(clean_exposures)
        assert (row.value_count, row.min_value, row.max_value) == (
            count,
            values.min(),
            values.max(),
        )
        for name, quantile in profiling.QUARTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.001) * count + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * count - 1


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="lack the column.* p_churn, clv; found id"):
        columns.require_columns(spark.range(1), ["p_churn", "id", "clv"], "scores")


def test_coerce_numeric_handles_boolean_string_and_double_columns(spark):
    df = create_df(
        spark,
        "flag boolean, word string, x double",
        [(True, "x", math.nan), (None, " 2 ", 1e10)],
    )
    assert columns.coerce_numeric(df, df.columns, 0.0).collect() == [
        (1.0, 0.0, 0.0),
        (0.0, 2.0, 1e10),
    ]


def test_selects_features_by_data_type(spark):
    df = create_df(
        spark,
        "id bigint, plan string, age int, since date, price decimal(5,2), paper boolean",
        [],
    )
    assert columns.select_features(df, ["id"]) == (["age", "price"], ["plan", "paper"])
