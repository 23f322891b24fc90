"""Test that samples and splits have exact sizes, are reproducible by seed and are not biased by id or row order."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, create_df, run_sql
from tillwise.operators import sampling
from tillwise.plans import experiment_reports


@pytest.fixture(scope="module")
def users(spark):
    return spark.range(1_003).selectExpr(
        "id", "CASE WHEN id < 3 THEN 7 WHEN id % 10 = 0 THEN 1 ELSE 0 END AS label"
    )


def held_out(split):
    return {row.id for row in split.test.collect()}


def test_sample_is_numbered_consecutively_and_uncorrelated_with_ids(users):
    sample_pdf = sampling.sample_exact(users, "id", 500).toPandas()
    assert sorted(sample_pdf.draw_no) == list(range(1, 501))
    assert sample_pdf.id.is_unique
    assert abs(np.corrcoef(sample_pdf.draw_no, sample_pdf.id)[0, 1]) < 0.15
    assert sample_pdf.id.mean() == pytest.approx(501, abs=40)


def test_split_is_independent_of_partitioning_and_varies_with_seed(users):
    test_ids = held_out(sampling.random_split(users, "id"))
    assert len(test_ids) == 201
    assert (
        held_out(sampling.random_split(users.orderBy(desc("id")).repartition(5), "id"))
        == test_ids
    )
    assert len(held_out(sampling.random_split(users, "id", seed=7)) & test_ids) < 70


def test_stratified_split_preserves_class_proportions_and_drops_invalid_labels(users):
    split = sampling.stratified_split(users, "id", "label")
    assert split.sizes == {"train_rows": 800, "test_rows": 200}
    expected = [(0, "train", 720), (0, "test", 180), (1, "train", 80), (1, "test", 20)]
    assert_same_rows(split.rows.groupBy("label", "split").count(), expected)


@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=5))
def test_apportioned_counts_sum_to_total_and_are_within_one_of_exact_share(sizes):
    count = (sum(sizes) + 4) // 5
    shares = sampling.apportion(count, sizes)
    assert sum(shares) == count
    assert all(
        abs(share * sum(sizes) - count * size) <= sum(sizes)
        for share, size in zip(shares, sizes)
    )


def test_apportion_breaks_ties_in_favor_of_first_class():
    assert sampling.apportion(1, [2, 2]) == [1, 0]


def test_duplicate_rows_get_unique_ids(spark):
    numbered_df = sampling.with_row_ids(
        create_df(spark, "x int", [(5,)] * 9), "id", start=0
    )
    assert sorted(row.id for row in numbered_df.collect()) == list(range(9))


def test_experiment_sample_size_matches_subscriber_count(spark, tiny_dir):
    sample = experiment_reports.exposures_exact_sample(spark, tiny_dir).collect()
    ((subscriber_count,),) = run_sql(
        tiny_dir, "SELECT count(*) FROM subscribers"
    ).fetchall()
    exposures = run_sql(
        tiny_dir, "SELECT exposure_id, treatment, conversion FROM exposures"
    ).fetchall()
    assert sorted(row.draw_no for row in sample) == list(range(1, subscriber_count + 1))
    assert len({row[1:] for row in sample} & set(exposures)) == subscriber_count


def test_experiment_split_reports_stratum_sizes(spark, tiny_dir):
    rows = experiment_reports.experiment_stratified_split(spark, tiny_dir).collect()
    test_counts = Counter(row.conversion for row in rows if row.split == "test")
    assert test_counts.total() == (len(rows) + 4) // 5
    assert all(row.stratum_test_size == test_counts[row.conversion] for row in rows)
