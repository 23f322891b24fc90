"""Test distributed ranking, cutoffs and running totals against a plain Python reference."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tests.support import assert_same_rows, create_df
from tillwise.operators.ranking import (
    KeyRanges,
    Ranking,
    descending_score_order,
    find_cutoff,
    find_cutoffs,
    running_totals,
    find_top_fraction_cutoff,
)

pytestmark = pytest.mark.usefixtures("many_ranges")

SCHEMA = "id bigint, score double, kind string"
_rng = random.Random(1)
EDGE_CASE_SCORES = [0.0, 0.0, 0.0, -0.0, None, math.nan, 1e-300, -1e300]
USERS = [
    (
        2**62 - index,
        _rng.choice([*EDGE_CASE_SCORES, _rng.random(), -_rng.random()]),
        _rng.choice(["a", "b", None]),
    )
    for index in range(600)
]


def by_merit(user):
    user_id, score, _ = user
    is_missing = score is None or math.isnan(score)
    return is_missing, 0 if is_missing else -score, user_id


RANKED_USERS = sorted(USERS, key=by_merit)


@pytest.mark.parametrize("partitions", [1, 7])
def test_ranks_match_global_sort(spark, partitions):
    ranking = Ranking(
        create_df(spark, SCHEMA, USERS).repartition(partitions),
        descending_score_order("score", "id"),
    )
    assert ranking.total == len(USERS)
    expected = [(rank, user[0]) for rank, user in enumerate(RANKED_USERS, start=1)]
    assert_same_rows(ranking.numbered("place").select("place", "id"), expected)


def test_ranks_are_stable_after_shuffle_output_loss(spark):
    ranked_df = Ranking(
        create_df(spark, SCHEMA, USERS).repartition(5),
        descending_score_order("score", "id"),
    ).numbered("place")
    expected = ranked_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(ranked_df, expected)


def test_limit_returns_exactly_top_n_rows(spark):
    ranking = Ranking(
        create_df(spark, SCHEMA, USERS), descending_score_order("score", "id")
    )
    for limit in (0, 1, 333, 600, 10_000):
        expected = [(rank, user[0]) for rank, user in enumerate(RANKED_USERS[:limit])]
        assert_same_rows(
            ranking.numbered("place", start=0, limit=limit).select("place", "id"),
            expected,
        )


def test_skewed_scores_are_spread_across_key_ranges(spark):
    users_df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS score")
    ranges = KeyRanges.sampled(users_df, descending_score_order("score", "id"))
    range_sizes = [
        row["count"]
        for row in ranges.assign(users_df).groupBy("_range").count().collect()
    ]
    assert max(range_sizes) < 20_000 / 5


def test_cutoffs_handle_overlapping_empty_and_undersized_groups(spark):
    users_df = create_df(spark, SCHEMA, USERS)
    kinds = [{"a", "b"}, {"a"}, {"b"}, {"a"}, {"unknown"}]
    quotas = [200, 77, 10_000, 0, 5]
    cutoffs = find_cutoffs(
        users_df,
        descending_score_order("score", "id"),
        [col("kind").isin(*k) for k in kinds],
        lambda _: quotas,
    )
    flags = users_df.select(
        "id", array(*[cutoff.selected for cutoff in cutoffs])
    ).collect()
    for index, cutoff in enumerate(cutoffs):
        group_ids = [user[0] for user in RANKED_USERS if user[2] in kinds[index]]
        expected_ids = group_ids[: quotas[index]]
        assert (cutoff.total, cutoff.taken) == (len(group_ids), len(expected_ids))
        assert {user_id for user_id, selected in flags if selected[index]} == set(
            expected_ids
        )
    assert all(None not in selected for _, selected in flags)


def test_cutoff_is_exact_for_string_and_microsecond_keys(spark):
    start = datetime(2024, 1, 1)
    names = ['"quoted"', "back\\slash", "é", "🎁", "", None, "line\nbreak"]
    keys = [
        (start + timedelta(microseconds=offset), name)
        for offset in range(9)
        for name in names
    ]
    df = create_df(spark, "at timestamp_ntz, name string", keys)
    for count in (8, 10, 35):
        cutoff = find_cutoff(df, ["at", "name"], lambda _, count=count: count)
        assert_same_rows(
            df.filter(cutoff.selected), df.orderBy("at", "name").limit(count)
        )


def test_ranking_handles_empty_input(spark):
    empty_df = create_df(spark, SCHEMA, [])
    assert Ranking(empty_df, ["id"]).numbered("place").count() == 0
    assert find_top_fraction_cutoff(empty_df, ["id"], 0.2).taken == 0


def test_running_totals_include_null_groups(spark):
    rows = [(user_id % 37, kind) for user_id, _, kind in USERS]
    counts = Counter(rows)
    expected = [
        (
            kind,
            value,
            count,
            sum(k == kind and v <= value for v, k in rows),
            sum(k == kind for _, k in rows),
        )
        for (value, kind), count in counts.items()
    ]
    totals_df = running_totals(
        create_df(spark, "value bigint, kind string", rows),
        ["kind"],
        ["value"],
        {"n": F.count("*")},
    )
    assert_same_rows(
        totals_df.select("kind", "value", "n", "n_upto", "n_total"), expected
    )
