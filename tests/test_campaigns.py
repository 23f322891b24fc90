"""Tests for campaign metrics on small inputs and the error bound of approximate score cutoffs."""

from tests.support import assert_same_rows, create_df, run_sql
from tillwise.operators import campaigns
from tillwise.operators.customers import normalize_master
from tillwise.plans import campaign_reports, shared_sql

USERS = [(1, 0.5, 100.0, 0.1), (2, 0.2, 1000.0, 0.04), (3, 0.9, 50.0, -0.1)]


def create_master_df(spark, users):
    return normalize_master(
        create_df(
            spark, "user_id bigint, p_churn double, clv double, uplift double", users
        )
    )[0]


def test_segment_filter_is_applied_before_top_pct(spark):
    audiences = {"all": [], "annoyed": ["Do-Not-Disturb"], "nobody": ["Lost Cause"]}
    assert_same_rows(
        campaigns.summarize_audiences(
            create_master_df(spark, USERS), audiences, top_pct=50
        ),
        [
            ("all", 3, 2, 50.0, 550.0, 0.35, 200 / 3),
            ("annoyed", 1, 1, 0.0, 50.0, 0.9, 100.0),
            ("nobody", 0, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_target_list_ranks_zero_scores_before_nulls(spark):
    master_df = create_master_df(
        spark, [*USERS, (0, None, 9e9, 0.9), (4, 0.1, None, 0.9)]
    )
    targets_df = campaigns.build_target_list(
        master_df, campaigns.select_targets(master_df, top_pct=80)
    )
    assert [row.user_id for row in targets_df.collect()] == [2, 1, 3, 0]


def test_empty_input_returns_zero_totals(spark):
    empty_df = create_master_df(spark, [])
    assert campaigns.estimate_campaign_outcome(
        empty_df, campaigns.select_targets(empty_df)
    ).collect() == [(0, 0, 0.0, 0, 0)]
    assert campaigns.summarize_portfolio(empty_df).collect() == [
        (0, None, None, 0, 0, 0)
    ]
    assert_same_rows(
        campaigns.sweep_budgets(empty_df, 2),
        [(pct, 0, 0.0, 0.0, 0.0, 0, 0) for pct in (1, 2)],
    )
    assert_same_rows(
        campaigns.estimate_score_cutoffs(empty_df, 2),
        [(pct, 0, 0, None) for pct in (1, 2)],
    )


def test_budget_sweep_repeats_metrics_when_no_users_are_added(spark):
    sweep = (
        campaigns.sweep_budgets(create_master_df(spark, USERS))
        .orderBy("top_pct")
        .collect()
    )
    assert [(row.n_targeted, row.expected_extra_revenue) for row in sweep] == [
        (1, 40.0)
    ] * 33 + [(2, 50.0)] * 17


def test_approx_cutoffs_are_within_rank_error_bound(spark, data_dir):
    scores = (
        run_sql(data_dir, f"SELECT target_score FROM {shared_sql.RANKED_USERS}")
        .df()
        .target_score.dropna()
    )
    rows = (
        campaign_reports.approx_campaign_cutoffs(spark, data_dir)
        .orderBy("top_pct")
        .collect()
    )
    rank_tolerance = 0.001 * len(scores) + 1
    assert [row.top_pct for row in rows] == list(range(1, 51))
    assert [row.cutoff for row in rows] == sorted(
        (row.cutoff for row in rows), reverse=True
    )
    for row in rows:
        assert (row.scored_count, row.wanted_count) == (
            len(scores),
            (len(scores) * row.top_pct + 99) // 100,
        )
        assert (
            (scores > row.cutoff).sum() - rank_tolerance
            <= row.wanted_count
            <= (scores >= row.cutoff).sum() + rank_tolerance
        )
