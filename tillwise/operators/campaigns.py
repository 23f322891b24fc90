"""Estimate the reach and revenue of a retention campaign. All operators take a normalized master table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillwise.functions.targeting import DO_NOT_DISTURB, PERSUADABLE, percent_to_count
from tillwise.functions.values import record, sum_or_zero
from tillwise.operators.columns import build_multiselect_filter
from tillwise.operators.customers import USER_KEY, target_order
from tillwise.operators.profiling import SKETCH_ACCURACY
from tillwise.operators.ranking import Cutoff, Ranking, find_cutoff, find_cutoffs

TOP_PERCENT = 20
MAX_PERCENT = 50


def select_targets(
    master: DataFrame,
    top_pct: float = TOP_PERCENT,
    segments: Sequence[str] = (),
    key: str = USER_KEY,
) -> Cutoff:
    """Select the top ``top_pct`` percent of users in ``segments``, or of all users if ``segments`` is empty.

    Users with a zero or null score are included if there are too few others.
    """
    segment_filter = build_multiselect_filter("uplift_segment", segments)
    cutoff = find_cutoff(
        master.filter(segment_filter),
        target_order(key),
        lambda total: percent_to_count(total, top_pct),
    )
    return Cutoff(cutoff.total, cutoff.taken, segment_filter & cutoff.selected)


def select_targets_by_rank(user_count: int, top_pct: float = TOP_PERCENT) -> Cutoff:
    """Select the top ``top_pct`` percent of all users by precomputed ``target_rank``, without a table scan."""
    target_count = percent_to_count(user_count, top_pct)
    return Cutoff(user_count, target_count, col("target_rank") <= target_count)


def build_target_list(
    master: DataFrame, targets: Cutoff, key: str = USER_KEY
) -> DataFrame:
    """Return the targeted users for the campaign team, highest score first."""
    columns = [key, "p_churn", "clv", "uplift", "uplift_segment", "target_score"]
    return master.filter(targets.selected).select(*columns).orderBy(*target_order(key))


def estimate_campaign_outcome(master: DataFrame, targets: Cutoff) -> DataFrame:
    """Return one row with the expected incremental revenue and the persuadable and do-not-disturb counts."""
    return master.filter(targets.selected).agg(
        lit(targets.total).cast("bigint").alias("n_total"),
        count("*").alias("n_targeted"),
        sum_or_zero(_extra_revenue()).alias("expected_extra_revenue"),
        *_segment_counts(),
    )


def count_users_by_segment(master: DataFrame, targets: Cutoff) -> DataFrame:
    """Count total and targeted users per uplift segment."""
    return master.groupBy("uplift_segment").agg(
        count("*").alias("user_count"),
        count_if(targets.selected).alias("targeted_count"),
    )


def summarize_portfolio(master: DataFrame) -> DataFrame:
    """Return one row of summary metrics across all users."""
    return master.agg(
        count("*").alias("user_count"),
        avg("clv").alias("avg_clv"),
        avg("p_churn").alias("avg_p_churn"),
        *_segment_counts(),
        count_distinct("uplift_segment").alias("segment_count"),
    )


def summarize_audiences(
    master: DataFrame,
    audiences: Mapping[str, Sequence[str]],
    top_pct: float = TOP_PERCENT,
    key: str = USER_KEY,
) -> DataFrame:
    """Return one campaign summary per audience (a named set of segments). All audiences share the same scans."""
    cutoffs = find_cutoffs(
        master,
        target_order(key),
        [
            build_multiselect_filter("uplift_segment", segments)
            for segments in audiences.values()
        ],
        lambda totals: [percent_to_count(total, top_pct) for total in totals],
    )

    def build_summary(audience: str, cutoff: Cutoff) -> Column:
        return record(
            audience=lit(audience),
            n_total=lit(cutoff.total).cast("bigint"),
            n_targeted=count_if(cutoff.selected),
            expected_extra_revenue=sum_or_zero(when(cutoff.selected, _extra_revenue())),
            avg_clv=zeroifnull(avg(when(cutoff.selected, master["clv"]))),
            avg_p_churn=zeroifnull(avg(when(cutoff.selected, master["p_churn"]))),
            targeted_pct=lit(100 * cutoff.taken / max(cutoff.total, 1)),
        )

    return master.agg(
        array(*map(build_summary, audiences, cutoffs)).alias("summaries")
    ).select(inline("summaries"))


def sweep_budgets(
    master: DataFrame, max_pct: int = MAX_PERCENT, key: str = USER_KEY
) -> DataFrame:
    """Compute campaign metrics for every integer percentage up to ``max_pct`` from a single ranking.

    Each user is aggregated once, under the smallest budget that includes them. These partial aggregates
    are then summed cumulatively across budgets.
    """
    ranking = Ranking(master, target_order(key))
    top_users = ranking.numbered(
        "place", limit=percent_to_count(ranking.total, max_pct)
    )
    first_budget = expr(
        f"int((place - 1) * 100 div {max(ranking.total, 1)} + 1) AS first_budget"
    )
    partial_aggs = top_users.groupBy(first_budget).agg(
        count("*").alias("n_targeted"),
        F.sum(_extra_revenue()).alias("expected_extra_revenue"),
        *[
            expr(f"{agg_fn}({name}) AS {name}_{agg_fn}")
            for name in ("clv", "p_churn")
            for agg_fn in ("sum", "count")
        ],
        *_segment_counts(),
    )
    budgets = master.sparkSession.range(1, max_pct + 1, numPartitions=1).selectExpr(
        "int(id) AS top_pct"
    )
    exploded = partial_aggs.withColumn(
        "top_pct", explode(sequence("first_budget", lit(max_pct)))
    )

    def merge_sum(name: str) -> Column:
        return sum_or_zero(name).alias(name)

    def merge_mean(name: str) -> Column:
        return expr(
            f"zeroifnull(try_divide(sum({name}_sum), sum({name}_count))) AS avg_{name}"
        )

    return (
        exploded.unionByName(budgets, allowMissingColumns=True)
        .groupBy("top_pct")
        .agg(
            merge_sum("n_targeted"),
            merge_sum("expected_extra_revenue"),
            merge_mean("clv"),
            merge_mean("p_churn"),
            merge_sum("persuadable_count"),
            merge_sum("do_not_disturb_count"),
        )
    )


def estimate_score_cutoffs(master: DataFrame, max_pct: int = MAX_PERCENT) -> DataFrame:
    """Estimate the score threshold for each integer percentage from one quantile sketch, without ranking."""
    fractions_sql = ", ".join(str(pct / 100) for pct in range(1, max_pct + 1))
    sketch = master.selectExpr(
        "count(target_score) AS scored_count",
        f"percentile_approx(-target_score, array({fractions_sql}), {SKETCH_ACCURACY}) AS negated",
    )
    return sketch.selectExpr(
        "*", f"explode(sequence(1, {max_pct})) AS top_pct"
    ).selectExpr(
        "top_pct",
        "scored_count",
        "(scored_count * top_pct + 99) div 100 AS wanted_count",
        "0 - negated[top_pct - 1] AS cutoff",
    )


def _extra_revenue() -> Column:
    """Return the expected incremental revenue per user. Churn risk affects targeting but not this amount."""
    return expr("clv * uplift_positive")


def _segment_counts() -> list[Column]:
    segment = col("uplift_segment")
    return [
        count_if(segment == PERSUADABLE).alias("persuadable_count"),
        count_if(segment == DO_NOT_DISTURB).alias("do_not_disturb_count"),
    ]
