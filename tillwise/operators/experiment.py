"""Clean the exposure log of an offer experiment and measure the treatment effect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tillwise.functions.values import double_or_null, quoted
from tillwise.operators.columns import coerce_numeric, require_columns
from tillwise.operators.profiling import aggregate_per_column
from tillwise.operators.ranking import Ranking, descending_score_order, running_totals
from tillwise.scratch import materialize

EXPOSURE_KEY = "exposure_id"
FEATURE_PREFIX = "f"
# The treatment code of each arm. Rows with any other code belong to neither.
ARMS = {"treated": 1, "control": 0}
OUTCOMES = (0, 1)


def get_feature_names(exposures: DataFrame) -> list[str]:
    """Return the names of the anonymized feature columns, identified by ``FEATURE_PREFIX``."""
    return [name for name in exposures.columns if name.startswith(FEATURE_PREFIX)]


def clean_exposures(raw: DataFrame, keys: Sequence[str] = (EXPOSURE_KEY,)) -> DataFrame:
    """Select the keys, features, treatment and conversion, casting features to double (0 if null or invalid)."""
    require_columns(raw, [*keys, "treatment", "conversion"], "exposures")
    features = get_feature_names(raw)
    return coerce_numeric(
        raw.select(*keys, *map(quoted, features), "treatment", "conversion"),
        features,
        0.0,
    )


def summarize_extract(exposures: DataFrame) -> DataFrame:
    """Return a one-row fingerprint of a cleaned extract: counts, maximum ID and the first feature's mean."""
    return exposures.agg(
        expr("count(*) AS row_count"),
        expr(f"max({EXPOSURE_KEY}) AS last_exposure_id"),
        expr("count_if(treatment = 1) AS treated_count"),
        expr("count_if(conversion = 1) AS converted_count"),
        *[
            avg(quoted(name)).alias(f"{name}_mean")
            for name in get_feature_names(exposures)[:1]
        ],
    )


def in_arm(arm: str) -> Column:
    """Return a predicate matching exposures that belong to ``arm`` and have a valid outcome."""
    return expr(f"treatment = {ARMS[arm]} AND conversion IN {OUTCOMES}")


def compute_arm_lift(exposures: DataFrame) -> DataFrame:
    """Return one row with each arm's size and conversion rate, and the absolute lift."""
    return exposures.agg(*_arm_aggregates()).selectExpr(
        "treated_rows",
        "control_rows",
        "row_count - treated_rows - control_rows AS excluded_rows",
        "treated_rate",
        "control_rate",
        "treated_rate - control_rate AS lift",
    )


def compute_covariate_balance(exposures: DataFrame) -> DataFrame:
    """Compute the standardized mean difference (SMD) between arms for each feature of the cleaned log.

    Uplift is only causal if the offer was assigned at random, which keeps every SMD well below 0.1.
    """

    def build_balance_aggs(name: str) -> dict[str, Column]:
        treated, control = (when(in_arm(arm), col(quoted(name))) for arm in ARMS)
        pooled_stddev = sqrt((var_samp(treated) + var_samp(control)) / 2)
        return {
            "treated_mean": avg(treated),
            "control_mean": avg(control),
            "standardized_gap": try_divide(avg(treated) - avg(control), pooled_stddev),
        }

    return aggregate_per_column(
        exposures, get_feature_names(exposures), "feature_name", build_balance_aggs
    )


def lift_by_quantile(
    scored: DataFrame, num_quantiles: int = 10, quantile_col: str = "decile"
) -> DataFrame:
    """Bucket exposures into quantiles by descending predicted ``uplift`` and compute the observed lift in each."""
    ranking = Ranking(scored, descending_score_order("uplift", EXPOSURE_KEY))
    quantile = expr(
        f"int((place * {num_quantiles} - 1) div {max(ranking.total, 1)} + 1)"
    ).alias(quantile_col)
    metrics = (
        ranking.numbered("place")
        .groupBy(quantile)
        .agg(*_arm_aggregates(), avg("uplift").alias("mean_uplift"))
    )
    return metrics.selectExpr(
        quantile_col,
        "row_count",
        "treated_rows",
        "control_rows",
        "mean_uplift",
        "treated_rate - control_rate AS observed_lift",
    )


def compute_qini_curve(scored: DataFrame, uplift_col: str = "uplift") -> DataFrame:
    """Compute the Qini curve: cumulative incremental conversions, ranked by descending ``uplift_col``.

    ``qini`` is cumulative treated conversions minus cumulative control conversions scaled to the treated arm's size.
    ``random_qini`` is the random-ranking baseline. ``qini_score`` is the mean difference between the two per
    exposure; higher is better. Rows in neither arm are excluded, and ties go to the lower exposure ID.
    """
    valid_df = scored.filter(in_arm("treated") | in_arm("control"))
    df = valid_df.select(
        EXPOSURE_KEY,
        "treatment",
        "conversion",
        double_or_null(uplift_col).alias("uplift"),
    )
    sort_cols = ["_merit", *df.columns]
    df = materialize(
        df.withColumns({"_merit": descending_score_order("uplift")[0], "_all": lit(0)})
    )
    predicates = {"n": "true", "treated": "treatment = 1", "control": "treatment = 0"}
    predicates |= {
        f"{arm}_hits": f"{predicates[arm]} AND conversion = 1" for arm in ARMS
    }
    totals = running_totals(
        df,
        ["_all"],
        sort_cols,
        {name: count_if(expr(sql)) for name, sql in predicates.items()},
    )

    def build_qini_sql(suffix: str) -> str:
        return f"treated_hits_{suffix} - zeroifnull(try_divide(double(control_hits_{suffix}) * treated_{suffix}, control_{suffix}))"

    curve = materialize(
        totals.selectExpr(
            "n_upto AS uplift_rank",
            *sort_cols[1:],
            "treated_upto AS treated_rows",
            "control_upto AS control_rows",
            f"{build_qini_sql('upto')} AS qini",
            f"n_upto / n_total * ({build_qini_sql('total')}) AS random_qini",
        )
    )
    return curve.withColumn(
        "qini_score",
        curve.selectExpr("try_divide(avg(qini - random_qini), count(*))").scalar(),
    )


def summarize_customer_exposures(exposures: DataFrame) -> DataFrame:
    """Count exposures, treatments and conversions per non-null ``customer_id``."""
    return (
        exposures.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS exposure_count"),
            expr("count_if(treatment = 1) AS treated_count"),
            expr("count_if(conversion = 1) AS converted_count"),
        )
    )


def _arm_aggregates() -> list[Column]:
    outcomes = {arm: when(in_arm(arm), col("conversion")) for arm in ARMS}
    return [
        count("*").alias("row_count"),
        *[count(outcome).alias(f"{arm}_rows") for arm, outcome in outcomes.items()],
        *[avg(outcome).alias(f"{arm}_rate") for arm, outcome in outcomes.items()],
    ]
