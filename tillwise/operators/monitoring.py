"""Evaluate logged forecasts against actuals and monitor error drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    percentile,
    struct,
    to_date,
    try_divide,
    when,
)

from tillwise.functions.accuracy import (
    absolute_error,
    drift_ratio,
    mae,
    mape,
    percentage_error,
)
from tillwise.functions.values import sum_or_zero
from tillwise.operators.features import date_ordered_window
from tillwise.operators.forecast_views import (
    pivot_forecasts_by_version,
    select_horizon_forecasts,
)
from tillwise.operators.forecasts import (
    BASELINE_VERSION,
    HORIZON,
    LEARNED_VERSION,
    get_latest_forecasts,
)
from tillwise.operators.ranking import top_n_per_group

MONITOR_VERSION = "monitor_v1"
# Number of latest forecast/actual pairs compared with all older ones. Drift needs at least twice this many in total.
RECENT_PAIRS = 14


def join_with_actuals(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join forecasts to their actual ``y`` and add error columns. Duplicate forecasts each produce a row."""
    pairs = forecasts.join(actuals.select("series_id", "ds", "y"), ["series_id", "ds"])
    return pairs.withColumns(
        {"abs_error": absolute_error(), "pct_error": percentage_error()}
    )


def compute_accuracy_by_lead(actuals: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Compute each model's errors by lead time, the days from forecast creation to the target date."""
    lead_days = datediff("ds", to_date("created_at")).alias("lead_days")
    return (
        join_with_actuals(actuals, forecast_log)
        .groupBy("model_version", lead_days)
        .agg(
            count("*").alias("pair_count"),
            count_distinct("series_id").alias("series_count"),
            mae().alias("mae"),
            mape().alias("mape"),
        )
    )


def select_best_model(
    actuals: DataFrame,
    forecast_log: DataFrame,
    baseline: str = BASELINE_VERSION,
    challenger: str = LEARNED_VERSION,
) -> DataFrame:
    """Select the model with the lower MAE per series, over dates that both forecast. Ties go to the baseline."""
    pivoted = pivot_forecasts_by_version(forecast_log, [baseline, challenger]).toDF(
        "series_id", "ds", "baseline", "model"
    )
    errors = (
        pivoted.dropna()
        .join(actuals, ["series_id", "ds"])
        .groupBy("series_id")
        .agg(
            count("*").alias("shared_days"),
            mae("y", "baseline").alias("baseline_mae"),
            mae("y", "model").alias("model_mae"),
        )
    )
    best_model = when(expr("model_mae < baseline_mae"), challenger).otherwise(baseline)
    return errors.withColumn("best_model", best_model)


def compute_bias(actuals: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Compute the bias of the latest forecasts per series and model; MAE and MAPE do not show error direction.

    ``bias_score`` is the mean error divided by its standard error. An absolute value above about 3 is significant,
    assuming independent errors. ``tracking_signal`` is the cumulative error divided by the MAE; it grows
    with the number of pairs even for unbiased forecasts, so it has no fixed threshold.
    """
    pairs = join_with_actuals(actuals, get_latest_forecasts(forecast_log))
    return pairs.groupBy("series_id", "model_version").agg(
        expr("count(*) AS pair_count"),
        expr("avg(yhat - y) AS mean_error"),
        expr("avg(int(yhat > y)) AS over_share"),
        expr("try_divide(sum(yhat - y), avg(abs_error)) AS tracking_signal"),
        expr(
            "try_divide(avg(yhat - y) * sqrt(count(*)), stddev_samp(yhat - y)) AS bias_score"
        ),
    )


def with_prediction_intervals(
    actuals: DataFrame,
    forecast_log: DataFrame,
    coverage: float = 0.8,
    days: int = HORIZON,
) -> DataFrame:
    """Return upcoming forecasts with empirical intervals spanning ``coverage`` of past residuals per series and model.

    Residuals use the latest forecast made on or before each target date. Bounds are null with fewer than
    ``RECENT_PAIRS`` residuals.
    """
    keys = ["series_id", "model_version"]
    past_pairs = join_with_actuals(
        actuals, get_latest_forecasts(forecast_log.filter("to_date(created_at) <= ds"))
    )
    residual_quantiles = past_pairs.groupBy(*keys).agg(
        count("*").alias("pair_count"),
        percentile(expr("y - yhat"), [(1 - coverage) / 2, (1 + coverage) / 2]).alias(
            "margins"
        ),
    )
    upcoming = select_horizon_forecasts(
        get_latest_forecasts(forecast_log), actuals, days
    )
    return upcoming.join(
        residual_quantiles.filter(col("pair_count") >= RECENT_PAIRS), keys, "left"
    ).selectExpr(
        *keys,
        "ds",
        "yhat",
        "yhat + margins[0] AS yhat_lower",
        "yhat + margins[1] AS yhat_upper",
    )


def detect_level_shifts(
    actuals: DataFrame, n_recent: int = RECENT_PAIRS, n_earlier: int = 4 * RECENT_PAIRS
) -> DataFrame:
    """Compare the mean of each series' last ``n_recent`` rows with that of the preceding ``n_earlier`` rows.

    This detects demand shifts from actuals alone. Series with too few rows are dropped.
    ``shift_score`` is Welch's t statistic.
    """
    latest = top_n_per_group(
        actuals.select("series_id", "ds", "y"),
        ["series_id"],
        [desc("ds")],
        n_recent + n_earlier,
    )
    recent_y = f"if(row_no <= {n_recent}, y, NULL)"
    earlier_y = f"if(row_no > {n_recent}, y, NULL)"
    stats = latest.groupBy("series_id").agg(
        expr("count(*) AS row_count"),
        expr("max(ds) AS last_ds"),
        expr(f"avg({recent_y}) AS recent_mean"),
        expr(f"avg({earlier_y}) AS earlier_mean"),
        expr(
            f"sqrt(var_samp({recent_y}) / {n_recent} + var_samp({earlier_y}) / {n_earlier}) AS standard_error"
        ),
    )
    score = expr("try_divide(recent_mean - earlier_mean, standard_error)")
    complete_series = stats.filter(col("row_count") == n_recent + n_earlier)
    return complete_series.withColumn("shift_score", score).drop(
        "row_count", "standard_error"
    )


def compute_drift(
    actuals: DataFrame, forecasts: DataFrame, n_recent: int = RECENT_PAIRS
) -> DataFrame:
    """Compare one model's recent and older errors per series, including duplicate forecasts.

    Reruns make the number of pairs per series unbounded, so a full sort is avoided. A top-k pass finds
    the oldest recent pair; an aggregation then sums the errors on each side of that boundary.
    """
    sort_cols = ["ds", "created_at", "yhat"]
    sort_key = struct(*sort_cols)
    latest = top_n_per_group(
        join_with_actuals(actuals, forecasts),
        ["series_id"],
        [*map(desc, sort_cols)],
        n_recent,
    )
    boundaries = latest.groupBy("series_id").agg(F.min(sort_key).alias("border"))
    actuals_with_boundary = actuals.select("series_id", "ds", "y").join(
        boundaries, "series_id"
    )
    pairs = forecasts.join(actuals_with_boundary, ["series_id", "ds"])

    boundary = col("border")
    is_older = sort_key < boundary
    is_boundary = sort_key == boundary
    is_newer = sort_key > boundary
    pair_count = count("*")
    has_enough_pairs = pair_count >= 2 * n_recent
    # Duplicates tied at the boundary fill the recent period first; the rest count as older.
    recent_ties = n_recent - count_if(is_newer)
    older_ties = count_if(is_boundary) - recent_ties

    def mean_period_error(
        error: Column, in_period: Column, tie_count: Column, size: Column | int
    ) -> Column:
        total = sum_or_zero(when(in_period, error)) + tie_count * F.max(
            when(is_boundary, error)
        )
        return when(has_enough_pairs, try_divide(total, lit(size))).otherwise(
            avg(error)
        )

    errors = {"mae": absolute_error(), "mape": percentage_error()}
    periods = {
        "recent": (is_newer, recent_ties, n_recent),
        "older": (is_older, older_ties, pair_count - n_recent),
    }
    metrics = pairs.groupBy("series_id").agg(
        pair_count.alias("pair_count"),
        when(has_enough_pairs, F.max("border.ds"))
        .otherwise(F.min("ds"))
        .alias("window_start"),
        F.max("ds").alias("window_end"),
        *[
            mean_period_error(errors[name], *periods[period]).alias(f"{period}_{name}")
            for period in periods
            for name in errors
        ],
    )
    return metrics.withColumns(
        {
            f"{name}_drift_ratio": drift_ratio(f"recent_{name}", f"older_{name}")
            for name in errors
        }
    )


def compute_drift_history(
    errors: DataFrame,
    keys: Sequence[str] = ("series_id",),
    n_recent: int = RECENT_PAIRS,
) -> DataFrame:
    """Compute MAE drift metrics as of each date. Expects at most one ``abs_error`` per key and date."""
    date_window = date_ordered_window(keys)
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    running_stats = errors.withColumns(
        {
            "pair_count": count("*").over(cumulative_window),
            "overall_mae": avg("abs_error").over(cumulative_window),
            "recent_mae": avg("abs_error").over(
                date_window.rowsBetween(1 - n_recent, 0)
            ),
            "older_mae": avg("abs_error").over(
                date_window.rowsBetween(Window.unboundedPreceding, -n_recent)
            ),
        }
    )
    mae_exprs = [
        f"if(pair_count >= {2 * n_recent}, {period}_mae, overall_mae) AS {period}_mae"
        for period in ("recent", "older")
    ]
    metrics = running_stats.selectExpr(*keys, "ds", "pair_count", *mae_exprs)
    return metrics.withColumn("mae_drift_ratio", drift_ratio("recent_mae", "older_mae"))
