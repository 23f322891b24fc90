"""Update drift metrics incrementally from compact state per series and model, without rescanning past errors.

The state stores recent errors individually and older errors as a sum. Late-arriving data and corrections of any age are
still applied, because each change record includes the error that it replaces.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, struct

from tillwise.functions.accuracy import absolute_error, drift_ratio
from tillwise.operators.monitoring import RECENT_PAIRS

KEYS = ["series_id", "model_version"]
ERRORS_SCHEMA = "series_id string, ds date, model_version string, abs_error double, updated_at timestamp_ntz"
STATE_SCHEMA = (
    "series_id string, model_version string, pair_count bigint, older_sum double, "
    "recent array<struct<ds: date, abs_error: double>>"
)


def find_changed_errors(pairs: DataFrame, stored_errors: DataFrame) -> DataFrame:
    """Return incoming errors that are new or supersede a stored error, with the previous value as ``old_error``."""
    keys = [*KEYS, "ds"]
    incoming = pairs.groupBy(*keys).agg(
        F.max(struct("updated_at", absolute_error().alias("abs_error"))).alias("new")
    )
    existing = stored_errors.select(
        *keys, struct("updated_at", "abs_error").alias("old")
    )
    changes = incoming.join(existing, keys, "left").filter(
        "new.abs_error IS NOT NULL AND (old IS NULL OR new > old)"
    )
    return changes.selectExpr(*keys, "new.*", "old.abs_error AS old_error")


def update_states(
    states: DataFrame, changes: DataFrame, n_recent: int = RECENT_PAIRS
) -> DataFrame:
    """Apply ``changes`` and return the states of the changed keys only. Expects at most one change per key and date."""
    changes_by_key = changes.groupBy(*KEYS).agg(
        collect_list(struct("ds", "abs_error", "old_error")).alias("changes")
    )
    joined = changes_by_key.join(states, KEYS, "left").withColumn(
        "recent", coalesce("recent", array())
    )
    merged = joined.selectExpr(
        "*",
        "filter(changes, c -> c.old_error IS NOT NULL AND NOT array_contains(recent.ds, c.ds)).old_error AS withdrawn",
        """sort_array(concat(
            filter(recent, r -> NOT array_contains(changes.ds, r.ds)),
            transform(changes, c -> named_struct('ds', c.ds, 'abs_error', c.abs_error))
        ), false) AS days""",
    )
    evicted_sum = _array_sum_sql(f"slice(days, {n_recent + 1}, size(days)).abs_error")
    return merged.selectExpr(
        *KEYS,
        "zeroifnull(pair_count) + size(filter(changes, c -> c.old_error IS NULL)) AS pair_count",
        f"greatest(zeroifnull(older_sum) - {_array_sum_sql('withdrawn')}, 0D) + {evicted_sum} AS older_sum",
        f"slice(days, 1, {n_recent}) AS recent",
    )


def compute_drift_metrics(states: DataFrame, n_recent: int = RECENT_PAIRS) -> DataFrame:
    """Compare recent and older MAE. With fewer than ``2 * n_recent`` pairs, both fall back to the overall MAE."""
    recent_sum = _array_sum_sql("recent.abs_error")
    has_enough_pairs = f"pair_count >= {2 * n_recent}"
    overall_mae = f"(older_sum + {recent_sum}) / pair_count"
    metrics = states.selectExpr(
        *KEYS,
        "pair_count",
        "recent[0].ds AS window_end",
        f"if({has_enough_pairs}, {recent_sum} / {n_recent}, {overall_mae}) AS recent_mae",
        f"if({has_enough_pairs}, older_sum / (pair_count - {n_recent}), {overall_mae}) AS older_mae",
    )
    return metrics.withColumn("mae_drift_ratio", drift_ratio("recent_mae", "older_mae"))


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, value) -> total + value)"
