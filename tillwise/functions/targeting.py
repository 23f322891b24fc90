"""Campaign targeting calculations: uplift segments, scores and audience sizes."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillwise.functions.values import ColumnOrName, column, nan_to_null

# The four uplift segments, and the change in conversion probability that counts as a meaningful effect.
PERSUADABLE = "Persuadable"
SURE_THING = "Sure Thing"
DO_NOT_DISTURB = "Do-Not-Disturb"
LOST_CAUSE = "Lost Cause"
UPLIFT_THRESHOLD = 0.05


def uplift_segment(uplift: ColumnOrName = "uplift") -> Column:
    """Map an uplift score to its segment. Null or NaN uplift maps to ``LOST_CAUSE``."""
    uplift = nan_to_null(uplift)
    return (
        when(uplift > UPLIFT_THRESHOLD, PERSUADABLE)
        .when(uplift > 0, SURE_THING)
        .when(uplift < -UPLIFT_THRESHOLD, DO_NOT_DISTURB)
        .otherwise(LOST_CAUSE)
    )


def clip_uplift(uplift: ColumnOrName = "uplift") -> Column:
    """Clip negative uplift to 0. Return null for null or NaN uplift."""
    uplift = nan_to_null(uplift)
    return when(uplift < 0, 0.0).otherwise(uplift)


def target_score(
    p_churn: ColumnOrName = "p_churn",
    clv: ColumnOrName = "clv",
    uplift_positive: ColumnOrName = "uplift_positive",
) -> Column:
    """Return the expected revenue retained by an offer: churn probability times CLV times clipped uplift."""
    return column(p_churn) * column(clv) * column(uplift_positive)


def fraction_to_count(total: int, fraction: float) -> int:
    """Convert a fraction of ``total`` rows to a row count, rounding up."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, got {fraction}")
    return math.ceil(total * fraction)


def percent_to_count(total: int, percent: float) -> int:
    """Convert a percentage of ``total`` rows to a row count, rounding up.

    Multiplying before dividing avoids floating-point error: 7% of 100 gives 7, whereas using 0.07 would give 8.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"A percentage must be above 0 and at most 100, got {percent}")
    return math.ceil(total * percent / 100)
