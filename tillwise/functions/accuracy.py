"""Forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, when

from tillwise.functions.values import ColumnOrName, column

# Avoids division by zero in the drift ratio when the baseline error is 0.
DRIFT_EPSILON = 1e-9


def absolute_error(
    actual: ColumnOrName = "y", predicted: ColumnOrName = "yhat"
) -> Column:
    """Return the absolute error of each prediction, in the same units as the actual."""
    return F.abs(column(actual) - column(predicted))


def percentage_error(
    actual: ColumnOrName = "y", predicted: ColumnOrName = "yhat"
) -> Column:
    """Return the absolute percentage error. A zero actual uses a denominator of 1, so the row is still included."""
    abs_actual = F.abs(actual)
    return (
        absolute_error(actual, predicted)
        / when(abs_actual == 0, 1.0).otherwise(abs_actual)
        * 100
    )


def mae(actual: ColumnOrName = "y", predicted: ColumnOrName = "yhat") -> Column:
    """Aggregate function: return the mean absolute error."""
    return avg(absolute_error(actual, predicted))


def mape(actual: ColumnOrName = "y", predicted: ColumnOrName = "yhat") -> Column:
    """Aggregate function: return the mean absolute percentage error."""
    return avg(percentage_error(actual, predicted))


def drift_ratio(recent_error: ColumnOrName, baseline_error: ColumnOrName) -> Column:
    """Return the ratio of recent to baseline error. Values above 1 mean forecast accuracy has degraded."""
    return column(recent_error) / (column(baseline_error) + DRIFT_EPSILON)
