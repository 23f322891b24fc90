"""Calendar arithmetic that does not depend on the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_add, dayofweek, extract, lit, sequence

from tillwise.functions.values import ColumnOrName, column

# Weekdays run from Sunday = 1 to Saturday = 7.
WEEKEND_DAYS = (1, 7)


def calendar_features(day: ColumnOrName) -> dict[str, Column]:
    """The ``dow`` and ``is_weekend`` features of a day."""
    weekday = dayofweek(day)
    return {"dow": weekday, "is_weekend": weekday.isin(*WEEKEND_DAYS)}


def future_dates(last_day: ColumnOrName, days: int) -> Column:
    """An array of the ``days`` calendar days that follow ``last_day``."""
    if days < 1:
        raise ValueError(f"The horizon must be at least 1 day, got {days}")
    return sequence(date_add(last_day, 1), date_add(last_day, days))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour periods between two wall-clock times, rather than midnights crossed."""
    return extract(lit("DAY"), column(end) - column(start)).cast("bigint")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """A ``timestamp_ntz`` literal. ``lit`` alone would shift the time by the machine's zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")
