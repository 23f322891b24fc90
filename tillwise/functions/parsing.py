"""Parse numbers, dates and timestamps from raw strings. Malformed values become null, even in ANSI mode.

Spark's casts are lenient (``7d``, ``Infinity`` and ``2024-1-1`` are all accepted), so each cast is
guarded by a regex check.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    substring_index,
    trim,
    try_to_date,
    when,
)

from tillwise.functions.values import ColumnOrName, column

SALES_DATE_FORMAT = "dd-MM-yyyy"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MANTISSA = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DECIMAL_PATTERN = rf"\A *{_MANTISSA}(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# For strings without these characters, the cast accepts exactly DECIMAL_PATTERN, and this check is much cheaper.
_NON_NUMERIC_CHAR_PATTERN = "[^0-9+.eE -]"
# Expanding a large exponent could stall a task, so such values are rejected before the decimal cast.
_SHORT_EXPONENT_PATTERN = rf"\A *{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,2}})? *\z"
_ZERO_FRACTION_PATTERN = r"\A *[+-]?[0-9]+\.0* *\z"
_DECIMAL_PARTS_PATTERN = r"\A *([+-]?)([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)"
MONEY_TYPE = "decimal(30,15)"


def parse_number(value: ColumnOrName, default: float | None = None) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces. Return ``default`` if invalid."""
    text = column(value).cast("string")
    number = text.try_cast("double")
    finite_number = when(
        ~text.rlike(_NON_NUMERIC_CHAR_PATTERN) & (F.abs(number) < math.inf), number
    )
    return finite_number if default is None else coalesce(finite_number, lit(default))


def parse_unbounded_number(value: ColumnOrName) -> Column:
    """Like ``parse_number``, but values that overflow a double become infinite. Needs one cast instead of two."""
    text = column(value).cast("string")
    return when(
        (text != "") & ~text.rlike(_NON_NUMERIC_CHAR_PATTERN), text.try_cast("double")
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an exact 64-bit integer in any decimal notation, such as ``13085.0``, `` 2`` or ``1.5e3``."""
    text = column(text)
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    digits = regexp_replace(concat(integer_part, fraction), r"(?<!0)0++\z", "")
    exponent_value = when(exponent == "", 0).otherwise(
        exponent.try_cast("int").cast("long")
    )
    trailing_zeros = exponent_value + length(integer_part) - length(digits)
    padded = concat(sign, digits, repeat(lit("0"), trailing_zeros))
    expanded = when(digits == "", "0").when(trailing_zeros.between(0, 18), padded)
    fast_path = when(text.rlike(INTEGER_PATTERN), text).when(
        text.rlike(_ZERO_FRACTION_PATTERN), substring_index(text, ".", 1)
    )
    return fast_path.when(text.rlike(DECIMAL_PATTERN), expanded).try_cast("bigint")


def parse_money(value: ColumnOrName) -> Column:
    """Parse an amount as a fixed-point decimal so that sums are exact. Return null if malformed or on overflow."""
    text = column(value).cast("string")
    return when(text.rlike(_SHORT_EXPONENT_PATTERN), text.try_cast(MONEY_TYPE))


def parse_date(text: ColumnOrName, date_format: str = SALES_DATE_FORMAT) -> Column:
    """Parse a date whose trimmed text exactly matches the all-numeric ``date_format``. Return null if invalid."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_format_to_regex(date_format)), try_to_date(trimmed, date_format)
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``timestamp_ntz`` that exactly matches ``TIME_FORMAT``. Return null if invalid."""
    text = column(text)
    return when(
        text.rlike(_format_to_regex(TIME_FORMAT)), text.try_cast("timestamp_ntz")
    )


def _format_to_regex(time_format: str) -> str:
    """Convert a datetime format to a regex that matches one digit per format letter and rejects year 0000."""
    pattern = re.sub("[MdHms]", "[0-9]", re.escape(time_format)).replace(
        "yyyy", "(?!0000)[0-9]{4}"
    )
    return rf"\A{pattern}\z"
