"""Numeric parsing for dirty text, and safe arithmetic helpers. Nothing here raises under ANSI mode."""

import functools
import math
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    contains,
    lit,
    regexp_extract,
    rlike,
    trim,
    when,
)

# Regex character class for Unicode whitespace.
WHITESPACE_PATTERN = r"[\s\x0B\x85\p{Z}]"

# A cast alone would accept Java literals such as "5d" and "0x1p3", and throw internally on every invalid value.
_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_BARE_DECIMAL_PATTERN = rf"\A{_DECIMAL_PATTERN}\z"
_PADDED_DECIMAL_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*+({_DECIMAL_PATTERN}){WHITESPACE_PATTERN}*+\z"
)
# Spark's JSON reader returns an unquoted infinite number as "Infinity", including the quotes.
_INFINITY_PATTERN = rf'\A(?:{WHITESPACE_PATTERN}*+[+-]?(?i:inf|infinity){WHITESPACE_PATTERN}*+|"-?Infinity")\z'
_INTEGER_PART_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*+([+-]?+\d++)(?:\.\d*+)?+{WHITESPACE_PATTERN}*+\z"
)

ZERO_TOLERANCE = 1e-9


def to_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a double, ignoring surrounding whitespace. Return null if invalid."""
    is_bare, is_padded = (
        rlike(text, lit(pattern))
        for pattern in (_BARE_DECIMAL_PATTERN, _PADDED_DECIMAL_PATTERN)
    )
    return (
        when(is_bare, trim(text))
        .when(is_padded, regexp_extract(text, _PADDED_DECIMAL_PATTERN, 1))
        .cast("double")
    )


def to_measure(text: Column | str) -> Column:
    """Parse a crop measure like `to_number`, but also accept `inf` and `infinity` (case-insensitive)."""
    infinity = when(contains(text, lit("-")), -math.inf).otherwise(math.inf)
    return coalesce(
        to_number(text), when(rlike(text, lit(_INFINITY_PATTERN)), infinity)
    )


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only whitespace."""
    return text.rlike(rf"\A{WHITESPACE_PATTERN}*+\z")


def to_year(text: Column | str) -> Column:
    """Parse text as a 32-bit integer, truncating any fractional part. Return null if invalid."""
    return regexp_extract(text, _INTEGER_PART_PATTERN, 1).try_cast("int")


def is_finite(number: Column | str) -> Column:
    """Return whether a number is finite. NaN returns false because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with logical AND."""
    return functools.reduce(operator.and_, conditions, lit(True))


def all_finite(column_names: Iterable[str]) -> Column:
    """Return whether all the given numeric columns are finite."""
    return all_of(is_finite(col(name).cast("double")) for name in column_names)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns, or null if any of them is null."""
    return functools.reduce(operator.add, columns)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer by `divisor` and round up, using exact integer arithmetic."""
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def snap_to_zero(number: Column) -> Column:
    """Round magnitudes below `ZERO_TOLERANCE` to zero to remove floating-point noise."""
    return when(F.abs(number) < ZERO_TOLERANCE, 0.0).otherwise(number)
