"""Strict parsing of numeric strings. Missing values are always represented as null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmloom.functions.text import trimmed

# Spark's cast also accepts '1d', '7.5f', 'NaN' and hexadecimal, so validate the format first.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(column) if isinstance(column, str) else column
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def to_double(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Adding zero normalises -0.0 to 0.0."""
    stripped = trimmed(text)
    return F.when(
        stripped.rlike(_DECIMAL_PATTERN),
        finite_or_null(stripped.try_cast("double")) + 0.0,
    )


def to_long(text: Column) -> Column:
    """Parse a decimal number that is an exact 64-bit integer (including '12.0' and '1e5'), or return null."""
    stripped = trimmed(text)
    return (
        F.when(stripped.rlike(_INTEGER_PATTERN), stripped)
        .otherwise(_to_integer_string(stripped))
        .try_cast("long")
    )


def _to_integer_string(text: Column) -> Column:
    """Format an integral value as its significant digits plus trailing zeros; return null for any other text.

    A double loses precision on large integers, so it is used only for the sign and the number of trailing zeros.
    """
    value = to_double(text)
    digits = F.btrim(F.regexp_replace(text, r"[eE].*|[^0-9]", ""), F.lit("0"))
    num_zeros = F.round(F.log10(F.abs(value) / digits.try_cast("double"))).cast("int")
    integer_string = F.concat_ws(
        "", F.when(value < 0, "-"), digits, F.repeat(F.lit("0"), num_zeros)
    )
    return F.when(value.isNotNull() & (digits == ""), "0").when(
        num_zeros >= 0, integer_string
    )


def remove_commas(text: Column) -> Column:
    """Remove thousands separators."""
    return F.replace(text, F.lit(","))


def first_integer(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as a double ('142 min' gives 142.0), or return null."""
    return finite_or_null(F.regexp_extract(text, "[0-9]+", 0).try_cast("double"))
