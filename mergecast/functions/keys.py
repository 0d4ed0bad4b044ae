"""Convert string and floating-point keys to 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    repeat,
    rtrim,
    when,
)
from pyspark.sql.types import DataType, IntegralType

_INTEGER_PATTERN = r"\A[+-]?\d{1,18}\z"
# Capture groups: sign, integer part, fractional part, exponent.
_NUMBER_PATTERN = r"\A *([+-]?)(\d+)(?:\.(\d*))?(?:[eE]([+-]?\d+))? *\z"
_MAX_DIGITS = 19


def parse_key(text: Column) -> Column:
    """Parse a decimal string as a bigint, returning null for non-integer, out-of-range or malformed values.

    The decimal point is shifted with string operations to avoid losing precision in an intermediate type.
    """
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = rtrim(concat(integer_part, fractional_part), lit("0"))
    shift = when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    n_trailing_zeros = length(integer_part) + shift - length(digits)
    padded = concat(sign, digits, repeat(lit("0"), n_trailing_zeros.try_cast("int")))
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(digits == "", 0)
        .when(n_trailing_zeros.between(0, _MAX_DIGITS), padded.try_cast("bigint"))
    )


def coerce_key(value: Column, data_type: DataType) -> Column:
    """Convert a column of any type to a bigint key."""
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    return parse_key(value.cast("string"))
