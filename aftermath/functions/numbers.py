"""Numeric validation, parsing and rounding. These expressions never raise on invalid data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from aftermath.functions.binding import let

_NUMERAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_SHORT_INTEGER = r"^-?[0-9]{1,18}\z"
_LONG_DIGITS = 19

# At or above this magnitude, adjacent doubles are more than 0.01 apart, so rounding is a no-op.
_ROUNDING_LIMIT = 2.0**46


def is_finite(col: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(col) < math.inf


def is_valid_amount(col_name: str) -> Column:
    """Check whether a column's value is finite and non-negative."""
    return (F.col(col_name) >= 0) & (F.col(col_name) < math.inf)


def nan_to_null(col: Column | str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.nanvl(col, F.lit(None))


def parse_double(text: Column) -> Column:
    """Parse an ASCII decimal string as a double: infinite on overflow, null for other text.

    A plain cast would also accept 'NaN', 'inf', '1d' and hexadecimal floats.
    """
    return F.when(text.rlike(_NUMERAL), text.try_cast("double"))


def parse_long(text: Column) -> Column:
    """Parse a numeric string that is exactly a 64-bit integer, such as '2024.0' or '1.2E+05'."""
    return F.when(text.rlike(_SHORT_INTEGER), text.try_cast("long")).when(
        text.rlike(_NUMERAL), let(text, _parse_exact_long)
    )


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a numeric string as a finite `data_type` value, or return null if it does not fit."""
    if isinstance(data_type, IntegralType):
        return parse_long(text).try_cast(data_type)
    number = parse_double(text)
    return F.when(is_finite(number), number)


def round_hundredths(number: Column) -> Column:
    """Round the exact binary value to two decimals (half-even), matching Python's `round`.

    Spark's `round` and `bround` use the shortest decimal representation instead, so they round
    2.675, which is stored as 2.67499..., to 2.68. Splitting the number into high and low parts that
    each multiply by 100 exactly distinguishes a true tie from one caused by multiplication error.
    """
    scaled = number * 100
    nearest = F.rint(scaled)
    high_part = number.cast("float").cast("double")
    residual = (high_part * 100 - scaled) + (number - high_part) * 100
    rounded_tie = F.when(
        F.abs(scaled - nearest) == 0.5, F.rint(scaled + F.signum(residual) / 2)
    )
    return F.when(
        F.abs(number) < _ROUNDING_LIMIT, F.coalesce(rounded_tie, nearest) / 100
    ).otherwise(number)


def _parse_exact_long(numeral: Column) -> Column:
    """Parse a long via a decimal, which holds its up to 19 significant digits exactly."""
    mantissa = F.translate(F.substring_index(F.lower(numeral), "e", 1), "+-.", "")
    significant_digits = F.length(F.btrim(mantissa, F.lit("0")))
    decimal_value = numeral.try_cast(f"decimal(38, {_LONG_DIGITS})")
    is_integer = (significant_digits <= _LONG_DIGITS) & (decimal_value % 1 == 0)
    # Guard the decimal cast against extreme exponents, which it would try to expand.
    is_in_range = F.abs(numeral.try_cast("double")).between(1, 10.0**_LONG_DIGITS)
    return F.when(significant_digits == 0, 0).when(
        is_in_range, F.when(is_integer, decimal_value.try_cast("long"))
    )
