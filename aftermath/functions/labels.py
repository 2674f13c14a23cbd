"""Display label formatting. Null and non-finite numbers produce a null label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aftermath.functions.binding import let
from aftermath.functions.numbers import is_finite

# Above this, `format_number` may use a double's shortest round-trip digits, not its exact value.
_EXACT_FORMAT_LIMIT = 1e12


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. 1234 as '1,234'."""
    return F.format_number(count, 0)


def loss_label(millions: Column) -> Column:
    """Format a loss in millions of dollars, e.g. 1234.5 as '$1,234.50M'."""
    return F.concat(F.lit("$"), _format_two_decimals(millions), F.lit("M"))


def format_duration(duration: Column, unit: str) -> Column:
    """1234.5 and 'Hours' become '1234.50 Hours'."""
    return F.concat(
        F.replace(_format_two_decimals(duration), F.lit(",")), F.lit(f" {unit}")
    )


def _format_two_decimals(number: Column) -> Column:
    """Format the exact binary value to two decimals (half-even), with thousands separators."""
    return F.when(F.abs(number) < _EXACT_FORMAT_LIMIT, F.format_number(number, 2)).when(
        is_finite(number), let(number, _format_large_number)
    )


def _format_large_number(number: Column) -> Column:
    fraction = F.abs(number) % 1
    fraction_text = F.format_number(fraction, 2)
    integer_part = F.abs(number) - fraction + fraction_text.startswith("1").cast("int")
    sign = F.when(number < 0, "-").otherwise("")
    return F.concat(
        sign, let(integer_part, _format_exact_integer), F.right(fraction_text, F.lit(3))
    )


def _format_exact_integer(whole: Column) -> Column:
    """Format an integer-valued double exactly.

    Cast its high bits to a long, then double the base-1000 digit groups once per remaining bit.
    """

    def double_groups(groups: Column, _: Column) -> Column:
        def get_carry(index: Column) -> Column:
            return F.when(F.get(groups, index + 1) >= 500, 1).otherwise(0)

        return F.transform(
            groups, lambda group, index: 2 * group % 1000 + get_carry(index)
        )

    shift_bits = F.greatest(F.floor(F.log2(whole)) - 60, F.lit(0)).cast("int")
    high_bits = F.format_number((whole / F.pow(2.0, shift_bits)).cast("long"), 0)
    zeros = F.array_repeat(F.lit(0), shift_bits)
    groups = F.aggregate(
        zeros,
        F.concat(zeros, F.split(high_bits, ",").cast("array<int>")),
        double_groups,
    )
    padded = F.transform(groups, lambda group: F.lpad(group.cast("string"), 3, "0"))
    return F.ltrim(F.array_join(padded, ","), F.lit("0,"))
