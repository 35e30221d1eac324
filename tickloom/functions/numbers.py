"""Number parsing and formatting.

Spark's casts accept ``1d``, ``NaN`` and hexadecimal floats. These indicate a broken feed, so strings
are validated against a plain decimal pattern before casting.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    floor,
    format_number,
    lit,
    log2,
    lpad,
    ltrim,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is infinite or NaN."""
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding spaces; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def _format_large_double(number: Column) -> Column:
    """Format a double that overflows a long as exact digits with thousands separators.

    The value is scaled down by a power of two to fit a long, then repeatedly doubled in base 1,000.
    """
    exponent = floor(log2(number)) - 60
    mantissa_groups = split(
        format_number((number / F.pow(2, exponent)).cast("bigint"), 0), ","
    ).cast("array<int>")

    def multiply_by_two(groups: Column, _: Column) -> Column:
        next_groups = concat(F.slice(groups, 2, size(groups) - 1), array(lit(0)))
        return zip_with(
            groups,
            next_groups,
            lambda group, next_group: group * 2 % 1_000
            + (next_group >= 500).cast("int"),
        )

    padding = array_repeat(lit(0), (exponent / 9).cast("int") + 1)
    groups = aggregate(
        sequence(lit(1), exponent), concat(padding, mantissa_groups), multiply_by_two
    )
    return ltrim(
        array_join(transform(groups, lambda group: lpad(group, 3, "0")), ","), lit("0,")
    )


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a double with thousands separators and ``decimals`` (at least 1) places, rounding half to even.

    ``format_number`` alone stops at 17 significant digits and pads with zeros. The integer and fractional
    parts of a double are both exact, so formatting them separately is exact at any magnitude.
    """
    magnitude = F.abs(finite_or_null(number))
    # Java treats the double nearest to half a unit in the last decimal place as an exact tie, so round it in Python.
    half_unit = float(f"5e-{decimals + 1}")
    fractional_part = format_number(
        when(magnitude == half_unit, round(half_unit, decimals)).otherwise(
            magnitude % 1
        ),
        decimals,
    )
    integer_part = format_number(
        magnitude.try_cast("bigint") + fractional_part.startswith("1").cast("bigint"), 0
    )
    formatted = concat(
        when(number.cast("string").startswith("-"), "-").otherwise(""),
        when(magnitude >= 2.0**63, _format_large_double(magnitude)).otherwise(
            integer_part
        ),
        substring(fractional_part, 2, decimals + 1),
    )
    return coalesce(formatted, format_number(number, decimals))
