"""Strict number parsing. A plain cast would also accept ``NaN``, ``0x1p3`` or ``12d``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"

# Matches each digit after the first 19 significant digits, the maximum for a 64-bit integer.
_EXCESS_DIGIT_PATTERN = r"(\A[+-]?[0.]*+(?:[0-9]\.?){19}|\G(?!\A)\.?)[0-9]"


def is_finite(number: Column | str) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse text as a finite double, allowing surrounding spaces. Return null if invalid."""
    return F.when(
        text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"),
        finite_or_null(text.try_cast("double")),
    )


def parse_integer(text: Column) -> Column:
    """Parse text as a 64-bit integer, allowing surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(rf"\A *{INTEGER_PATTERN} *\z"), text.try_cast("bigint"))


def truncate_decimal(text: Column) -> Column:
    """Truncate numeric text to an integer, exact across the 64-bit range. Return null on overflow."""
    # The decimal cast rounds, so zero out the excess digits first to prevent rounding up.
    return (
        F.regexp_replace(text, _EXCESS_DIGIT_PATTERN, r"$1\0")
        .try_cast("decimal(38, 19)")
        .try_cast("bigint")
    )


def whole_decimal(text: Column) -> Column:
    """Parse numeric text as a 64-bit integer. Return null on overflow or any nonzero fractional part."""
    integer_part = truncate_decimal(text)
    significant_digits = F.btrim(F.regexp_replace(text, "[eE].*|[+.-]", ""), F.lit("0"))
    return F.when(
        significant_digits == F.btrim(integer_part.cast("string"), F.lit("-0")),
        integer_part,
    )


def integer_or_null(number: Column, integer_type: str = "bigint") -> Column:
    """Cast a double to an integer. Return null if it has a fractional part or overflows."""
    return F.when(number % 1 == 0, number.try_cast(integer_type))
