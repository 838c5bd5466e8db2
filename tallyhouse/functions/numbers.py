"""Rounding and string formatting for published values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal values are stored as doubles, so threshold checks and rounding tolerate this much floating-point error.
EPSILON = 1e-9

# Up to 15 digits, extra precision only adds trailing zeros (except for subnormals). 17 digits round-trip any double.
SIGNIFICANT_DIGITS = (1, 15, 16, 17)
MAX_EXPONENT = 324


def rounded(number: Column, decimals: int = 1) -> Column:
    """Round half away from zero, including values that floating-point error left just short of the midpoint."""
    return F.round(number + F.signum(number) * EPSILON, decimals)


def plain_text(number: Column) -> Column:
    """Format a double as its shortest round-trip string without an exponent: ``12.0``, ``0.00001``.

    Spark's string cast already gives this format from 0.001 up to ten million, so the more expensive
    precision search only runs outside that range. Positive and negative zero both format as ``0.0``.
    """
    magnitude = F.abs(number)
    sign = F.when(number < 0, "-").otherwise("")
    return (
        F.when(number == 0, "0.0")
        .when((magnitude >= 1e-3) & (magnitude < 1e7), number.cast("string"))
        .when(
            number.isNotNull(),
            F.concat(
                sign, _scientific_to_plain(_format_shortest_scientific(magnitude))
            ),
        )
    )


def _format_shortest_scientific(magnitude: Column) -> Column:
    """Format in scientific notation at the lowest candidate precision that round-trips. May leave trailing zeros."""
    *candidates, fallback = (
        F.format_string(f"%.{digits - 1}e", magnitude) for digits in SIGNIFICANT_DIGITS
    )
    return F.coalesce(
        *(F.when(text.cast("double") == magnitude, text) for text in candidates),
        fallback,
    )


def _scientific_to_plain(scientific: Column) -> Column:
    """Expand scientific notation by zero-padding the digits, inserting the decimal point and trimming extra zeros."""
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")
    zeros = F.lit("0" * MAX_EXPONENT)
    padded = F.overlay(
        F.concat(zeros, digits, zeros), F.lit("."), MAX_EXPONENT + exponent + 2, 0
    )
    return F.regexp_replace(padded, r"^0+(?=\d)|(?<=\d)0+$", "")
