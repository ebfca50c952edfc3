"""Validation and parsing of numbers in raw string columns.

Strings are matched against a regex before casting. Spark's casts accept values that are not valid numbers
in the source data (``1d``, ``0x1p3``, control characters), and each failed cast costs a JVM exception.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when

from ratecast.settings import YearRange

INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
NAN_PATTERN = r"(?i:nan)"
INFINITY_PATTERN = r"(?i:[+-]?inf(?:inity)?)"
# Fast path: nearly all values match this pattern, and are too short to overflow a double.
_PLAIN_DECIMAL_PATTERN = r"^\d{1,99}+\.\d++\z"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``, ignoring surrounding ASCII whitespace."""
    return text.rlike(rf"^\s*+(?:{pattern})\s*+\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only whitespace."""
    return text.isNull() | matches_pattern(text, "")


def is_finite(number: Column) -> Column:
    """Check whether a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number.cast("double")) < float("inf")


def is_finite_decimal(text: Column) -> Column:
    """Check whether the string is a decimal number, with optional sign and exponent, that fits in a double."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN) | (
        matches_pattern(text, DECIMAL_PATTERN) & is_finite(text.try_cast("double"))
    )


def is_double_literal(text: Column) -> Column:
    """Check whether the string is a decimal number of any magnitude, NaN or an infinity."""
    return matches_pattern(text, f"{DECIMAL_PATTERN}|{NAN_PATTERN}|{INFINITY_PATTERN}")


def is_year_in(text: Column, years: YearRange) -> Column:
    """Check whether the string is an integer literal within ``years``.

    Padding, a sign and leading zeros all sort before ``1``, and trailing whitespace before ``!``.
    This allows a string range predicate that Spark pushes down to the scan to skip files of other years.
    """
    year_strings = [str(year) for year in years]
    if not year_strings:
        return lit(False)
    in_range = (text < "1") | text.between(min(year_strings), f"{max(year_strings)}!")
    return in_range & (
        text.isin(year_strings)
        | matches_pattern(text, rf"\+?+0*+(?:{'|'.join(year_strings)})")
    )


def to_finite_double(text: Column) -> Column:
    """Parse the string as a finite double, or return null if invalid."""
    # Every numeric string sorts before ":", so this comparison skips the regex for alphabetic values.
    return when((text < ":") & is_finite_decimal(text), text.try_cast("double"))


def to_double(text: Column) -> Column:
    """Parse a finite number or the exact literals NaN, Infinity and -Infinity; otherwise return null."""
    return when(
        is_finite_decimal(text) | matches_pattern(text, "NaN|-?Infinity"),
        text.try_cast("double"),
    )


def to_bigint(text: Column) -> Column:
    """Parse the string as a 64-bit integer, or return null if invalid."""
    return when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def zero_below(number: Column, threshold: float) -> Column:
    """Replace values below ``threshold`` with 0 to suppress floating-point noise."""
    return when(number < threshold, 0.0).otherwise(number)


def safe_divide(dividend: Column, divisor: Column, min_divisor: float = 1e-9) -> Column:
    """Return the quotient, or null if the divisor's absolute value is below ``min_divisor``."""
    return when(F.abs(divisor) >= min_divisor, try_divide(dividend, divisor))
