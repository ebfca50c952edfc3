"""Validation and cleaning of observations, with rejection reasons for invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from ratecast.functions import numbers
from ratecast.settings import OBSERVED_YEARS, YearRange


def _is_string_column(rates: DataFrame, column: str) -> bool:
    return any(
        f.name.lower() == column.lower() and isinstance(f.dataType, StringType)
        for f in rates.schema
    )


def has_valid_year(
    rates: DataFrame, years: YearRange = OBSERVED_YEARS, column: str = "year"
) -> Column:
    """Return whether a row's year, stored as a string or a number, is within ``years``."""
    year = col(column)
    if _is_string_column(rates, column):
        return numbers.is_year_in(year, years)
    return (year >= years.first) & (year < years.last + 1)


def has_valid_value(
    rates: DataFrame, finite_only: bool = True, column: str = "data_value"
) -> Column:
    """Return whether a row's value is numeric. NaN and infinities are valid only if ``finite_only`` is false."""
    value = col(column)
    if _is_string_column(rates, column):
        return (
            numbers.is_finite_decimal(value)
            if finite_only
            else numbers.is_double_literal(value)
        )
    return numbers.is_finite(value) if finite_only else value.isNotNull()


def is_clean(
    rates: DataFrame, years: YearRange = OBSERVED_YEARS, finite_only: bool = True
) -> Column:
    """Return whether ``clean`` keeps a row. A null result means the row is dropped."""
    return has_valid_year(rates, years) & has_valid_value(rates, finite_only)


def clean(
    rates: DataFrame,
    years: YearRange = OBSERVED_YEARS,
    *,
    year_column: str = "year",
    value_column: str = "data_value",
    finite_only: bool = True,
) -> DataFrame:
    """Keep the rows with a valid year and value, cast to ``year int`` and ``data_value double``.

    Other columns pass through unchanged and rows are not deduplicated. A single NaN would propagate
    to any mean that includes it, so non-finite values are dropped unless ``finite_only`` is false. The
    filter runs on the source columns before casting, so the year range is pushed down to the scan.
    """
    is_valid = has_valid_year(rates, years, year_column) & has_valid_value(
        rates, finite_only, value_column
    )
    typed_columns = {
        "year": col(year_column).try_cast("int"),
        "data_value": col(value_column).try_cast("double"),
    }
    return rates.filter(is_valid).withColumns(typed_columns)


def get_rejection_reason(rates: DataFrame, years: YearRange = OBSERVED_YEARS) -> Column:
    """Return the reason for a row's first validation failure, or null if the row is valid."""
    year = col("year").cast("string")
    value = col("data_value").cast("string")
    year_reason = (
        when(numbers.is_blank(year), "year_missing")
        .when(
            numbers.matches_pattern(year, numbers.INTEGER_PATTERN), "year_out_of_range"
        )
        .otherwise("year_unreadable")
    )
    value_reason = (
        when(has_valid_value(rates), None)
        .when(numbers.is_blank(value), "value_missing")
        .otherwise("value_unreadable")
    )
    return when(has_valid_year(rates, years), value_reason).otherwise(year_reason)


def get_rejected_rows(rates: DataFrame, years: YearRange = OBSERVED_YEARS) -> DataFrame:
    """Return the rows that ``clean`` drops, with their original values and a ``reason`` column."""
    return rates.filter(~is_clean(rates, years).eqNullSafe(True)).withColumn(
        "reason", get_rejection_reason(rates, years)
    )
