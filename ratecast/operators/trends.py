"""Least-squares polynomial trends for any number of groups at once.

Fitting uses only column expressions, so it runs in generated JVM code. Years are centred on the
midpoint of their range, since powers of the calendar year would cause catastrophic cancellation.

A *trends* DataFrame has one row per group and ``degree``, with these columns:

``c0``, ``c1``, ...
    coefficients of the powers of ``year - centre``; null above the row's degree
``rmse``
    in-sample root mean squared error, with the number of fitted points as divisor
``variance``, ``point_count``
    population variance and number of the fitted points

It also keeps the intermediate columns from ``least_squares``. A fit of degree d requires at least
d + 1 points; otherwise its row is omitted.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide, when

from ratecast.functions import least_squares
from ratecast.functions.columns import evaluate_once
from ratecast.functions.least_squares import entry
from ratecast.operators.series import yearly_array_agg
from ratecast.settings import BAND_Z_SCORE, OBSERVED_YEARS, TREND_MODELS, YearRange


class FitAtYear(NamedTuple):
    """The fitted ``value`` and ``leverage`` (diagonal entry of the hat matrix) for a given year."""

    value: Column
    leverage: Column


def fit_trends(
    points_df: DataFrame,
    keys: Sequence[str],
    degrees: Sequence[int] = (1,),
    years: YearRange = OBSERVED_YEARS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Fit unweighted trends to each group's points within ``years``. ``also`` lists additional aggregations."""
    series_df = points_df.groupBy(*keys).agg(
        yearly_array_agg("max(rate)", years).alias("rates"), *also
    )
    return fit_series(series_df, degrees, years).drop("rates")


def fit_series(
    series_df: DataFrame,
    degrees: Sequence[int] = (1,),
    years: YearRange = OBSERVED_YEARS,
    column: str = "rates",
) -> DataFrame:
    """Fit trends to the array ``column`` of each series, keeping its other columns. No aggregation or shuffle is needed.

    The first year in ``years`` maps to array index 0. Elements beyond the last year are ignored.
    """
    offsets = [year - years.centre for year in years]
    moments_df = (
        series_df.select(
            "*",
            evaluate_once(
                *map(expr, least_squares.unpack_array_exprs(column, len(years)))
            ),
        )
        .selectExpr("*", least_squares.point_count_expr(len(years)))
        .selectExpr("*", *least_squares.mean_exprs(max(degrees), offsets))
        .select(
            "*",
            evaluate_once(
                *map(expr, least_squares.covariance_exprs(max(degrees), offsets))
            ),
        )
    )
    for step in range(1, max(degrees) + 1):
        moments_df = moments_df.selectExpr(
            "*", *least_squares.elimination_step_exprs(step, max(degrees))
        )
    coefficient_structs = ", ".join(
        least_squares.coefficients_expr(degree, max(degrees)) for degree in degrees
    )
    trends_df = moments_df.selectExpr(
        "*",
        f"{years.centre} AS centre",
        "cov_y_y AS variance",
        f"inline(array({coefficient_structs}))",
    )
    rmse = least_squares.root_mean_square_expr(
        least_squares.residual_exprs(max(degrees), offsets)
    )
    return trends_df.filter("point_count > degree").selectExpr(
        "*", f"IF(point_count = degree + 1, 0D, {rmse}) AS rmse"
    )


def get_coefficient_columns(trends_df: DataFrame) -> list[str]:
    """Return the coefficient column names of a trends DataFrame, lowest power first."""
    return sorted(
        (name for name in trends_df.columns if re.fullmatch(r"c\d+", name)),
        key=lambda name: int(name[1:]),
    )


def evaluate_trend(trends_df: DataFrame, year: int | Column) -> Column:
    """Evaluate each row's trend polynomial at ``year``."""
    offset = lit(year) - col("centre")
    value, *lower_coefficients = (
        expr(f"coalesce({name}, 0D)")
        for name in reversed(get_coefficient_columns(trends_df))
    )
    for coefficient in lower_coefficients:
        value = coefficient + offset * value
    return value


def with_prediction_band(
    predictions_df: DataFrame, z_score: float = BAND_Z_SCORE
) -> DataFrame:
    """Add ``lower`` and ``upper`` bounds at ``z_score * rmse`` around ``pred``, regardless of the forecast horizon."""
    pred = col("pred")
    half_width = z_score * col("rmse")
    return predictions_df.withColumns(
        {"lower": pred - half_width, "upper": pred + half_width}
    )


def predict(trends_df: DataFrame, z_score: float = BAND_Z_SCORE) -> DataFrame:
    """Add ``pred``, ``lower`` and ``upper`` for the ``year`` of each row."""
    return with_prediction_band(
        trends_df.withColumn("pred", evaluate_trend(trends_df, col("year"))), z_score
    )


def evaluate_nested_fits(trends_df: DataFrame, year: int | Column) -> list[FitAtYear]:
    """Return the fitted value and leverage at ``year`` for every degree from 0 to the DataFrame's highest.

    Each additional power contributes only its component orthogonal to the lower powers.
    """
    powers = least_squares.polynomial_powers(
        len(get_coefficient_columns(trends_df)) - 1
    )
    offset = lit(year) - col("centre")
    deviations = {
        term: offset**power - col(f"mean_{term}") for term, power in powers.items()
    }
    point_weight = expr("try_divide(1, point_count)")
    fits = [FitAtYear(col("mean_y"), point_weight)]
    for term, step in powers.items():
        projections = (
            col(entry(step - 1, lower_term, term)) * deviations[lower_term]
            for lower_term in least_squares.polynomial_powers(step - 1)
        )
        orthogonal_component = deviations[term] - sum(projections)
        value = fits[-1].value + col(entry(step, term, "y")) * orthogonal_component
        leverage = fits[-1].leverage + point_weight * try_divide(
            orthogonal_component**2, entry(step - 1, term, term)
        )
        fits.append(FitAtYear(value, leverage))
    return fits


def r_squared(least_variance: float = 1e-12) -> Column:
    """Return the fraction of ``variance`` explained by the model, or null if the variance is below ``least_variance``."""
    return when(
        col("variance") >= least_variance, 1 - try_divide(col("rmse") ** 2, "variance")
    )


def model_name() -> Column:
    """Map each row's ``degree`` to its trend model name."""
    cases = " ".join(
        f"WHEN {degree} THEN '{name}'" for name, degree in TREND_MODELS.items()
    )
    return expr(f"CASE degree {cases} ELSE concat('poly', degree) END")
