"""Forecasts and goodness-of-fit reports from polynomial trends."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, rank, sqrt, var_pop, when

from ratecast.functions.columns import desc_rounded, weighted_mean
from ratecast.functions.numbers import zero_below
from ratecast.operators.trends import (
    get_coefficient_columns,
    fit_series,
    fit_trends,
    predict,
    r_squared,
    evaluate_trend,
    with_prediction_band,
)
from ratecast.settings import (
    BAND_Z_SCORE,
    FORECAST_HORIZON,
    MIN_ROWS,
    ZERO_TOLERANCE,
    OBSERVED_YEARS,
    TARGET_YEAR,
    YearRange,
)


def fit_eligible_trends(
    points: DataFrame,
    keys: Sequence[str],
    degrees: Sequence[int] = (1,),
    years: YearRange = OBSERVED_YEARS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Fit trends for the groups with at least ``min_rows`` rows, and include their ``row_count``."""
    trends = fit_trends(
        points, keys, degrees, years, also=[F.sum("row_count").alias("row_count")]
    )
    return trends.filter(col("row_count") >= min_rows)


def explode_years(years: Iterable[int]) -> Column:
    """Return a generator column that yields one row per year, or no rows for an empty range."""
    return expr(f"explode(CAST(array({', '.join(map(str, years))}) AS array<int>))")


def forecast(
    trends: DataFrame, horizon: YearRange = FORECAST_HORIZON, z: float = BAND_Z_SCORE
) -> DataFrame:
    """Return one row per trend and ``year`` of the horizon, with ``pred``, ``lower`` and ``upper``."""
    return predict(trends.withColumn("year", explode_years(horizon)), z)


def above_band() -> Column:
    """Return whether ``rate`` is above the ``upper`` bound by more than the floating-point tolerance."""
    return col("rate") > col("upper") + ZERO_TOLERANCE


def below_band() -> Column:
    """Return whether ``rate`` is below the ``lower`` bound by more than the floating-point tolerance."""
    return col("rate") < col("lower") - ZERO_TOLERANCE


def with_fit_errors(
    predictions: DataFrame, keys: Sequence[str], z: float = BAND_Z_SCORE
) -> DataFrame:
    """Add ``rmse``, ``variance`` and a prediction band to the predictions of a non-polynomial model.

    ``predictions`` holds each group's observed points with their fitted ``pred``, and future years with
    a null ``rate``. Only the future years get ``lower`` and ``upper``.
    """
    group_window = Window.partitionBy(*keys)
    with_metrics = predictions.select(
        "*",
        sqrt(expr("avg(pow(pred - rate, 2))").over(group_window)).alias("rmse"),
        var_pop("rate").over(group_window).alias("variance"),
    )
    return with_prediction_band(with_metrics, z).withColumns(
        {b: expr(f"IF(rate IS NULL, {b}, NULL)") for b in ("lower", "upper")}
    )


def linear_prediction_agg(year: int) -> Column:
    """Return an aggregate for a group's linear prediction in ``year``; null with fewer than two points."""
    return expr(f"regr_intercept(rate, year - {year})")


def summarize_group_forecasts(
    points: DataFrame, keys: Sequence[str], target_year: int = TARGET_YEAR
) -> DataFrame:
    """Compute each group's counts, mean rate and linear forecast for ``target_year``.

    ``predicted_rate`` is null for groups with fewer than three rows or two points. It is not clipped: a
    steep decline gives a negative rate, which signals that a linear model does not suit the group.
    """
    return points.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        count("*").cast("int").alias("year_count"),
        weighted_mean("rate", "row_count").alias("avg_rate"),
        when(F.sum("row_count") >= MIN_ROWS, linear_prediction_agg(target_year)).alias(
            "predicted_rate"
        ),
    )


def target_year_forecast(
    points: DataFrame, keys: Sequence[str], target_year: int = TARGET_YEAR
) -> DataFrame:
    """Return the rows of ``summarize_group_forecasts`` that have a forecast, with ``year`` set to ``target_year``."""
    summary = summarize_group_forecasts(points, keys, target_year)
    return summary.filter("predicted_rate IS NOT NULL").withColumn(
        "year", lit(target_year)
    )


def forecast_series(
    series: DataFrame,
    keys: Sequence[str],
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Compute the same forecasts as ``target_year_forecast`` for groups stored as series, such as counties."""
    linear_trends = fit_series(series.filter(col("row_count") >= MIN_ROWS), years=years)
    predicted_rate = evaluate_trend(linear_trends, target_year).alias("predicted_rate")
    return linear_trends.select(
        *keys, "row_count", col("point_count").alias("year_count"), predicted_rate
    )


def to_calendar_year_coefficients(degree: int) -> Column:
    """Convert a trend's coefficients to powers of the uncentred calendar year, highest power first.

    For reporting only: predicting from them causes catastrophic cancellation between terms of order year ** degree.
    """
    coefficient_exprs = [
        " + ".join(
            f"{math.comb(k, power)} * c{k} * pow(-centre, {k - power})"
            for k in range(power, degree + 1)
        )
        for power in range(degree, -1, -1)
    ]
    return expr(f"array({', '.join(coefficient_exprs)})")


def compute_linear_trend_metrics(
    points: DataFrame, keys: Sequence[str], years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Compute the linear trend's slope, intercept at year 0, RMSE and R-squared for each group eligible for a forecast."""
    trends = fit_eligible_trends(points, keys, years=years)
    return trends.select(
        *keys,
        col("point_count").cast("int").alias("year_count"),
        col("c1").alias("slope"),
        evaluate_trend(trends, 0).alias("intercept"),
        zero_below(col("rmse"), ZERO_TOLERANCE).alias("rmse"),
        r_squared(least_variance=1e-8).alias("r2"),
    )


def compare_degrees(
    points: DataFrame,
    keys: Sequence[str],
    degrees: Sequence[int],
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Return coefficients, in-sample RMSE and forecast per degree, to show how a closer fit affects the forecast."""
    trends = fit_trends(points, keys, degrees, years)
    return trends.select(
        *keys,
        "degree",
        *get_coefficient_columns(trends),
        zero_below(col("rmse"), ZERO_TOLERANCE).alias("rmse"),
        evaluate_trend(trends, target_year).alias(f"pred_{target_year}"),
    )


def compute_rank_shift(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each state's rank by observed mean with its rank by forecast. Tied rates share a rank.

    ``forecasts`` comes from ``target_year_forecast``. Its rows, one per state, are ranked in an unpartitioned window.
    """
    return forecasts.select(
        *keys,
        "avg_rate",
        "predicted_rate",
        rank()
        .over(Window.orderBy(desc_rounded("avg_rate", 4)))
        .alias("observed_place"),
        rank()
        .over(Window.orderBy(desc_rounded("predicted_rate", 4)))
        .alias("forecast_place"),
    ).withColumn("places_risen", col("observed_place") - col("forecast_place"))
