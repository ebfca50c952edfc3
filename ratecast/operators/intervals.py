"""Prediction intervals for linear trends that account for parameter uncertainty.

The default band of 1.96 times the in-sample RMSE treats the fitted line as exact, so it has constant
width and covers far fewer than 95% of future points. These intervals widen further from the observed
years and for smaller samples.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, sqrt, try_divide

from ratecast.operators.forecasts import explode_years
from ratecast.operators.trends import evaluate_nested_fits
from ratecast.settings import (
    BAND_CONFIDENCE_LEVEL,
    FORECAST_HORIZON,
    OBSERVED_YEARS,
    YearRange,
)


def student_t_critical_value(dof: int, level: float) -> float:
    """Return the two-sided critical value of Student's t with ``dof`` degrees of freedom at confidence ``level``.

    Substituting ``t = sqrt(dof) * tan(angle)`` turns the density into a power of ``cos(angle)``, which is
    smooth and bounded and so is easy to integrate numerically.
    """
    edges = np.linspace(0, math.pi / 2, 100_001)
    cumulative_mass = np.cumsum(np.cos((edges[:-1] + edges[1:]) / 2) ** (dof - 1))
    return math.sqrt(dof) * math.tan(
        np.interp(level * cumulative_mass[-1], cumulative_mass, edges[1:])
    )


def compute_prediction_intervals(
    linear_trends: DataFrame,
    horizon: YearRange = FORECAST_HORIZON,
    years: YearRange = OBSERVED_YEARS,
    level: float = BAND_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return one row per trend and ``year`` of the horizon, with ``pred``, ``lower`` and ``upper``.

    ``linear_trends`` must have degree one. Fits to only two points have no residual degrees of freedom and are dropped.
    """
    dof = col("point_count") - 2
    critical_values = lit(
        [student_t_critical_value(count, level) for count in range(1, len(years) - 1)]
    ).cast("array<double>")
    fit = evaluate_nested_fits(linear_trends, col("year"))[1]
    variance = try_divide(col("rmse") ** 2 * col("point_count"), dof) * (
        1 + fit.leverage
    )
    half_width = get(critical_values, dof - 1) * sqrt(variance)
    return (
        linear_trends.filter(dof > 0)
        .withColumn("year", explode_years(horizon))
        .withColumns(
            {
                "pred": fit.value,
                "lower": fit.value - half_width,
                "upper": fit.value + half_width,
            }
        )
    )
