"""Exponential trends partially pooled within each group, using a linear mixed model of the log rates.

Within a group, ln(rate) = level + slope * x + noise, where x is the offset from the centre year. Level
and slope are independent, normally distributed random effects per series. Their means and the three
variances are estimated by maximum likelihood. A series' trend is its expected level and slope given its
points, so a long, stable series stays close to its own fit and a short or noisy one shrinks to the group's.

The likelihood needs only a few moments of the per-series linear fits for each pattern of observed years.
The number of years bounds the number of patterns, so a group of any size is fitted from a small table.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from ratecast.functions.arrays import array_log
from ratecast.functions.columns import evaluate_once
from ratecast.operators.lookups import lookup
from ratecast.operators.trends import fit_series
from ratecast.settings import OBSERVED_YEARS, TARGET_YEAR, YearRange
from ratecast.sources.workspace import checkpoint

# Upper bound on t, where both ratios of random-effect variance to noise variance are searched as sinh(t) ** 2.
SEARCH_LIMIT = 16.0
SEARCH_TOLERANCE = 1e-8
MOST_STEPS = 2000
# Scales the slope variance ratio, since slopes vary far less than levels.
_SLOPE_UNIT = 1e-3
_MODEL_PARAMS = ("mean_level", "mean_slope", "level_ratio", "slope_ratio")


def fit_pooled_trends(
    series: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
    min_series: int = 10,
) -> DataFrame:
    """Return the ``yearly_factor`` and forecast of each series that has a positive point.

    Both are null if the series' group has fewer than ``min_series`` series with at least three points.
    """
    log_rates_df = series.select(
        *keys, evaluate_once(array_log(col("rates")).alias("rates"))
    )
    fits_df = checkpoint(
        fit_series(log_rates_df, (0, 1), years)
        .where("degree = least(point_count - 1, 1)")
        .selectExpr(
            *keys,
            "point_count AS n",
            "rint(point_count * mean_x1) AS sum_x",
            "rint(point_count * (cov_x1_x1 + mean_x1 * mean_x1)) AS sum_xx",
            "c0 AS level",
            "coalesce(c1, 0D) AS slope",
            "point_count * rmse * rmse AS squares",
        )
    )
    moments = {
        "series": "count(*)",
        "squares": "avg(squares)",
        "level_level": "var_pop(level)",
        "level_slope": "covar_pop(level, slope)",
        "slope_slope": "var_pop(slope)",
        "level": "avg(level)",
        "slope": "avg(slope)",
    }
    patterns_df = fits_df.groupBy(*group_keys, "n", "sum_x", "sum_xx").agg(
        *(F.expr(expr).alias(name) for name, expr in moments.items())
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        has_enough_series = pdf["series"][pdf["n"] >= 3].sum() >= min_series
        return pdf[list(group_keys)][:1].assign(
            **dict(
                zip(
                    _MODEL_PARAMS,
                    maximise_likelihood(pdf) if has_enough_series else [np.nan] * 4,
                )
            )
        )

    schema = (
        fits_df.select(*group_keys)
        .withColumns({name: lit(None).cast("double") for name in _MODEL_PARAMS})
        .schema
    )
    joined_df = lookup(
        fits_df,
        checkpoint(patterns_df.groupBy(*group_keys).applyInPandas(fit_group, schema)),
        group_keys,
    )
    level_precision, cross_precision, slope_precision, _ = _precision(
        joined_df, joined_df["level_ratio"], joined_df["slope_ratio"]
    )
    level_diff = F.expr("level - mean_level")
    slope_diff = F.expr("slope - mean_slope")
    level = joined_df["mean_level"] + joined_df["level_ratio"] * (
        level_precision * level_diff + cross_precision * slope_diff
    )
    slope = joined_df["mean_slope"] + joined_df["slope_ratio"] * (
        cross_precision * level_diff + slope_precision * slope_diff
    )
    forecast = exp(level + slope * (target_year - years.centre))
    return joined_df.select(
        *keys, exp(slope).alias("yearly_factor"), forecast.alias(f"pred_{target_year}")
    )


def maximise_likelihood(patterns: pd.DataFrame) -> list[float]:
    """Estimate one group's ``_MODEL_PARAMS`` by adaptive grid search over both variance ratios."""
    columns = {name: patterns[name].to_numpy() for name in patterns}
    centre = np.full(2, SEARCH_LIMIT / 2)
    step = SEARCH_LIMIT / 32
    radius = 16
    for _ in range(MOST_STEPS):
        offsets = np.stack(
            np.meshgrid(*[sorted(range(-radius, radius + 1), key=abs)] * 2)
        ).reshape(2, -1)
        grid = np.clip(centre[:, None] + step * offsets, 0, SEARCH_LIMIT)
        ratios = np.sinh(grid) ** 2 * [[1], [_SLOPE_UNIT]]
        deviance, *means = _profile_deviance(columns, *ratios[:, :, None])
        best = np.argmin(deviance)
        if step < SEARCH_TOLERANCE:
            return [value[best] for value in (*means, *ratios)]
        step *= 1.5 if np.abs(offsets[:, best]).max() == radius else 0.5
        centre, radius = grid[:, best], 3
    raise ArithmeticError(f"A mixed model still moves after {MOST_STEPS} steps.")


def _precision(pattern, level_ratio, slope_ratio) -> tuple:
    """Return the precision matrix entries of a series' fitted level and slope, and its points' covariance determinant.

    All are relative to the noise variance. Works on both a DataFrame with its columns and NumPy arrays.
    """
    n = pattern["n"]
    sum_x = pattern["sum_x"]
    sum_xx = pattern["sum_xx"]
    gram_determinant = n * sum_xx - sum_x * sum_x
    determinant = (
        1
        + n * level_ratio
        + sum_xx * slope_ratio
        + gram_determinant * level_ratio * slope_ratio
    )
    entries = (
        n + gram_determinant * slope_ratio,
        sum_x,
        sum_xx + gram_determinant * level_ratio,
    )
    return (*(entry / determinant for entry in entries), determinant)


def _profile_deviance(
    patterns: dict[str, np.ndarray], level_ratio: np.ndarray, slope_ratio: np.ndarray
) -> tuple:
    """Return, for each pair of ratios, the deviance at the optimal means and noise variance, and those two means."""
    level_precision, cross_precision, slope_precision, determinant = _precision(
        patterns, level_ratio, slope_ratio
    )
    level = patterns["level"]
    slope = patterns["slope"]
    count = patterns["series"]
    a = level_precision @ count
    b = cross_precision @ count
    c = slope_precision @ count
    level_rhs = (level_precision * level + cross_precision * slope) @ count
    slope_rhs = (cross_precision * level + slope_precision * slope) @ count
    mean_level = (c * level_rhs - b * slope_rhs) / (a * c - b * b)
    mean_slope = (a * slope_rhs - b * level_rhs) / (a * c - b * b)

    level_diff = level - mean_level[:, None]
    slope_diff = slope - mean_slope[:, None]
    sum_of_squares = (
        patterns["squares"]
        + level_precision * (patterns["level_level"] + level_diff**2)
        + 2 * cross_precision * (patterns["level_slope"] + level_diff * slope_diff)
        + slope_precision * (patterns["slope_slope"] + slope_diff**2)
    ) @ count
    residual_term = (patterns["n"] @ count) * np.log(
        np.maximum(sum_of_squares, np.finfo(float).tiny)
    )
    return residual_term + np.log(determinant) @ count, mean_level, mean_slope
