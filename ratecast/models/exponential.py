"""Exponential trends (constant yearly percent change), whose forecasts are never negative.

The curve is the log-link (quasi-Poisson) regression of rate on year. Unlike a linear fit to the log
rates, it preserves the series' total and is robust to a single very low point.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, pandas_udf, struct

from ratecast.functions.arrays import array_count, nullify_non_positive
from ratecast.functions.columns import evaluate_once
from ratecast.settings import OBSERVED_YEARS, TARGET_YEAR, YearRange

_TOLERANCE = 1e-13
MOST_STEPS = 200


def _log_sum_exp(
    log_weights: np.ndarray, growth: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log(sum(weight * exp(growth * offset))) per row and its derivative w.r.t. growth, without overflow."""
    exponents = log_weights + growth[:, None] * offsets
    max_exponent = exponents.max(axis=1)
    terms = np.exp(exponents - max_exponent[:, None])
    total = terms.sum(axis=1)
    return max_exponent + np.log(total), (terms * offsets).sum(axis=1) / total


def solve_growth(
    rates: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log level at offset 0 and the log yearly factor for each row of ``rates`` (0 means missing).

    The fitted curve must have the same rate-weighted mean year as the observations. Expressed as the
    log odds of that mean's position between the first and last year, the residual increases with growth
    at a slope of at least 1. This brackets the root and lets Newton's method converge in a few iterations.
    """
    observed = rates > 0
    since_first = observed * (
        offsets - np.where(observed, offsets, np.inf).min(axis=1, keepdims=True)
    )
    until_last = observed * (
        np.where(observed, offsets, -np.inf).max(axis=1, keepdims=True) - offsets
    )
    target_log_odds = np.log((since_first * rates).sum(axis=1)) - np.log(
        (until_last * rates).sum(axis=1)
    )
    with np.errstate(divide="ignore"):
        log_since_first = np.log(since_first)
        log_until_last = np.log(until_last)
        log_observed = np.log(observed.astype(float))

    growth = np.zeros(len(rates))
    low = np.full(len(rates), -np.inf)
    high = np.full(len(rates), np.inf)
    active_rows = np.arange(len(rates))
    for _ in range(MOST_STEPS):
        estimate = growth[active_rows]
        log_numerator, numerator_grad = _log_sum_exp(
            log_since_first[active_rows], estimate, offsets
        )
        log_denominator, denominator_grad = _log_sum_exp(
            log_until_last[active_rows], estimate, offsets
        )
        residual = log_numerator - log_denominator - target_log_odds[active_rows]
        low = np.where(residual < 0, estimate, low)
        high = np.where(residual > 0, estimate, high)
        next_estimate = estimate - residual / (numerator_grad - denominator_grad)
        unconverged = np.abs(residual) > _TOLERANCE * (
            1 + np.abs(target_log_odds[active_rows])
        )
        overshoots = unconverged & ((next_estimate <= low) | (next_estimate >= high))
        next_estimate[overshoots] = (low[overshoots] + high[overshoots]) / 2
        growth[active_rows] = next_estimate
        active_rows = active_rows[unconverged]
        low = low[unconverged]
        high = high[unconverged]
        if not active_rows.size:
            return (
                np.log(rates.sum(axis=1))
                - _log_sum_exp(log_observed, growth, offsets)[0],
                growth,
            )
    raise ArithmeticError(
        f"{active_rows.size} exponential trends still move after {MOST_STEPS} steps."
    )


def fit_exponential_trends(
    series: DataFrame,
    keys: Sequence[str],
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Return each series' fitted rate in the centre year, its ``yearly_factor`` and its forecast.

    ``series`` comes from ``build_yearly_series``. Only positive points are used, and at least three are required.
    The solver is vectorized over each Arrow batch.
    """
    offsets = np.array([year - years.centre for year in years], float)

    @pandas_udf("log_level double, growth double")
    def solve_growth_udf(rates: pd.DataFrame) -> pd.DataFrame:
        log_level, growth = solve_growth(rates.to_numpy(float, na_value=0.0), offsets)
        return pd.DataFrame({"log_level": log_level, "growth": growth})

    rates = col("rates")
    rates_struct = struct(*(rates[index] for index in range(len(years))))
    log_level = col("curve.log_level")
    growth = col("curve.growth")
    return (
        series.select(*keys, evaluate_once(nullify_non_positive(rates).alias("rates")))
        .where(array_count(rates) >= 3)
        .withColumn("curve", solve_growth_udf(rates_struct))
        .select(
            *keys,
            exp(log_level).alias(f"rate_{years.centre}"),
            exp(growth).alias("yearly_factor"),
            exp(log_level + growth * (target_year - years.centre)).alias(
                f"pred_{target_year}"
            ),
        )
    )
