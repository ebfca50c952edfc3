"""Per-group random forest regression of rate on year.

MLlib trains one model per job, so a forest per group would require a loop of jobs. Since a group's
series has only one point per year, all its trees are instead trained at once in the task that holds it.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, posexplode_outer

from ratecast.operators.forecasts import with_fit_errors
from ratecast.settings import (
    DEFAULT_FOREST_SETTINGS,
    MIN_ROWS,
    OBSERVED_YEARS,
    TARGET_YEAR,
    ForestSettings,
    YearRange,
)


def fit_predict_forest(
    rates: np.ndarray, weights: np.ndarray, max_depth: int
) -> np.ndarray:
    """Fit one regression tree per row of bootstrap ``weights`` and return the mean prediction at each point.

    With year as the only feature, a node is a contiguous range of points. ``start`` and ``stop``
    hold the bounds of each point's node in each tree. At each depth, every node is split at the
    position that most reduces the squared error.
    """
    num_trees, num_points = weights.shape
    mean_rate = rates.mean()
    cum_weights = np.pad(weights.cumsum(axis=1), ((0, 0), (1, 0)))
    cum_deviations = np.pad(
        (weights * (rates - mean_rate)).cumsum(axis=1), ((0, 0), (1, 0))
    )
    tree_index = np.arange(num_trees)[:, None]

    def get_range_stats(begin, end):
        weight = cum_weights[tree_index, end] - cum_weights[tree_index, begin]
        return weight, (
            cum_deviations[tree_index, end] - cum_deviations[tree_index, begin]
        ) / np.maximum(weight, 1)

    start = np.zeros((num_trees, num_points), int)
    stop = np.full((num_trees, num_points), num_points)
    candidates = np.arange(1, num_points + 1)
    for _ in range(max_depth):
        (left_weight, left_mean), (right_weight, right_mean) = get_range_stats(
            start, candidates
        ), get_range_stats(candidates, stop)
        gain = (
            left_weight
            * right_weight
            / (left_weight + right_weight)
            * (left_mean - right_mean) ** 2
        )
        gains_in_node = np.where(
            start[:, :, None] == start[:, None, :], gain[:, None, :], 0
        )
        best_split = gains_in_node.argmax(axis=2) + 1
        has_gain = gains_in_node.max(axis=2) > 0
        start = np.where(has_gain & (candidates > best_split), best_split, start)
        stop = np.where(has_gain & (candidates <= best_split), best_split, stop)
    return np.clip(
        mean_rate + get_range_stats(start, stop)[1].mean(axis=0),
        rates.min(),
        rates.max(),
    )


def fit_forest_curves(
    series: DataFrame,
    keys: Sequence[str],
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Return each group's points with their fitted ``pred``, plus a forecast and error band for ``target_year``.

    ``series`` comes from ``build_yearly_series``. Groups need at least ``MIN_ROWS`` rows and two points.
    """
    if target_year <= years.last:
        raise ValueError(f"The target year must come after {years.last}.")
    num_trees = settings.trees
    max_depth = settings.depth
    seed = settings.seed

    def fit_series(rates: np.ndarray) -> np.ndarray:
        fitted = np.array(rates, float)
        observed = ~np.isnan(fitted)
        num_points = observed.sum()
        weights = np.random.default_rng(seed).multinomial(
            num_points, np.full(num_points, 1 / num_points), num_trees
        )
        fitted[observed] = fit_predict_forest(fitted[observed], weights, max_depth)
        # Every later year falls into the same leaves as the last point.
        return np.append(fitted, fitted[observed][-1])

    @pandas_udf("array<double>")
    def fit_series_udf(rates: pd.Series) -> pd.Series:
        return rates.map(fit_series)

    curves_df = (
        series.where(f"row_count >= {MIN_ROWS} AND size(array_compact(rates)) >= 2")
        .select(
            *keys,
            "rates",
            posexplode_outer(fit_series_udf("rates")).alias("slot", "pred"),
        )
        .selectExpr(
            *keys,
            f"IF(slot = {len(years)}, {target_year}, {years.first} + slot) AS year",
            "get(rates, slot) AS rate",
            "pred",
        )
        .where(f"rate IS NOT NULL OR year = {target_year}")
    )
    return with_fit_errors(curves_df, keys).select(
        *keys, "year", "rate", "pred", "lower", "upper"
    )
