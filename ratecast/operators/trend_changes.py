"""Trend significance tests and breakpoint detection. Both operate on one row per series."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    array_position,
    array_remove,
    broadcast,
    col,
    expr,
    get,
    size,
    sort_array,
    transform,
    when,
)

from ratecast.functions.arrays import array_count
from ratecast.functions.columns import evaluate_once
from ratecast.functions.least_squares import (
    root_mean_square_expr,
    masked_mean_expr,
    residual_exprs,
)
from ratecast.operators.series import yearly_array_agg
from ratecast.operators.trends import fit_series, evaluate_trend
from ratecast.settings import (
    MIN_ROWS,
    ZERO_TOLERANCE,
    OBSERVED_YEARS,
    TARGET_YEAR,
    YearRange,
)
from ratecast.sources.workspace import checkpoint

# Minimum number of points required on each side of a breakpoint.
MIN_POINTS_PER_SIDE = 2
FALSE_DISCOVERY_RATE = 0.05
COMPARISON_DECIMALS = 6


def detect_trend_breaks(
    series_df: DataFrame,
    keys: Sequence[str],
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Return each series' ``break_year``, the slopes before and after it, and the later segment's forecast.

    The breakpoint is the knot of the best continuous piecewise linear fit; ties go to the earliest year.
    It must reduce the RMSE of n points by the factor n ** (-1.5 / n), the Bayesian information criterion
    (BIC) penalty for three extra parameters. The two segments are then fitted separately, and both
    include the break year. If there is no breakpoint, both fits use all points.
    """
    scores = col("scores")
    point_count = col("point_count")
    is_best = transform(
        scores, lambda score: score <= array_min(scores) + ZERO_TOLERANCE
    )
    best_index = array_position(is_best, True).cast("int") - 1
    improves_bic = get(scores, best_index) + ZERO_TOLERANCE < point_count ** (
        -1.5 / point_count
    ) * col("rmse")
    breakpoints_df = _compute_piecewise_fit_errors(
        series_df.filter(col("row_count") >= MIN_ROWS), keys, years
    ).select(
        *keys,
        "rates",
        evaluate_once(when(improves_bic, years.first + best_index).alias("break_year")),
    )

    def mask_rates(comparison_op: str) -> Column:
        return expr(
            f"transform(rates, (rate, slot) -> IF({years.first} + slot {comparison_op} break_year, NULL, rate))"
        )

    before_df = fit_series(
        breakpoints_df.select("*", evaluate_once(mask_rates(">").alias("part"))),
        years=years,
        column="part",
    )
    before_df = before_df.select(
        *keys,
        "break_year",
        col("c1").alias("slope_before"),
        mask_rates("<").alias("rates"),
    )
    after_df = fit_series(before_df, years=years)
    forecast = evaluate_trend(after_df, target_year).alias(f"pred_{target_year}")
    return after_df.select(
        *keys, "break_year", "slope_before", col("c1").alias("slope_after"), forecast
    )


def _compute_piecewise_fit_errors(
    series_df: DataFrame, keys: Sequence[str], years: YearRange
) -> DataFrame:
    """Return the linear fit's ``rmse`` and a yearly ``scores`` array with the piecewise RMSE of each candidate knot.

    A knot adds a hinge term that starts in its year. Only the component of the hinge that is
    orthogonal to the linear fit explains any of that fit's residuals.
    """
    offsets = [year - years.centre for year in years]
    indices = range(len(years))
    observed_years = f"array_compact(transform(rates, (rate, slot) -> IF(rate IS NULL, NULL, {years.first} + slot)))"
    candidate_years = f"slice({observed_years}, {MIN_POINTS_PER_SIDE + 1}, greatest(point_count - {2 * MIN_POINTS_PER_SIDE}, 0))"
    hinges = [f"greatest({year} - year, 0)" for year in years]
    residuals = residual_exprs(1, offsets)
    hinge_fit_exprs = [
        f"{masked_mean_expr(hinges)} AS ramp_mean",
        f"{masked_mean_expr(f'{hinges[i]} * ({offsets[i]} - mean_x1)' for i in indices)} / cov_x1_x1 AS ramp_slope",
    ]
    orthogonal_hinges = [
        f"{hinges[i]} - ramp_mean - ramp_slope * ({offsets[i]} - mean_x1) AS bend{i}"
        for i in indices
    ]
    covariance, variance = (
        masked_mean_expr(f"bend{i} * {terms[i]}" for i in indices)
        for terms in (residuals, hinges)
    )
    piecewise_rmse = root_mean_square_expr(
        f"{residuals[i]} - change * bend{i}" for i in indices
    )
    return (
        fit_series(series_df, years=years)
        .selectExpr("*", f"explode_outer({candidate_years}) AS year")
        .select("*", evaluate_once(*map(expr, hinge_fit_exprs)))
        .selectExpr("*", *orthogonal_hinges)
        .select(
            "*", evaluate_once(expr(f"try_divide({covariance}, {variance}) AS change"))
        )
        .select("*", evaluate_once(expr(f"{piecewise_rmse} AS score")))
        .groupBy(*keys, "rates", "point_count", "rmse")
        .agg(yearly_array_agg("max(score)", years).alias("scores"))
    )


def run_mann_kendall_tests(
    series_df: DataFrame,
    keys: Sequence[str],
    years: YearRange = OBSERVED_YEARS,
    min_points: int = 4,
) -> DataFrame:
    """Compute each series' Theil-Sen slope and Mann-Kendall test, controlling the false discovery rate across series.

    ``score`` is the number of increasing pairs minus the number of decreasing pairs. ``q_value`` is the
    Benjamini-Hochberg adjusted ``p_value``; ``direction`` is ``unclear`` unless it is significant.
    """
    index_pairs = list(combinations(range(len(years)), 2))
    rounded = col("rounded")
    pairwise_slopes = expr(
        f"array({', '.join(f'(rates[{j}] - rates[{i}]) / {j - i}' for i, j in index_pairs)})"
    )
    sign_sum = " + ".join(
        f"coalesce(signum(rounded[{j}] - rounded[{i}]), 0)" for i, j in index_pairs
    )
    point_count = array_count(rounded)

    def variance_term(group_size: Column) -> Column:
        return (group_size - 1) * (2 * group_size + 5)

    def apply_tie_correction(acc: Column, rate: Column) -> Column:
        return acc - variance_term(size(rounded) - size(array_remove(rounded, rate)))

    rounded_rates = transform(
        "rates", lambda rate: F.round(rate, COMPARISON_DECIMALS)
    ).alias("rounded")
    scored_df = checkpoint(
        series_df.filter(array_count(col("rates")) >= min_points)
        .select(
            *keys,
            evaluate_once(
                sort_array(array_compact(pairwise_slopes)).alias("slopes"),
                rounded_rates,
            ),
        )
        .select(
            *keys,
            expr(
                "(slopes[int((size(slopes) - 1) / 2)] + slopes[int(size(slopes) / 2)]) / 2 AS median_slope"
            ),
            expr(f"CAST({sign_sum} AS INT) AS score"),
            aggregate(
                array_compact(rounded),
                point_count * variance_term(point_count),
                apply_tie_correction,
            ).alias("variance_18"),
        )
    )
    direction = expr(
        f"IF(q_value > {FALSE_DISCOVERY_RATE}, 'unclear', IF(score > 0, 'rising', 'falling'))"
    )
    results_df = scored_df.join(
        broadcast(_compute_p_and_q_values(scored_df)), ["score", "variance_18"]
    )
    return results_df.select(
        *keys,
        "median_slope",
        "score",
        "p_value",
        "q_value",
        direction.alias("direction"),
    )


def _compute_p_and_q_values(scored_df: DataFrame) -> DataFrame:
    """Compute ``p_value`` and ``q_value`` for each distinct ``score`` and ``variance_18`` (18 times the variance).

    Both keys are small integers, so the number of years bounds the size of this lookup table and
    the individual series never need to be ranked.
    """
    frequency_table = scored_df.groupBy("score", "variance_18").count().toArrow()
    scores, variances, counts = (
        column.to_numpy() for column in frequency_table.columns
    )
    z_scores = np.maximum(np.abs(scores) - 1, 0) / np.sqrt(
        np.maximum(variances, 1) / 18
    )
    p_values = np.array([math.erfc(z_score / math.sqrt(2)) for z_score in z_scores])
    sort_order = np.argsort(p_values)
    scaled_p_values = (
        p_values[sort_order] * counts.sum() / np.cumsum(counts[sort_order])
    )
    sorted_table = (
        frequency_table.drop_columns("count")
        .append_column("p_value", pa.array(p_values))
        .take(sort_order)
    )
    return scored_df.sparkSession.createDataFrame(
        sorted_table.append_column(
            "q_value", pa.array(np.minimum.accumulate(scaled_p_values[::-1])[::-1])
        )
    )
