"""Per-group Huber regression: linear trends that are robust to outliers such as data entry errors.

Group sizes can be arbitrarily skewed, so no group is collected into a single task. All groups take Newton
steps together, and each iteration is one aggregation over the rows of the groups that have not converged.

Between iterations, a group's state is one row with its ``threshold`` and a few candidate ``lines``. Each line has
a ``level`` (intercept at the centre year) and a ``slope``; ``x`` is the offset from that year and ``y`` is the rate.
Levels are relative to the group's mean rate, ``base``, to avoid losing precision when rates are large.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    expr,
    inline,
    min_by,
    sqrt,
    struct,
)

from ratecast.functions.arrays import array_count
from ratecast.functions.columns import weighted_mean
from ratecast.operators.lookups import lookup, estimate_table_bytes
from ratecast.operators.series import yearly_array_agg
from ratecast.settings import OBSERVED_YEARS, TARGET_YEAR, YearRange
from ratecast.sources.workspace import checkpoint, staged

log = logging.getLogger(__name__)

# Residuals beyond this multiple of the OLS RMSE are penalised linearly instead of quadratically.
HUBER_THRESHOLD = 1.345
# Weight of the outliers in the Hessian. Near 0 gives Newton's step, which converges as soon as the outliers
# are correctly identified; 1 gives iteratively reweighted least squares (IRLS), which always reduces the loss.
DAMPING_FACTORS = (1e-7, 0.003, 0.1, 1.0)
TOLERANCE = 1e-8
MOST_STEPS = 200

# Expressions summed per group and candidate in each iteration: the loss, its negative gradient with respect
# to level and slope (pull), and the Hessian terms from inliers (inside) and outliers (outside).
_STEP_SUM_EXPRS = {
    "loss": "pull * (residual - pull / 2)",
    "pull": "pull",
    "pull_x": "pull * x",
    "inside": "inside",
    "inside_x": "inside * x",
    "inside_xx": "inside * x * x",
    "outside": "outside",
    "outside_x": "outside * x",
    "outside_xx": "outside * x * x",
}


def fit_robust_trends(
    df: DataFrame,
    keys: Sequence[str],
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
    min_years: int = 5,
) -> DataFrame:
    """Fit a Huber trend per group and return its ``row_count`` and values at the centre and target years.

    Duplicate values within a group and year are pre-aggregated into counts. Rates are published to one
    decimal place, so the data scanned per iteration grows far more slowly than the input table.
    """
    value_counts_df = df.groupBy(*keys, "year", col("data_value").alias("y")).agg(
        count("*").alias("copies")
    )
    with staged(value_counts_df) as staged_df:
        values_df = staged_df.withColumn(
            "x", (col("year") - years.centre).cast("double")
        )
        fits_df = _minimise_huber_loss(
            values_df,
            keys,
            checkpoint(_fit_initial_ols(values_df, keys, years, min_years)),
        )
    level = expr("base + lines[0].level")
    slope = expr("lines[0].slope")
    return fits_df.select(
        *keys,
        "row_count",
        level.alias(f"fit_{years.centre}"),
        (level + slope * (target_year - years.centre)).alias(f"pred_{target_year}"),
    )


def _fit_initial_ols(
    values_df: DataFrame, keys: Sequence[str], years: YearRange, min_years: int
) -> DataFrame:
    """Return the initial OLS line and Huber ``threshold`` for each group with enough distinct years."""
    mean_exprs = [
        weighted_mean("x", "copies").alias("mean_x"),
        weighted_mean("y", "copies").alias("base"),
    ]
    group_stats_df = values_df.groupBy(*keys).agg(
        *mean_exprs, array_count(yearly_array_agg("max(x)", years)).alias("year_count")
    )
    with_means_df = lookup(
        values_df,
        checkpoint(group_stats_df.filter(col("year_count") >= max(min_years, 2))),
        keys,
    )
    slope_sql = "sum(copies * (x - mean_x) * (y - base)) / sum(copies * pow(x - mean_x, 2)) AS slope"
    fitted_df = lookup(
        values_df,
        checkpoint(with_means_df.groupBy(*keys, "mean_x", "base").agg(expr(slope_sql))),
        keys,
    )
    rmse = sqrt(weighted_mean("pow(y - base - slope * (x - mean_x), 2)", "copies"))
    return (
        fitted_df.groupBy(*keys, "mean_x", "base", "slope")
        .agg((HUBER_THRESHOLD * rmse).alias("threshold"))
        .select(
            *keys,
            "base",
            "threshold",
            expr("array(struct(-slope * mean_x AS level, slope)) AS lines"),
        )
    )


def _minimise_huber_loss(
    values_df: DataFrame, keys: Sequence[str], active_df: DataFrame
) -> DataFrame:
    """Iterate from the initial lines until every group has converged."""
    converged_dfs = []
    active_bytes = estimate_table_bytes(active_df)
    for iteration in range(1, MOST_STEPS + 1):
        best_df = _select_best_candidates(
            lookup(values_df, active_df, keys, table_bytes=active_bytes), keys
        )
        updated_df = checkpoint(_generate_next_candidates(best_df, keys))
        converged_dfs.append(updated_df.filter("settled"))
        active_df = updated_df.filter("NOT settled")
        active_bytes = estimate_table_bytes(active_df)
        if not active_bytes:
            log.info("All robust trends settled within %d steps.", iteration)
            return reduce(DataFrame.union, converged_dfs)
    raise ArithmeticError(f"Some robust trends still move after {MOST_STEPS} steps.")


def _select_best_candidates(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each group's lowest-loss candidate from ``lines``, along with its ``_STEP_SUM_EXPRS`` aggregates."""
    weighted_df = (
        values_df.select(
            *keys, "base", "threshold", "x", "y", "copies", inline("lines")
        )
        .withColumn("residual", expr("y - base - level - slope * x"))
        .selectExpr(
            "*",
            "greatest(-threshold, least(threshold, residual)) AS pull",
            "IF(abs(residual) <= threshold, 1D, 0D) AS inside",
            "IF(abs(residual) > threshold, try_divide(threshold, abs(residual)), 0D) AS outside",
        )
    )
    sum_exprs = [
        expr(f"sum(copies * {term}) AS {name}")
        for name, term in _STEP_SUM_EXPRS.items()
    ]
    line_cols = ["base", "threshold", "level", "slope"]
    candidates_df = weighted_df.groupBy(*keys, *line_cols).agg(
        F.sum("copies").alias("row_count"), *sum_exprs
    )
    candidate_struct = struct(*line_cols, "row_count", *_STEP_SUM_EXPRS)
    return (
        candidates_df.groupBy(*keys)
        .agg(min_by(candidate_struct, "loss").alias("best"))
        .select(*keys, "best.*")
    )


def _generate_next_candidates(best_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate one line per damping factor, marking a group ``settled`` once its Newton step is within tolerance."""
    updated_df = best_df.withColumn(
        "lines", array_distinct(array(*map(_damped_newton_step, DAMPING_FACTORS)))
    )
    step_norm = expr(
        "nanvl(abs(lines[0].level - level) + abs(lines[0].slope - slope), 0D)"
    )
    is_converged = step_norm <= TOLERANCE * expr("threshold + abs(level) + abs(slope)")
    return updated_df.select(
        *keys, "base", "threshold", "row_count", "lines", is_converged.alias("settled")
    )


def _damped_newton_step(damping: float) -> Column:
    """Return the line after one damped Newton step, solving the 2 x 2 Hessian system with Cramer's rule."""
    h, h_x, h_xx = (
        f"(inside{suffix} + {damping}D * outside{suffix})"
        for suffix in ("", "_x", "_xx")
    )
    determinant = f"{h} * {h_xx} - {h_x} * {h_x}"
    level = f"level + coalesce(try_divide({h_xx} * pull - {h_x} * pull_x, {determinant}), 0D)"
    slope = (
        f"slope + coalesce(try_divide({h} * pull_x - {h_x} * pull, {determinant}), 0D)"
    )
    return expr(f"struct({level} AS level, {slope} AS slope)")
