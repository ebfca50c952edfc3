"""Pooled log-linear regression over all observations, with a shared slope and a fixed effect per factor level.

Spark aggregates the sparse normal equations, which have one entry per pair of co-occurring levels regardless
of the row count. They are solved with the conjugate gradient method, which scales to many levels.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, log

from ratecast.functions.columns import all_not_null, weighted_mean
from ratecast.operators.lookups import lookup
from ratecast.settings import TARGET_YEAR
from ratecast.sources.workspace import checkpoint

TOLERANCE = 1e-13
MOST_STEPS = 10_000


def pooled_forecast(
    df: DataFrame, factors: Sequence[str], target_year: int = TARGET_YEAR
) -> DataFrame:
    """Forecast each combination of ``factors`` that has positive rates, using one model fitted across all of them.

    Rows with the same factors and year differ only in their label, so they are pre-aggregated. Regressing
    on their mean, weighted by row count, gives the same coefficients as regressing on the raw observations.
    """
    aggregated_df = checkpoint(
        df.filter(all_not_null(factors) & (col("data_value") > 0))
        .groupBy(*factors, "year")
        .agg(avg(log("data_value")).alias("log_rate"), count("*").alias("row_count"))
    )
    mean_year = aggregated_df.agg(weighted_mean("year", "row_count")).first()[0] or 0.0
    factor_terms = [
        f"struct(xxhash64({index}, `{factor}`) AS term, 1D AS value)"
        for index, factor in enumerate(factors)
    ]
    terms_sql = f"array({', '.join([f'struct(0L AS term, year - {mean_year}D AS value)', *factor_terms])})"

    equations_df = (
        aggregated_df.selectExpr("*", f"inline({terms_sql}) AS (row, row_value)")
        .selectExpr("*", f"inline({terms_sql}) AS (column, column_value)")
        .groupBy("row", "column")
        .agg(
            expr("sum(row_count * row_value * column_value) AS entry"),
            expr(
                "sum(IF(row = column, row_count * row_value * log_rate, 0)) AS target"
            ),
        )
    )
    coefficients_df = df.sparkSession.createDataFrame(
        solve_normal_equations(equations_df.toArrow())
    )
    combinations_df = aggregated_df.groupBy(*factors).agg(
        F.sum("row_count").alias("row_count")
    )
    forecast_terms_df = combinations_df.withColumn("year", lit(target_year)).selectExpr(
        "*", f"inline({terms_sql})"
    )
    grouped_terms = lookup(forecast_terms_df, coefficients_df, ["term"]).groupBy(
        *factors, "row_count"
    )
    return grouped_terms.agg(
        expr("exp(sum(value * coefficient))").alias(f"pred_{target_year}")
    )


def solve_normal_equations(equations: pa.Table) -> pa.Table:
    """Return a least-squares ``coefficient`` per ``term`` from sparse entries and targets keyed by ``row`` and ``column``."""
    terms, row_indices = np.unique(equations["row"].to_numpy(), return_inverse=True)
    col_indices = np.searchsorted(terms, equations["column"].to_numpy())
    entries = equations["entry"].to_numpy()
    diagonal = np.bincount(row_indices, entries * (row_indices == col_indices))
    scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, np.inf))
    entries = entries * scale[row_indices] * scale[col_indices]

    solution = np.zeros(len(terms))
    direction = residual = (
        np.bincount(row_indices, equations["target"].to_numpy()) * scale
    )
    convergence_threshold = TOLERANCE**2 * (residual @ residual)
    for _ in range(MOST_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= convergence_threshold:
            return pa.table({"term": terms, "coefficient": solution * scale})
        matvec = np.bincount(row_indices, entries * direction[col_indices])
        step_size = residual_norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise ArithmeticError(
        f"The pooled regression still moves after {MOST_STEPS} steps."
    )
