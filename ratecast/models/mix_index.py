"""A mix-adjusted yearly index that is unaffected by series entering or leaving the data.

Each log rate is modelled as a series effect plus a year effect (two-way fixed effects). The series
effects are eliminated in Spark, which leaves one linear equation per year regardless of the number
of series.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, transform, try_divide

from ratecast.functions.arrays import (
    array_count,
    array_mean,
    array_log,
    aggregate_elementwise,
)
from ratecast.functions.columns import evaluate_once
from ratecast.settings import OBSERVED_YEARS, YearRange


def build_year_equations(
    series: DataFrame, years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Build the normal equation for each year that has positive points.

    ``deviation`` is the sum of the year's log rates minus their series' means. ``shares`` holds each
    year's weight in those means. Series observed in the same years have the same weights, so they
    are pre-aggregated.
    """
    log_rates = col("logs")
    log_sums = col("log_sums")
    series_count = col("series_count")
    patterns_df = (
        series.select(evaluate_once(array_log(col("rates")).alias("logs")))
        .groupBy(
            transform(
                log_rates, lambda log_rate: log_rate.isNotNull().cast("int")
            ).alias("has_point")
        )
        .agg(
            count("*").alias("series_count"),
            aggregate_elementwise(F.sum, log_rates, len(years)).alias("log_sums"),
        )
        .withColumns(
            {
                "share": try_divide(series_count, array_count(log_sums)),
                "mean_sum": array_mean(log_sums),
            }
        )
    )
    return (
        patterns_df.select("*", posexplode(log_sums).alias("slot", "log_sum"))
        .where("log_sum IS NOT NULL")
        .groupBy("slot")
        .agg(
            F.sum(series_count).alias("point_count"),
            F.sum(col("log_sum") - col("mean_sum")).alias("deviation"),
            aggregate_elementwise(
                lambda has_point: F.sum(has_point * col("share")),
                col("has_point"),
                len(years),
            ).alias("shares"),
        )
    )


def solve_year_effects(equations: Sequence[Row]) -> np.ndarray:
    """Solve for the year effects, given the rows of ``build_year_equations`` in year order.

    The earliest year is the baseline, fixed at 0. A year that isn't connected to it through
    overlapping series is not comparable and gets NaN.
    """
    effects = np.full(len(equations), np.nan)
    if equations:
        year_indices, counts, deviations, shares = map(np.array, zip(*equations))
        shares = shares[:, year_indices]
        reachable = np.linalg.matrix_power(shares > 0, len(year_indices))[0]
        connected = np.flatnonzero(reachable)[1:]
        effects[0] = 0
        effects[connected] = np.linalg.solve(
            (np.diag(counts) - shares)[np.ix_(connected, connected)],
            deviations[connected],
        )
    return effects


def mix_adjusted_index(
    series: DataFrame, years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Return ``point_count`` and ``rate_index`` per year.

    The index is 1 in the earliest year and null for years that aren't comparable with it.
    """
    equations = sorted(build_year_equations(series, years).collect())
    columns = {
        "year": pa.array(
            [years.first + equation.slot for equation in equations], pa.int32()
        ),
        "point_count": pa.array(
            [equation.point_count for equation in equations], pa.int64()
        ),
        "rate_index": pa.array(np.exp(solve_year_effects(equations)), from_pandas=True),
    }
    return series.sparkSession.createDataFrame(pa.table(columns))
