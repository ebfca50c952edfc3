"""Yearly means for any grouping of the clean rows, in two formats.

*Points* (long format) have one row per group and ``year``. They suit a few large groups, such as states.

*Series* (array format) have one row per group, with one ``rates`` element per year. They suit millions
of small groups, such as counties: after one shuffle, all per-group computation is row-level arithmetic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    count,
    expr,
    posexplode,
)

from ratecast.functions.columns import weighted_mean
from ratecast.settings import NATIONAL_KEYS, OBSERVED_YEARS, YearRange


def aggregate_yearly_points(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean ``rate`` and ``row_count`` per group and ``year``. Null keys form their own groups."""
    return df.groupBy(*keys, "year").agg(
        avg("data_value").alias("rate"), count("*").alias("row_count")
    )


def aggregate_national_points(df: DataFrame) -> DataFrame:
    """Aggregate all rows to one point per year, coalesced to a single partition so that fitting needs no shuffle."""
    return aggregate_yearly_points(df, NATIONAL_KEYS).coalesce(1)


def roll_up_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll points up to coarser groups, weighting by ``row_count`` to get the mean of the underlying rows."""
    return points.groupBy(*keys, "year").agg(
        weighted_mean("rate", "row_count").alias("rate"),
        F.sum("row_count").alias("row_count"),
    )


def yearly_array_agg(agg_sql: str, years: YearRange = OBSERVED_YEARS) -> Column:
    """Return an aggregate expression that evaluates ``agg_sql``, such as ``max(rate)``, per year into an array."""
    elements = ", ".join(f"{agg_sql} FILTER (WHERE year = {year})" for year in years)
    return expr(f"array({elements})")


def build_yearly_series(
    df: DataFrame,
    keys: Sequence[str],
    years: YearRange = OBSERVED_YEARS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each group into a ``rates`` array, null for years without a value, and a ``row_count``.

    Partial aggregation reduces a group of any size to one fixed-width row per input partition before the shuffle.
    ``also`` lists additional aggregates. Supports streaming.
    """
    rates = yearly_array_agg("avg(data_value)", years)
    return df.groupBy(*keys).agg(
        rates.alias("rates"), count("data_value").alias("row_count"), *also
    )


def explode_series(series: DataFrame, years: YearRange = OBSERVED_YEARS) -> DataFrame:
    """Explode series into one row per ``year`` with a non-null ``rate``, keeping their other columns."""
    return (
        series.select("*", posexplode("rates").alias("slot", "rate"))
        .filter("rate IS NOT NULL")
        .withColumn("year", col("slot") + years.first)
        .drop("rates", "slot")
    )


def interpolate_gaps(
    series: DataFrame, keys: Sequence[str], years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Return one linearly interpolated row for each missing year between two observed years."""

    def non_null_indexes(comparison_op: str) -> Column:
        elements = ", ".join(
            f"IF({i} {comparison_op} slot AND rates[{i}] IS NOT NULL, {i}, NULL)"
            for i in range(len(years))
        )
        return expr(f"array({elements})")

    gaps = (
        series.select("*", posexplode("rates").alias("slot", "rate"))
        .filter("rate IS NULL")
        .withColumns(
            {
                "before": array_max(non_null_indexes("<")),
                "after": array_min(non_null_indexes(">")),
            }
        )
        .filter("before IS NOT NULL AND after IS NOT NULL")
    )
    return gaps.selectExpr(
        *keys,
        f"{years.first} + slot AS year",
        f"{years.first} + before AS previous_year",
        f"{years.first} + after AS next_year",
        "rates[before] + (rates[after] - rates[before]) * (slot - before) / (after - before) AS filled_rate",
    )
