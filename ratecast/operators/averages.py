"""Mean rates by group, and comparisons between groups.

All rankings run on pre-aggregated means, never on individual observations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    grouping_id,
    inline,
    lit,
    min_by,
    percentile_approx,
    rank,
    row_number,
    struct,
    when,
)

from ratecast.functions.columns import all_not_null, desc_rounded, weighted_mean
from ratecast.functions.numbers import safe_divide

# Grouping columns for each grain of the rollup.
ROLLUP_GRAINS = {
    "state_year": ("region_name", "locationabbr", "year"),
    "state": ("region_name", "locationabbr"),
    "region_year": ("region_name", "year"),
    "region": ("region_name",),
    "nation_year": ("year",),
    "nation": (),
}


def compute_group_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``avg_rate`` and ``row_count`` per group of cleaned rows. Null keys form their own groups."""
    return df.groupBy(*keys).agg(
        avg("data_value").alias("avg_rate"), count("*").alias("row_count")
    )


def rank_by_avg_rate(
    means: DataFrame, label_column: str, top_n: int | None = None
) -> DataFrame:
    """Add each group's rank (``place``) by descending ``avg_rate``, keeping only the first ``top_n`` if given."""
    order = [desc_rounded("avg_rate"), col(label_column).asc_nulls_last()]
    if top_n is not None:
        means = means.orderBy(*order).limit(top_n)
    return means.withColumn("place", row_number().over(Window.orderBy(*order)))


def top_counties(
    df: DataFrame, counties: DataFrame, group_keys: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` counties by mean rate in each group, with their names from ``counties``.

    Spark applies the limit within each partition before the window shuffle, so only the top rows
    are shuffled even for a state with very many counties.
    """
    keys = [*group_keys, "locationid"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc_rounded("avg_rate"), "locationid"
    )
    top_ranked = (
        compute_group_means(df.filter(all_not_null(keys)), keys)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    with_names = top_ranked.join(
        counties.select("locationid", "locationdesc"), "locationid", "left"
    )
    return with_names.select(
        *group_keys, "place", "locationid", "locationdesc", "avg_rate"
    )


def roll_up(state_points: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compute row counts and mean rates at every grain in ``ROLLUP_GRAINS``.

    The grouping sets expand the pre-aggregated state-year points rather than the raw rows. ``grain``
    distinguishes a real null key, such as an unknown region, from a rolled-up column.
    """
    columns = ROLLUP_GRAINS["state_year"]
    grain = lit(None)
    for name, grain_keys in ROLLUP_GRAINS.items():
        grouping_bits = "".join(
            "0" if column in grain_keys else "1" for column in columns
        )
        grain = when(grouping_id() == int(grouping_bits, 2), name).otherwise(grain)
    return (
        state_points.join(
            state_codes.select("locationabbr", "region_name"), "locationabbr", "left"
        )
        .groupingSets(
            [list(grain_keys) for grain_keys in ROLLUP_GRAINS.values()], *columns
        )
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            weighted_mean("rate", "row_count").alias("mean_rate"),
        )
        .select("grain", *columns, "row_count", "mean_rate")
    )


def compute_yearly_change(state_points: DataFrame) -> DataFrame:
    """Add each state's year-over-year ratio, ratio to the national rate and rank within the year.

    ``state_points`` must include the null state, whose rows count only towards the national rate.
    """
    year_window = Window.partitionBy("year")
    previous_year_window = (
        Window.partitionBy("locationabbr").orderBy("year").rangeBetween(-1, -1)
    )
    national_rate = F.sum(col("rate") * col("row_count")).over(year_window) / F.sum(
        "row_count"
    ).over(year_window)
    return (
        state_points.withColumn(
            "ratio_to_previous",
            safe_divide(col("rate"), F.max("rate").over(previous_year_window)),
        )
        .withColumn("ratio_to_nation", safe_divide(col("rate"), national_rate))
        .filter("locationabbr IS NOT NULL")
        .withColumn("place", rank().over(year_window.orderBy(desc_rounded("rate"))))
        .drop("row_count")
    )


def stratum_gaps(points: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find the strata with the highest and lowest rates per group and year, and the gap between them.

    ``points`` has one row per group, stratum and year. Ties for either go to the label that sorts first.
    """
    stratum = struct("stratification1", "rate")
    rounded_rate = F.round("rate", 6)
    return (
        points.groupBy(*group_keys, "year")
        .agg(
            min_by(stratum, struct(-rounded_rate, "stratification1")).alias("high"),
            min_by(stratum, struct(rounded_rate, "stratification1")).alias("low"),
            count("*").alias("strata"),
        )
        .filter("strata >= 2")
        .selectExpr(
            *group_keys,
            "year",
            "high.stratification1 AS high_stratum",
            "high.rate AS high_rate",
            "low.stratification1 AS low_stratum",
            "low.rate AS low_rate",
            "high.rate - low.rate AS gap",
        )
    )


def compute_approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate each group's rate quantiles using mergeable sketches, with rank error up to ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        percentile_approx("data_value", fractions, accuracy).alias("rate"),
    )
    with_percentiles = aggregated.withColumn("pct", lit(list(percentiles)))
    quantiles = with_percentiles.select(
        *keys, "row_count", inline(arrays_zip("pct", "rate"))
    )
    return quantiles.select(*keys, "pct", "row_count", "rate")
