"""Imputation of the rates that the publisher withholds, mostly those of small counties.

On the log scale, a withheld rate is modelled as the national mean for its cause, stratum and year,
plus a per-series offset. The offset is estimated hierarchically: from nearby counties, then from the
county's strata, then from the series' other years. Each level is shrunk towards the previous one,
so the most granular data available dominates. Populous counties have more stable rates and get more
weight in the national and nearby means.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    exp,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
    zip_with,
)

from ratecast.functions import numbers
from ratecast.functions.arrays import (
    array_count,
    array_sum,
    array_log,
    aggregate_elementwise,
)
from ratecast.functions.columns import all_not_null, evaluate_once, weighted_mean
from ratecast.operators.cleaning import has_valid_year
from ratecast.operators.geography import NEIGHBOUR_OFFSETS, assign_county_grid_cells
from ratecast.operators.lookups import lookup
from ratecast.operators.population import COUNTY_STRATUM_KEYS, build_population_series
from ratecast.operators.series import yearly_array_agg, build_yearly_series
from ratecast.settings import (
    CAUSE_STRATUM_KEYS,
    COUNTY_CAUSE_KEYS,
    OBSERVED_YEARS,
    SERIES,
    YearRange,
)
from ratecast.sources.workspace import checkpoint

# Regex for the placeholders that mark a withheld value. Null also counts as withheld.
WITHHELD_MARKERS = "~|NA"
# Prior weights for shrinkage, as pseudo-counts of counties, strata and years respectively.
NEARBY_PRIOR = 2.0
COUNTY_PRIOR = 0.3
SERIES_PRIOR = 0.5

_GRID_CELL_KEYS = ["topic", "cell_x", "cell_y"]


def impute_rates(
    rates: DataFrame,
    counties: DataFrame,
    population: DataFrame,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Return every published or withheld data point in the raw ``rates``, with its county's state and population.

    Published rows have a ``rate``. Withheld rows have an ``estimated_rate`` and a ``basis``, the most
    granular level of data behind the estimate. Both are null if the cause and stratum have no rates at all.
    """
    series = _with_series_offsets(
        _build_enriched_series(rates, counties, population, years), years
    )
    return _explode_and_impute(series, _estimate_county_offsets(series), years)


def estimate_withheld_rates(
    rates: DataFrame,
    counties: DataFrame,
    population: DataFrame,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Return only the withheld rows of ``impute_rates``. Complete series inform the estimates but are not exploded."""
    series = _with_series_offsets(
        _build_enriched_series(rates, counties, population, years), years
    )
    incomplete = series.filter(array_contains("withheld", True))
    return (
        _explode_and_impute(incomplete, _estimate_county_offsets(series), years)
        .filter("rate IS NULL")
        .drop("rate")
    )


def compute_state_rates(imputed_rates: DataFrame) -> DataFrame:
    """Average the output of ``impute_rates`` by state, cause, stratum and year, with and without imputed values."""
    return (
        imputed_rates.filter("locationabbr IS NOT NULL")
        .groupBy("locationabbr", *CAUSE_STRATUM_KEYS, "year")
        .agg(
            F.count("rate").alias("published_figures"),
            F.count("estimated_rate").alias("estimated_figures"),
            avg("rate").alias("published_rate"),
            avg(coalesce("rate", "estimated_rate")).alias("completed_rate"),
        )
    )


def _shrunk_mean(
    total: Column, count: Column, prior: Column, prior_count: float
) -> Column:
    """Return the mean ``total / count``, shrunk towards ``prior`` by ``prior_count`` pseudo-observations."""
    return (coalesce(total, lit(0.0)) + prior_count * prior) / (count + prior_count)


def _build_enriched_series(
    rates: DataFrame, counties: DataFrame, population: DataFrame, years: YearRange
) -> DataFrame:
    """Build one row per series with ``rates``, ``logs``, ``withheld``, ``populations``, ``weight``, state and grid cell."""
    value = col("data_value").cast("string")
    flagged_rates = rates.filter(
        has_valid_year(rates, years) & all_not_null(SERIES)
    ).select(
        *SERIES,
        col("year").try_cast("int").alias("year"),
        numbers.to_finite_double(value).alias("data_value"),
        (value.isNull() | numbers.matches_pattern(value, WITHHELD_MARKERS)).alias(
            "is_withheld"
        ),
    )
    locations = counties.select("locationid", "locationabbr").join(
        assign_county_grid_cells(counties, 1), "locationid", "left"
    )
    return (
        build_yearly_series(
            flagged_rates,
            SERIES,
            years,
            also=[yearly_array_agg("bool_or(is_withheld)", years).alias("withheld")],
        )
        .drop("row_count")
        .join(build_population_series(population, years), COUNTY_STRATUM_KEYS, "left")
        .join(locations, "locationid", "left")
        .withColumn("weight", expr("sqrt(coalesce(array_max(populations), 1))"))
        .withColumn("logs", array_log(col("rates")))
    )


def _national_log_means(series: DataFrame, years: YearRange) -> DataFrame:
    """Compute the weighted mean log rate per cause, stratum and year. Years with no data use the all-years mean."""
    logs, weight = col("logs"), col("weight")
    sums = series.groupBy(*CAUSE_STRATUM_KEYS).agg(
        aggregate_elementwise(lambda log: F.sum(weight * log), logs, len(years)).alias(
            "totals"
        ),
        aggregate_elementwise(
            lambda log: F.sum(when(log.isNotNull(), weight)), logs, len(years)
        ).alias("weights"),
    )
    overall_mean = try_divide(array_sum(col("totals")), array_sum(col("weights")))
    means = zip_with(
        "totals",
        "weights",
        lambda total, weight_sum: coalesce(try_divide(total, weight_sum), overall_mean),
    )
    return sums.select(*CAUSE_STRATUM_KEYS, means.alias("levels"))


def _with_series_offsets(series: DataFrame, years: YearRange) -> DataFrame:
    """Add the national log means (``levels``) and the sum (``own_sum``) and count (``own_years``) of offsets from them."""
    checkpointed = checkpoint(series)
    logs = col("logs")
    offsets = zip_with(logs, "levels", lambda log, national_mean: log - national_mean)
    offset_stats = evaluate_once(
        array_sum(offsets).alias("own_sum"), array_count(logs).alias("own_years")
    )
    return lookup(
        checkpointed,
        checkpoint(_national_log_means(checkpointed, years)),
        CAUSE_STRATUM_KEYS,
        "left",
    ).select("*", offset_stats)


def _estimate_county_offsets(series: DataFrame) -> DataFrame:
    """Estimate the offset from the national mean per county and cause, shrunk towards nearby counties.

    Nearby counties are those in the same or an adjacent one-degree grid cell. Counties are pre-aggregated
    per cell before cells are expanded to their neighbours, so dense cells add no cost to that step.
    """
    by_county = checkpoint(
        series.groupBy("locationid", *_GRID_CELL_KEYS).agg(
            expr("avg(try_divide(own_sum, own_years)) AS distance"),
            expr("count_if(own_years > 0) AS groups"),
            F.max("weight").alias("weight"),
        )
    )
    offset = col("distance")
    county_count = col("counties")
    group_count = col("groups")
    neighbours_sql = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in NEIGHBOUR_OFFSETS
    )
    weighted_aggs = [
        weighted_mean("distance", "weight").alias("distance"),
        F.sum("weight").alias("weight"),
    ]
    nearby_offsets = (
        by_county.filter("groups > 0 AND cell_x IS NOT NULL")
        .groupBy(*_GRID_CELL_KEYS)
        .agg(*weighted_aggs, F.count("*").alias("counties"))
        .selectExpr("*", f"inline(array({neighbours_sql}))")
        .groupBy("topic", expr("cell_x + dx AS cell_x"), expr("cell_y + dy AS cell_y"))
        .agg(*weighted_aggs, F.sum("counties").alias("counties"))
        .select(
            *_GRID_CELL_KEYS,
            _shrunk_mean(
                offset * county_count, county_count, lit(0.0), NEARBY_PRIOR
            ).alias("nearby"),
        )
    )
    county_offset = _shrunk_mean(
        offset * group_count, group_count, coalesce("nearby", lit(0.0)), COUNTY_PRIOR
    )
    basis = (
        when(group_count > 0, "other_groups")
        .when(col("nearby").isNotNull(), "nearby_counties")
        .otherwise("nation")
    )
    return lookup(
        by_county, checkpoint(nearby_offsets), _GRID_CELL_KEYS, "left"
    ).select(
        *COUNTY_CAUSE_KEYS,
        county_offset.alias("county_distance"),
        basis.alias("county_basis"),
    )


def _explode_and_impute(
    series: DataFrame, county_offsets: DataFrame, years: YearRange
) -> DataFrame:
    """Explode each series into one row per published or withheld year, and impute the withheld rates."""
    year_index = col("slot")
    offset = _shrunk_mean(
        col("own_sum"), col("own_years"), col("county_distance"), SERIES_PRIOR
    )
    estimate = when(col("rate").isNull(), exp(col("levels")[year_index] + offset))
    basis = when(col("own_years") > 0, "own_years").otherwise(col("county_basis"))
    return (
        series.join(county_offsets, list(COUNTY_CAUSE_KEYS))
        .select("*", posexplode("rates").alias("slot", "rate"))
        .filter("rate IS NOT NULL OR withheld[slot]")
        .select(
            *SERIES,
            (year_index + years.first).alias("year"),
            "locationabbr",
            col("populations")[year_index].alias("population"),
            "rate",
            estimate.alias("estimated_rate"),
            when(estimate.isNotNull(), basis).alias("basis"),
        )
    )
