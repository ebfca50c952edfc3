"""Population-weighted rates and forecasts.

Both sides of every join are first aggregated to one row per join key, so duplicate estimates cause
neither join fan-out nor skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    expr,
    struct,
    try_sum,
    when,
)

from ratecast.functions.columns import all_not_null, weighted_mean
from ratecast.operators.forecasts import forecast_series
from ratecast.operators.series import (
    yearly_array_agg,
    explode_series,
    build_yearly_series,
)
from ratecast.settings import (
    AGE_CATEGORY,
    CAUSE_STRATUM_KEYS,
    COUNTY_CAUSE_KEYS,
    NATIONAL_KEYS,
    OBSERVED_YEARS,
    SERIES,
    TARGET_YEAR,
    OVERALL_STRATUM,
    YearRange,
)

COUNTY_STRATUM_KEYS = ["locationid", "stratification1"]
# Rates are deaths per this many people.
RATE_BASE = 100_000
# ``element_at`` indexes of the first and last year in a yearly array.
_ENDPOINT_INDEXES = {"first": 1, "last": -1}


def build_population_series(
    population: DataFrame, years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Return a ``populations`` array per county and stratum, holding each year's largest positive estimate."""
    valid_estimates = population.filter(
        col("year").between(years.first, years.last)
    ).filter("population > 0")
    return valid_estimates.groupBy(*COUNTY_STRATUM_KEYS).agg(
        yearly_array_agg("max(population)", years).alias("populations")
    )


def compute_weighted_rates(
    df: DataFrame,
    population: DataFrame,
    area_keys: Sequence[str] = NATIONAL_KEYS,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Compute population-weighted and unweighted rates per area, cause, stratum and year.

    Both means cover the same county points: those with a population estimate.
    """
    keys = [*area_keys, *SERIES]
    series = build_yearly_series(df.filter(all_not_null(keys)), keys, years)
    return (
        _join_population(series, population, years)
        .groupBy(*area_keys, *CAUSE_STRATUM_KEYS, "year")
        .agg(
            count("*").alias("county_count"),
            try_sum("people").alias("population"),
            weighted_mean("rate", "people").alias("weighted_rate"),
            avg("rate").alias("plain_rate"),
        )
    )


def compute_standardized_rates(
    df: DataFrame,
    population: DataFrame,
    area_keys: Sequence[str],
    category: str = AGE_CATEGORY,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Compute crude and directly standardized rates per area, cause and year over the strata of ``category``.

    The standard population is the national population in the first year, which controls for differences
    in age structure between areas and over time. ``covered_share`` is the share of the standard population
    whose strata have a rate. If any stratum lacks one, ``standardized_rate`` is null, since it would not
    be comparable. A stratum belongs to the category if the majority of its rows have that category.
    """
    in_category = col("stratificationcategory1") == category
    is_complete = count("*") == F.max("standard_strata")
    return (
        compute_weighted_rates(df.filter(in_category), population, area_keys, years)
        .join(
            _compute_standard_weights(df, population, in_category, years.first),
            "stratification1",
        )
        .groupBy(*area_keys, "topic", "year")
        .agg(
            count("*").alias("strata"),
            F.sum("standard_share").alias("covered_share"),
            try_sum("population").alias("population"),
            weighted_mean("weighted_rate", "population").alias("crude_rate"),
            when(is_complete, weighted_mean("weighted_rate", "standard_share")).alias(
                "standardized_rate"
            ),
        )
    )


def decompose_rate_change(
    df: DataFrame,
    population: DataFrame,
    area_keys: Sequence[str],
    category: str = AGE_CATEGORY,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Decompose the change in crude rate from the first year to the last, per area and cause (Kitagawa 1955).

    ``rate_effect`` is due to changes in stratum-specific rates, and ``mix_effect`` to changes in population
    composition, such as ageing. They sum to ``last_rate - first_rate``. Only counties with a rate and a
    population for every stratum in both years are included, since a value suppressed in one year would
    look like a change in composition. Areas with no such county are omitted.
    """
    keys = [*area_keys, *SERIES]
    in_category = col("stratificationcategory1") == category
    is_endpoint_year = col("year").isin(years.first, years.last)
    endpoint_cols = {
        f"{endpoint}_{column}": element_at(column, index)
        for endpoint, index in _ENDPOINT_INDEXES.items()
        for column in ("rates", "populations")
    }
    complete_cases = (
        build_yearly_series(
            df.filter(in_category & is_endpoint_year & all_not_null(keys)), keys, years
        )
        .join(
            build_population_series(population.filter(is_endpoint_year), years),
            COUNTY_STRATUM_KEYS,
        )
        .join(
            _compute_standard_weights(df, population, in_category, years.first),
            "stratification1",
        )
        .withColumns(endpoint_cols)
        .filter(all_not_null(list(endpoint_cols)))
        .withColumn(
            "strata",
            count("*").over(Window.partitionBy(*area_keys, *COUNTY_CAUSE_KEYS)),
        )
        .filter("strata = standard_strata")
    )
    by_stratum = complete_cases.groupBy(*area_keys, *CAUSE_STRATUM_KEYS).agg(
        count("*").alias("county_count"),
        *(
            weighted_mean(f"{endpoint}_rates", f"{endpoint}_populations").alias(
                f"{endpoint}_rate"
            )
            for endpoint in _ENDPOINT_INDEXES
        ),
        *(
            expr(f"sum(CAST({endpoint}_populations AS DOUBLE)) AS {endpoint}_people")
            for endpoint in _ENDPOINT_INDEXES
        ),
    )

    def crude_rate(rate_endpoint: str, weight_endpoint: str) -> Column:
        return weighted_mean(f"{rate_endpoint}_rate", f"{weight_endpoint}_people")

    total_change = crude_rate("last", "last") - crude_rate("first", "first")
    cross_difference = crude_rate("last", "first") - crude_rate("first", "last")
    return by_stratum.groupBy(*area_keys, "topic", "county_count").agg(
        crude_rate("first", "first").alias("first_rate"),
        crude_rate("last", "last").alias("last_rate"),
        ((total_change + cross_difference) / 2).alias("rate_effect"),
        ((total_change - cross_difference) / 2).alias("mix_effect"),
    )


def compute_theil_index(
    df: DataFrame,
    counties: DataFrame,
    population: DataFrame,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Compute the Theil index of county rates and its between- and within-state components per cause, stratum and year.

    The index is 0 when all rates are equal, and null when there are no deaths. It covers the non-negative
    county points that have a population estimate and a state in ``counties``.
    """
    county_states = counties.filter("locationabbr IS NOT NULL").select(
        "locationid", "locationabbr"
    )
    series = build_yearly_series(df.filter(all_not_null(SERIES)), SERIES, years).join(
        county_states, "locationid"
    )
    by_state = (
        _join_population(series, population, years)
        .filter("rate >= 0")
        .groupBy(*CAUSE_STRATUM_KEYS, "year", "locationabbr")
        .agg(
            count("*").alias("county_count"),
            expr("sum(CAST(people AS DOUBLE)) AS people"),
            expr("sum(people * rate) AS burden"),
            expr("sum(people * rate * ln(rate)) AS log_burden"),
        )
    )
    mean_rate = "sum(burden) / sum(people)"
    state_log_burden = "sum(burden * ln(burden / people))"
    return by_state.groupBy(*CAUSE_STRATUM_KEYS, "year").agg(
        F.sum("county_count").alias("county_count"),
        expr(f"{mean_rate} AS weighted_rate"),
        expr(
            f"try_divide(sum(log_burden), sum(burden)) - ln({mean_rate}) AS theil_index"
        ),
        expr(
            f"try_divide({state_log_burden}, sum(burden)) - ln({mean_rate}) AS between_states"
        ),
        expr(
            f"try_divide(sum(log_burden) - {state_log_burden}, sum(burden)) AS within_states"
        ),
    )


def forecast_bottom_up(
    df: DataFrame,
    counties: DataFrame,
    population: DataFrame,
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Forecast the rate and deaths per state and cause from county trends, weighted by latest county population."""
    is_overall = col("stratification1") == OVERALL_STRATUM
    series = build_yearly_series(
        df.filter(is_overall & all_not_null(COUNTY_CAUSE_KEYS)),
        COUNTY_CAUSE_KEYS,
        years,
    )
    weights = (
        population.filter(is_overall & (col("population") > 0))
        .groupBy("locationid")
        .agg(F.max(struct("year", "population"))["population"].alias("people"))
        .join(
            counties.filter("locationabbr IS NOT NULL").select(
                "locationid", "locationabbr"
            ),
            "locationid",
        )
    )
    return (
        forecast_series(series, COUNTY_CAUSE_KEYS, target_year, years)
        .join(weights, "locationid")
        .groupBy("locationabbr", "topic")
        .agg(
            count("*").alias("county_count"),
            try_sum("people").alias("population"),
            weighted_mean("predicted_rate", "people").alias("predicted_rate"),
            expr(f"sum(predicted_rate * people) / {RATE_BASE} AS expected_deaths"),
        )
    )


def _join_population(
    series: DataFrame, population: DataFrame, years: YearRange
) -> DataFrame:
    """Explode county series into points and add the population as ``people``, dropping points without one."""
    return (
        explode_series(
            series.join(
                build_population_series(population, years), COUNTY_STRATUM_KEYS
            ),
            years,
        )
        .withColumn("people", expr(f"populations[year - {years.first}]"))
        .filter("people IS NOT NULL")
    )


def _compute_standard_weights(
    df: DataFrame, population: DataFrame, in_category: Column, year: int
) -> DataFrame:
    """Return a category's strata with their ``standard_share`` of the year's population and the count ``standard_strata``."""
    category_shares = df.groupBy("stratification1").agg(
        avg(in_category.cast("int")).alias("share_in_category")
    )
    global_window = Window.partitionBy()
    return (
        build_population_series(population, YearRange(year, year))
        .groupBy("stratification1")
        .agg(expr("sum(CAST(populations[0] AS DOUBLE)) AS people"))
        .join(
            category_shares.filter("share_in_category > 0.5"),
            "stratification1",
            "left_semi",
        )
        .select(
            "stratification1",
            (col("people") / F.sum("people").over(global_window)).alias(
                "standard_share"
            ),
            count("*").over(global_window).alias("standard_strata"),
        )
    )
