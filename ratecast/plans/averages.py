"""Observed rates by state, stratum and location."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import averages, geography, neighbours, population
from ratecast.operators.series import aggregate_yearly_points
from ratecast.plans.inputs import (
    clean_rows,
    load_yearly_points,
    load_overall_stratum_rows,
)
from ratecast.settings import STATE_KEYS
from ratecast.sources.tables import read_table


def state_average_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's mean rate over all its rows. Rows with a null state form their own group."""
    return averages.compute_group_means(clean_rows(spark, data_dir), STATE_KEYS)


def top_states(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` states with the highest mean rate."""
    ranked_df = averages.rank_by_avg_rate(
        state_average_rates(spark, data_dir), "locationabbr", top
    )
    return ranked_df.select("place", "locationabbr", "avg_rate")


def stratum_average_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the strata by mean rate, highest first."""
    means_df = averages.compute_group_means(
        clean_rows(spark, data_dir), ["stratification1"]
    )
    return averages.rank_by_avg_rate(means_df, "stratification1").select(
        "stratification1", "avg_rate", "place"
    )


def state_yearly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rate and row count per state and year, the input to all state trend fits."""
    return load_yearly_points(spark, data_dir, STATE_KEYS)


def rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean rates to consistent state, region and national levels, by year and overall."""
    state_points_df = aggregate_yearly_points(clean_rows(spark, data_dir), STATE_KEYS)
    return averages.roll_up(state_points_df, read_table(spark, data_dir, "state_codes"))


def state_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's yearly rate with its previous year, the national rate and the other states."""
    return averages.compute_yearly_change(
        aggregate_yearly_points(clean_rows(spark, data_dir), STATE_KEYS)
    )


def stratum_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between the highest- and lowest-rate age, sex or income stratum per state, cause and year."""
    group_keys = ["locationabbr", "topic", "stratificationcategory1"]
    return averages.stratum_gaps(
        load_yearly_points(spark, data_dir, [*group_keys, "stratification1"]),
        group_keys,
    )


def top_counties_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten counties with the highest overall rate for each state and cause."""
    counties_df = read_table(spark, data_dir, "counties")
    return averages.top_counties(
        load_overall_stratum_rows(spark, data_dir),
        counties_df,
        ["locationabbr", "topic"],
    )


def population_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national yearly rates as both population-weighted and unweighted means of county rates."""
    return population.compute_weighted_rates(
        clean_rows(spark, data_dir), read_table(spark, data_dir, "county_population")
    )


def age_standardized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and age-standardized rates per state, cause and year, using the 2010 national age distribution."""
    population_df = read_table(spark, data_dir, "county_population")
    return population.compute_standardized_rates(
        clean_rows(spark, data_dir), population_df, STATE_KEYS
    )


def rate_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the 2010 to 2020 change per state and cause into an age composition effect and a rate effect."""
    population_df = read_table(spark, data_dir, "county_population")
    return population.decompose_rate_change(
        clean_rows(spark, data_dir), population_df, STATE_KEYS
    )


def county_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Theil index of county rates per cause, stratum and year, with between- and within-state components."""
    counties_df, population_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("counties", "county_population")
    )
    return population.compute_theil_index(
        clean_rows(spark, data_dir), counties_df, population_df
    )


def geographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rates on a one-degree grid for mapping."""
    return geography.aggregate_by_grid_cell(clean_rows(spark, data_dir))


def high_rate_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous areas of half-degree cells with an above-average overall rate for each cause."""
    cells_df = geography.find_high_rate_cells(
        load_overall_stratum_rows(spark, data_dir),
        read_table(spark, data_dir, "counties"),
    )
    return geography.find_contiguous_areas(cells_df)


def county_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each county's overall rate per cause with its eight nearest neighbours and compute a hot spot z-score."""
    return neighbours.compute_hot_spots(
        load_overall_stratum_rows(spark, data_dir),
        read_table(spark, data_dir, "counties"),
    )
