"""Data quality checks for assessing the reliability of the means and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from ratecast.functions.columns import all_not_null
from ratecast.operators.cleaning import is_clean
from ratecast.operators.forecasts import explode_years
from ratecast.operators.series import explode_series, build_yearly_series
from ratecast.settings import OBSERVATION_KEYS, MIN_ROWS, OBSERVED_YEARS, YearRange


def find_duplicate_observations(df: DataFrame) -> DataFrame:
    """Find observations published more than once. A single distinct value indicates exact duplicates.

    One scan is aggregated by key and value and then by key, so duplicates are combined before the shuffle.
    """
    return (
        df.filter(all_not_null(OBSERVATION_KEYS))
        .groupBy(*OBSERVATION_KEYS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("data_value").alias("distinct_values"),
            F.min("data_value").alias("min_value"),
            F.max("data_value").alias("max_value"),
        )
        .filter("row_count >= 2")
    )


def compute_reporting_coverage(
    df: DataFrame,
    counties: DataFrame,
    state_codes: DataFrame,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Count ``registered`` counties, ``reporting`` counties and ``unmatched`` ids per state and year.

    A county counts as reporting for the state assigned to it in ``counties``, and as unmatched
    for every other state that appears in its rows.
    """
    series = build_yearly_series(
        df.filter("locationid IS NOT NULL"), ["locationid", "locationabbr"], years
    )
    county_states = counties.selectExpr("locationid", "locationabbr AS listed_under")
    state_assignments = expr(
        "inline(array(struct(listed_under AS state, true AS is_listed),"
        " struct(IF(listed_under <=> locationabbr, NULL, locationabbr) AS state, false AS is_listed)))"
    )
    observed_counts = (
        explode_series(series.join(county_states, "locationid", "left"), years)
        .select("locationid", "year", state_assignments)
        .filter("state IS NOT NULL")
        .groupBy(col("state").alias("locationabbr"), "year")
        .agg(
            expr("count(DISTINCT IF(is_listed, locationid, NULL)) AS reporting"),
            expr("count_if(NOT is_listed) AS unmatched"),
        )
    )
    registered_counts = counties.groupBy("locationabbr").agg(
        count("*").alias("registered")
    )
    return (
        state_codes.select("locationabbr", explode_years(years).alias("year"))
        .join(registered_counts, "locationabbr", "left")
        .join(observed_counts, ["locationabbr", "year"], "left")
        .fillna(0, ["registered", "reporting", "unmatched"])
    )


def check_forecast_eligibility(
    raw_rates: DataFrame, state_codes: DataFrame, years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Return the forecast eligibility ``status`` of every state code in ``raw_rates`` or ``state_codes``."""
    clean_year = when(is_clean(raw_rates, years), col("year").try_cast("int"))
    observed_counts = (
        raw_rates.groupBy("locationabbr", clean_year.alias("clean_year"))
        .agg(count("*").alias("rows"))
        .withColumn("known", lit(False))
    )
    known_states = state_codes.select("locationabbr", lit(True).alias("known"))
    status = (
        when(col("locationabbr").isNull(), "no_state")
        .when(col("row_count") < MIN_ROWS, "too_few_rows")
        .when(col("year_count") < 2, "too_few_years")
        .otherwise("eligible")
    )
    return (
        observed_counts.unionByName(known_states, allowMissingColumns=True)
        .groupBy("locationabbr")
        .agg(
            expr("bool_or(known) AS known"),
            expr("sum(IF(clean_year IS NULL, 0, rows)) AS row_count"),
            expr("CAST(count(clean_year) AS INT) AS year_count"),
        )
        .withColumn("status", status)
    )
