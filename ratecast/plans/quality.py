"""Data cleaning and data quality queries for the mortality rates table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ratecast.jobs.repair import repair_rates
from ratecast.operators import cleaning, quality
from ratecast.plans.inputs import clean_rows, resolve_output_dir
from ratecast.sources.sinks import publish_table
from ratecast.sources.tables import read_table


def clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the 2010 to 2020 observations with a finite value, casting year and value to numbers."""
    return clean_rows(spark, data_dir)


def rejected_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rows rejected by cleaning to a quarantine table and count them by state and reason."""
    rejected_df = cleaning.get_rejected_rows(
        read_table(spark, data_dir, "mortality_rates")
    )
    quarantine_df = publish_table(
        rejected_df, resolve_output_dir(spark, out_dir), "rejected_rates"
    )
    return quarantine_df.groupBy("locationabbr", "reason").agg(
        count("*").alias("row_count")
    )


def rate_repair_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize labels, correct inconsistent state codes, deduplicate, and write one rate per observation key."""
    rates_df, state_codes_df = (
        read_table(spark, data_dir, name) for name in ("mortality_rates", "state_codes")
    )
    return repair_rates(rates_df, state_codes_df, resolve_output_dir(spark, out_dir))[
        "repaired_rates"
    ]


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations, which carry extra weight in every mean."""
    return quality.find_duplicate_observations(clean_rows(spark, data_dir))


def county_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting counties per state and year, and the location IDs with no match in the counties table."""
    counties_df, state_codes_df = (
        read_table(spark, data_dir, name) for name in ("counties", "state_codes")
    )
    return quality.compute_reporting_coverage(
        clean_rows(spark, data_dir), counties_df, state_codes_df
    )


def state_forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, year count and forecast eligibility status of each distinct state code."""
    rates_df, state_codes_df = (
        read_table(spark, data_dir, name) for name in ("mortality_rates", "state_codes")
    )
    return quality.check_forecast_eligibility(rates_df, state_codes_df)
