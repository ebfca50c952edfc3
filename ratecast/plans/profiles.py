"""Data profiling queries for the mortality rates table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratecast.operators import averages, profiling
from ratecast.operators.cleaning import is_clean
from ratecast.plans.inputs import clean_rows, resolve_output_dir
from ratecast.sources.sinks import publish_table
from ratecast.sources.tables import read_table

PREVIEW_COLUMNS = (
    "locationid",
    "year",
    "locationabbr",
    "stratification1",
    "data_value",
)
SAMPLE_FRACTION = 0.1


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each raw column."""
    return profiling.summary_statistics(read_table(spark, data_dir, "mortality_rates"))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs per column, over all rows and over rows whose year and value can be cast.

    The second count deliberately includes NaN values, to show how many a plain cast would keep.
    """
    rates_df = read_table(spark, data_dir, "mortality_rates")
    row_filters = {
        "raw_missing": lit(True),
        "kept_missing": is_clean(rates_df, finite_only=False),
    }
    return profiling.count_missing_values(rates_df, row_filters)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows and the first five valid rows, both with their original string values."""
    rates_df = read_table(spark, data_dir, "mortality_rates").select(*PREVIEW_COLUMNS)
    raw_preview_df = profiling.build_preview(rates_df).selectExpr("'raw' AS stage", "*")
    return raw_preview_df.union(
        profiling.build_preview(rates_df.filter(is_clean(rates_df))).selectExpr(
            "'clean' AS stage", "*"
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return profiling.estimate_distinct_counts(
        read_table(spark, data_dir, "mortality_rates")
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, quartiles and 5th and 95th percentiles of the rates per cause and year."""
    return averages.compute_approx_quantiles(
        clean_rows(spark, data_dir), ["topic", "year"]
    )


def sampled_yearly_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a reproducible 10% sample of the cleaned rows and return its size and mean per year."""
    clean_df = clean_rows(spark, data_dir)
    sample_df = publish_table(
        profiling.sample_rows(clean_df, SAMPLE_FRACTION),
        resolve_output_dir(spark, out_dir),
        "rate_sample",
    )
    return profiling.compare_sample(clean_df, sample_df)
