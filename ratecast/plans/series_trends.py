"""Trend analysis queries for individual county series."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.models import partial_pooling
from ratecast.operators import trend_changes
from ratecast.plans.inputs import load_yearly_series
from ratecast.settings import CAUSE_STRATUM_KEYS, SERIES


def series_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point in each county series' slope, if any, and forecast 2030 from the latest segment."""
    return trend_changes.detect_trend_breaks(
        load_yearly_series(spark, data_dir, SERIES), SERIES
    )


def series_trend_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Kendall trend test on each county series, controlling the false discovery rate at 5%."""
    return trend_changes.run_mann_kendall_tests(
        load_yearly_series(spark, data_dir, SERIES), SERIES
    )


def partially_pooled_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2030 even for short county series by shrinking each trend towards that of its cause and stratum."""
    return partial_pooling.fit_pooled_trends(
        load_yearly_series(spark, data_dir, SERIES), SERIES, CAUSE_STRATUM_KEYS
    )
