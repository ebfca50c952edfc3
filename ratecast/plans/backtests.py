"""Backtests of the trend models against observed data."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import backtests
from ratecast.plans.inputs import load_yearly_series
from ratecast.settings import SERIES, STATE_KEYS


def state_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's in-sample error and 2018 to 2020 holdout error for the linear and quadratic models."""
    return backtests.compute_holdout_errors(
        load_yearly_series(spark, data_dir, STATE_KEYS), STATE_KEYS
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by forecast horizon over all county series, with origins from 2013 to 2019."""
    return backtests.compute_rolling_origin_errors(
        load_yearly_series(spark, data_dir, SERIES)
    )


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure 95% prediction band coverage per cause on 2018 to 2020, for linear trends fitted through 2017."""
    return backtests.band_coverage(
        load_yearly_series(spark, data_dir, SERIES), report_by=["topic"]
    )


def calibrated_band_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE multiplier that gives 95% empirical coverage of county points, per cause and forecast horizon."""
    return backtests.calibrate_bands(
        load_yearly_series(spark, data_dir, SERIES), report_by=["topic"]
    )


def series_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a constant, linear or quadratic trend for each county series by cross-validation and forecast 2030."""
    return backtests.select_degree(load_yearly_series(spark, data_dir, SERIES), SERIES)


def excess_rates_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county series' 2020 excess rate relative to the linear trend of its earlier years."""
    return backtests.compute_excess_rates(
        load_yearly_series(spark, data_dir, SERIES), SERIES
    )


def trend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside the 95% band of their series, such as those with a misplaced decimal point."""
    return backtests.find_outliers(load_yearly_series(spark, data_dir, SERIES), SERIES)
