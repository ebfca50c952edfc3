"""Forecasts and indexes from models other than the per-group polynomial fit."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.functions.columns import all_not_null
from ratecast.jobs import forest_training
from ratecast.models import (
    bootstrap,
    clusters,
    exponential,
    group_forests,
    mix_index,
    pooled_linear,
    robust,
    withheld,
)
from ratecast.plans.inputs import clean_rows, resolve_output_dir, load_yearly_series
from ratecast.settings import CAUSE_STRATUM_KEYS, SERIES, STATE_KEYS
from ratecast.sources.tables import read_table

_STATE_GROUP = (*STATE_KEYS, *CAUSE_STRATUM_KEYS)
_EVIDENCE = ("mortality_rates", "counties", "county_population")


def bootstrap_forecast_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national linear forecast for 2021 to 2030 with a 95% bootstrap interval from resampling counties."""
    return bootstrap.forecast_interval(clean_rows(spark, data_dir))


def robust_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per state, cause and stratum that is robust to outliers such as data entry errors."""
    return robust.fit_robust_trends(
        clean_rows(spark, data_dir).filter(all_not_null(_STATE_GROUP)), _STATE_GROUP
    )


def mix_adjusted_yearly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a mix-adjusted national index per year, using only changes within each county series."""
    return mix_index.mix_adjusted_index(load_yearly_series(spark, data_dir, SERIES))


def series_exponential_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a constant annual percent change to each county series and forecast its 2030 rate."""
    return exponential.fit_exponential_trends(
        load_yearly_series(spark, data_dir, SERIES), SERIES
    )


def state_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest per state and return its fitted values and 2030 forecast with a 95% band."""
    return group_forests.fit_forest_curves(
        load_yearly_series(spark, data_dir, STATE_KEYS), STATE_KEYS
    )


def pooled_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 2030 rate per state, cause and stratum from a single regression over all rows."""
    return pooled_linear.pooled_forecast(clean_rows(spark, data_dir), _STATE_GROUP)


def pooled_forest_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save one random forest for all county series, and score the holdout years 2019 and 2020."""
    return forest_training.run_holdout(
        clean_rows(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def pooled_forest_outlook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast 2021 and 2022 for each county series with one random forest trained on all observed years."""
    return forest_training.run_outlook(
        clean_rows(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def forest_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune features, depth and tree count, validating on 2019 and 2020, then refit and save the best model."""
    return forest_training.run_tuning(
        clean_rows(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def series_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the complete county series into five clusters by trend shape."""
    return clusters.cluster_trends(load_yearly_series(spark, data_dir, SERIES), SERIES)


def withheld_rate_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each withheld rate from its series' other years, its county's other strata and its neighbours."""
    return withheld.estimate_withheld_rates(
        *(read_table(spark, data_dir, name) for name in _EVIDENCE)
    )


def completed_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state means per cause, stratum and year, with and without imputing the withheld rates."""
    imputed_df = withheld.impute_rates(
        *(read_table(spark, data_dir, name) for name in _EVIDENCE)
    )
    return withheld.compute_state_rates(imputed_df)
