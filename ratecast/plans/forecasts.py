"""Polynomial forecasts for states, strata and counties."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.jobs import outputs, requests
from ratecast.operators import forecasts, intervals, population, reconciliation, series
from ratecast.operators.trends import fit_series, model_name
from ratecast.plans.inputs import (
    clean_rows,
    resolve_output_dir,
    load_yearly_points,
    load_yearly_series,
    load_overall_stratum_rows,
)
from ratecast.settings import (
    CAUSE_STRATUM_KEYS,
    COUNTY_CAUSE_KEYS,
    SERIES,
    STATE_KEYS,
    TREND_MODELS,
)
from ratecast.sources.tables import read_table

_BANDED = ("year", "pred", "lower", "upper")


def state_forecast_2030(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each state's linear forecast for 2030 as CSV. All states are fitted in one scan and one shuffle."""
    forecast_df = forecasts.target_year_forecast(
        load_yearly_points(spark, data_dir, STATE_KEYS), STATE_KEYS
    )
    return outputs.STATE_FORECAST.publish(
        forecast_df, resolve_output_dir(spark, out_dir)
    )


def series_forecast_2030(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 2030 linear forecast for every county, cause and stratum as CSV."""
    forecast_df = forecasts.forecast_series(
        load_yearly_series(spark, data_dir, SERIES), SERIES
    )
    return outputs.SERIES_FORECAST.publish(
        forecast_df, resolve_output_dir(spark, out_dir)
    )


def state_trend_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope, intercept, RMSE and R-squared of each state's linear trend to assess forecast reliability."""
    return forecasts.compute_linear_trend_metrics(
        load_yearly_points(spark, data_dir, STATE_KEYS), STATE_KEYS
    )


def state_horizon_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's linear and quadratic forecasts for 2021 to 2030, with 95% bands."""
    trends_df = forecasts.fit_eligible_trends(
        load_yearly_points(spark, data_dir, STATE_KEYS),
        STATE_KEYS,
        list(TREND_MODELS.values()),
    )
    return forecasts.forecast(trends_df).select(
        *STATE_KEYS, model_name().alias("model"), *_BANDED
    )


def state_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's linear forecast for 2021 to 2030, with 95% prediction intervals that widen with the horizon."""
    trends_df = forecasts.fit_eligible_trends(
        load_yearly_points(spark, data_dir, STATE_KEYS), STATE_KEYS
    )
    return intervals.compute_prediction_intervals(trends_df).select(
        *STATE_KEYS, *_BANDED
    )


def stratum_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national linear forecast per cause and stratum for 2021 to 2030, with 95% bands."""
    points_df = series.aggregate_yearly_points(
        clean_rows(spark, data_dir), CAUSE_STRATUM_KEYS
    )
    trends_df = forecasts.fit_eligible_trends(points_df, CAUSE_STRATUM_KEYS)
    return forecasts.forecast(trends_df).select(*CAUSE_STRATUM_KEYS, *_BANDED)


def county_quadratic_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quadratic forecast of each county's overall rate per cause for 2021 to 2030, with 95% bands."""
    overall_rates_df = load_overall_stratum_rows(spark, data_dir).filter(
        "locationid IS NOT NULL AND topic IS NOT NULL"
    )
    trends_df = fit_series(
        series.build_yearly_series(overall_rates_df, COUNTY_CAUSE_KEYS),
        [TREND_MODELS["poly2"]],
    )
    return forecasts.forecast(trends_df).select(*COUNTY_CAUSE_KEYS, *_BANDED)


def state_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's rank by observed mean rate with its rank by 2030 forecast."""
    return forecasts.compute_rank_shift(
        forecasts.target_year_forecast(
            load_yearly_points(spark, data_dir, STATE_KEYS), STATE_KEYS
        ),
        STATE_KEYS,
    )


def requested_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the national and state trends, then forecast each request using its specified model and years."""
    out_dir = resolve_output_dir(spark, out_dir)
    requests.fit_and_save_trends(clean_rows(spark, data_dir), out_dir)
    return requests.answer_requests(
        read_table(spark, data_dir, "forecast_requests"), out_dir
    )


def bottom_up_state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate county forecasts into each state's 2030 rate and expected deaths per cause."""
    counties_df, population_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("counties", "county_population")
    )
    return population.forecast_bottom_up(
        clean_rows(spark, data_dir), counties_df, population_df
    )


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the county, state and national linear forecasts for 2030 with the smallest adjustment that makes them coherent."""
    return reconciliation.reconciled_forecasts(
        clean_rows(spark, data_dir), read_table(spark, data_dir, "counties")
    )


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing years within each county series, with rates interpolated from the surrounding years."""
    return series.interpolate_gaps(load_yearly_series(spark, data_dir, SERIES), SERIES)
