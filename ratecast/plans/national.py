"""Queries for the national series, its forecasts and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.jobs import outputs
from ratecast.models.mllib import build_ols_regressor
from ratecast.models.national import NationalModels, fit_regressor_curve
from ratecast.operators.forecasts import compare_degrees, forecast
from ratecast.operators.trends import fit_trends
from ratecast.plans.inputs import load_national_points, resolve_output_dir
from ratecast.settings import FORECAST_HORIZON, NATIONAL_KEYS, YearRange
from ratecast.sources.workspace import checkpoint


def national_yearly_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the yearly mean of all cleaned rows and write it as CSV. All national models train on this series."""
    rates_df = load_national_points(spark, data_dir).withColumnRenamed(
        "rate", "death_rate"
    )
    return outputs.NATIONAL_RATES.publish(rates_df, resolve_output_dir(spark, out_dir))


def national_linear_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_year: int = FORECAST_HORIZON.first,
    end_year: int = FORECAST_HORIZON.last,
) -> DataFrame:
    """Compute the national linear forecast over the horizon with a 95% band and write it as CSV."""
    forecast_df = forecast(
        fit_trends(load_national_points(spark, data_dir), NATIONAL_KEYS),
        YearRange(start_year, end_year),
    )
    return outputs.LINEAR_FORECAST.publish(
        forecast_df, resolve_output_dir(spark, out_dir)
    )


def national_quadratic_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_year: int = FORECAST_HORIZON.first,
    end_year: int = FORECAST_HORIZON.last,
) -> DataFrame:
    """Compute the national quadratic forecast over the horizon with a 95% band and write it as CSV."""
    forecast_df = forecast(
        fit_trends(load_national_points(spark, data_dir), NATIONAL_KEYS, [2]),
        YearRange(start_year, end_year),
    )
    return outputs.POLY2_BANDED_FORECAST.publish(
        forecast_df, resolve_output_dir(spark, out_dir)
    )


def national_forest_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_year: int = FORECAST_HORIZON.first,
    end_year: int = FORECAST_HORIZON.last,
) -> DataFrame:
    """Write the national random forest forecast and its band as CSV, and return it with the fitted values."""
    models = NationalModels(
        load_national_points(spark, data_dir), YearRange(start_year, end_year)
    )
    outputs.FOREST_FORECAST.write(
        models.forest_forecast(), resolve_output_dir(spark, out_dir)
    )
    return models.forest_curve.selectExpr(
        "year", "rate AS death_rate", "pred", "lower", "upper"
    )


def national_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national linear forecast with MLlib, as a cross-check of the closed-form solution."""
    predictions_df = fit_regressor_curve(
        build_ols_regressor(), checkpoint(load_national_points(spark, data_dir))
    )
    return predictions_df.filter("rate IS NULL").select(
        "year", "pred", "lower", "upper"
    )


def evaluation_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute in-sample metrics and coefficients for the three national models and write them as one JSON record."""
    out_dir = resolve_output_dir(spark, out_dir)
    outputs.EVALUATION.write(
        NationalModels(load_national_points(spark, data_dir)).evaluation(), out_dir
    )
    evaluation_df = outputs.EVALUATION.read(spark, out_dir).filter(
        "poly2_coeffs IS NOT NULL"
    )
    return evaluation_df.selectExpr(
        *(f"{field} AS {name}" for name, field in outputs.EVALUATION_COLUMNS.items())
    )


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the observed national rates and the three forecasts into one table for plotting."""
    return NationalModels(load_national_points(spark, data_dir)).comparison()


def polynomial_degree_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare national polynomials of degree one to four: coefficients centred on 2015, fit error and 2030 forecast."""
    return compare_degrees(
        load_national_points(spark, data_dir), NATIONAL_KEYS, [1, 2, 3, 4]
    )
