"""Names and schemas of the published forecast outputs."""

from ratecast.sources.sinks import CsvOutput, RecordOutput

_INTERVAL_FORECAST_SCHEMA = "Year int, pred double, lower double, upper double"
_YEAR_SORT_KEYS = ("year",)

NATIONAL_RATES = CsvOutput(
    "national_yearly_rates", "Year int, death_rate double", _YEAR_SORT_KEYS
)
LINEAR_FORECAST = CsvOutput(
    "predictions_linear", _INTERVAL_FORECAST_SCHEMA, _YEAR_SORT_KEYS
)
FOREST_FORECAST = CsvOutput(
    "predictions_forest", _INTERVAL_FORECAST_SCHEMA, _YEAR_SORT_KEYS
)
POLY2_FORECAST = CsvOutput(
    "predictions_poly2", "Year int, pred double", _YEAR_SORT_KEYS
)
POLY2_BANDED_FORECAST = CsvOutput(
    "predictions_poly2_banded", _INTERVAL_FORECAST_SCHEMA, _YEAR_SORT_KEYS
)
STATE_FORECAST = CsvOutput(
    "state_predictions", "LocationAbbr string, Year int, Predicted_Rate double"
)
SERIES_FORECAST = CsvOutput(
    "series_predictions",
    "locationid bigint, topic string, stratification1 string, row_count bigint, year_count int, predicted_rate double",
)
COMPARISON_CHART = CsvOutput(
    "forecast_comparison",
    "curve string, year int, kind string, rate double, lower double, upper double",
    ("curve", "year"),
)
EVALUATION = RecordOutput(
    "evaluation_summary",
    "linear struct<rmse: double, r2: double, intercept: double, coefficients: array<double>>, "
    "random_forest struct<rmse: double, r2: double>, poly2_coeffs array<double>",
)
# Maps flattened column names to the nested fields of EVALUATION.
EVALUATION_COLUMNS = {
    "linear_rmse": "linear.rmse",
    "linear_r2": "linear.r2",
    "linear_intercept": "linear.intercept",
    "linear_slope": "linear.coefficients[0]",
    "poly2_a": "poly2_coeffs[0]",
    "poly2_b": "poly2_coeffs[1]",
    "poly2_c": "poly2_coeffs[2]",
    "forest_rmse": "random_forest.rmse",
    "forest_r2": "random_forest.r2",
}
RUN_STATUS = RecordOutput(
    "run_status", "complete boolean, start_year int, end_year int, target_year int"
)
