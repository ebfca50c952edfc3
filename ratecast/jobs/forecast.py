"""End-to-end forecast job: read raw observations and write national and state results."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.jobs import outputs
from ratecast.models.national import NationalModels
from ratecast.operators.cleaning import clean
from ratecast.operators.forecasts import target_year_forecast
from ratecast.operators.series import roll_up_points, aggregate_yearly_points
from ratecast.session import run_concurrently
from ratecast.settings import (
    FORECAST_HORIZON,
    NATIONAL_KEYS,
    OBSERVED_YEARS,
    STATE_KEYS,
    TARGET_YEAR,
    YearRange,
)
from ratecast.sources.csv_folder import read_csv_folder
from ratecast.sources.sinks import CsvOutput, RecordOutput
from ratecast.sources.workspace import checkpoint

INPUT_COLUMNS = ("year", "locationabbr", "data_value")


class IncompleteRunError(RuntimeError):
    """Raised when the last run is incomplete, so a directory's outputs may come from different runs."""


@dataclass(frozen=True)
class ForecastSummary:
    """A run's output and chart data paths, and the metrics read back from ``outputs.EVALUATION``.

    ``linear`` and ``random_forest`` hold ``rmse`` and ``r2``; ``linear`` also holds ``intercept`` and
    ``coefficients``. ``poly2_coeffs`` is ordered highest power first. A model with too few years to fit is None.
    """

    out_dir: str
    chart_data: str
    linear: dict | None
    random_forest: dict | None
    poly2_coeffs: list[float] | None


def run_forecast(
    spark: SparkSession,
    data_path: str,
    out_dir: str,
    start_year: int = FORECAST_HORIZON.first,
    end_year: int = FORECAST_HORIZON.last,
    *,
    data_format: str = "csv",
    years: YearRange = OBSERVED_YEARS,
    target_year: int = TARGET_YEAR,
    only: Collection[CsvOutput | RecordOutput] | None = None,
) -> ForecastSummary | None:
    """Write the national rates, three national forecasts, the state forecasts, chart data and metrics.

    The observations are aggregated once to one point per state and year, and all outputs are
    derived from those points. Every output is overwritten, so a failed run can simply be retried.
    The ``run_status`` record is marked ``complete`` only when all outputs come from the same run.
    A partial run, restricted with ``only``, leaves it incomplete and returns None.
    """
    clean_df = clean(_read_observations(spark, data_path, data_format), years)
    state_points_df = checkpoint(aggregate_yearly_points(clean_df, STATE_KEYS))
    national_models = NationalModels(
        roll_up_points(state_points_df, NATIONAL_KEYS),
        YearRange(start_year, end_year),
        years,
    )
    non_null_states_df = state_points_df.filter("locationabbr IS NOT NULL")
    builders = {
        outputs.NATIONAL_RATES: national_models.rates,
        outputs.LINEAR_FORECAST: partial(national_models.trend_forecast, 1),
        outputs.FOREST_FORECAST: national_models.forest_forecast,
        outputs.POLY2_FORECAST: partial(national_models.trend_forecast, 2),
        outputs.STATE_FORECAST: partial(
            target_year_forecast, non_null_states_df, STATE_KEYS, target_year
        ),
        outputs.COMPARISON_CHART: national_models.comparison,
        outputs.EVALUATION: national_models.evaluation,
    }
    selected_outputs = [output for output in builders if only is None or output in only]

    def write_output(output: CsvOutput | RecordOutput) -> None:
        output.write(builders[output](), out_dir)

    # All input has been read by this point, so a read failure leaves previous results intact.
    options = {
        "start_year": start_year,
        "end_year": end_year,
        "target_year": target_year,
    }
    outputs.RUN_STATUS.write_values(spark, {"complete": False, **options}, out_dir)
    run_concurrently(
        spark, [partial(write_output, output) for output in selected_outputs]
    )
    if len(selected_outputs) < len(builders):
        return None
    outputs.RUN_STATUS.write_values(spark, {"complete": True, **options}, out_dir)
    evaluation = outputs.EVALUATION.read(spark, out_dir).first().asDict(recursive=True)
    return ForecastSummary(
        out_dir, f"{out_dir}/{outputs.COMPARISON_CHART.name}", **evaluation
    )


def _read_observations(
    spark: SparkSession, data_path: str, data_format: str
) -> DataFrame:
    if data_format == "csv":
        return read_csv_folder(spark, data_path, INPUT_COLUMNS)
    return spark.read.format(data_format).load(data_path).select(*INPUT_COLUMNS)


def read_forecast(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the results in ``out_dir`` as one table, with a row per national year (null state) and per state.

    Raises ``IncompleteRunError`` if the last run did not finish.
    """
    status = outputs.RUN_STATUS.read(spark, out_dir).first()
    if status is None or not status.complete:
        raise IncompleteRunError(
            f"The last forecast run in {out_dir} did not finish; run it again."
        )

    national_df = outputs.NATIONAL_RATES.read(spark, out_dir)
    model_outputs = {
        "linear": outputs.LINEAR_FORECAST,
        "poly2": outputs.POLY2_FORECAST,
        "forest": outputs.FOREST_FORECAST,
    }
    for model, output in model_outputs.items():
        renames = {name: f"{model}_{name}" for name in ("pred", "lower", "upper")}
        national_df = national_df.unionByName(
            output.read(spark, out_dir).withColumnsRenamed(renames),
            allowMissingColumns=True,
        )
    measures = national_df.drop("year").columns
    yearly_df = national_df.groupBy("year").agg(
        *(F.max(measure).alias(measure) for measure in measures)
    )
    states_df = outputs.STATE_FORECAST.read(spark, out_dir).withColumnRenamed(
        "predicted_rate", "linear_pred"
    )
    return yearly_df.unionByName(states_df, allowMissingColumns=True).select(
        "locationabbr", "year", *measures
    )
