"""Run the end-to-end forecast and exploration jobs on the stored tables."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit

from ratecast.jobs import outputs
from ratecast.jobs.exploration import digest, run_exploration
from ratecast.jobs.forecast import read_forecast, run_forecast
from ratecast.plans.inputs import resolve_output_dir, restored_csv_files
from ratecast.sources.tables import get_table_path


def forecast_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the forecast job on the CSV extracts and read back its outputs."""
    out_dir = resolve_output_dir(spark, out_dir)
    with restored_csv_files(spark, data_dir) as csv_dir:
        run_forecast(spark, csv_dir, out_dir)
    return read_forecast(spark, out_dir)


def forecast_job_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the forecast job and return its summary with the margins of the forecast bands it wrote.

    The result is empty if there are fewer than three observed years.
    """
    with restored_csv_files(spark, data_dir) as csv_dir:
        summary = run_forecast(spark, csv_dir, resolve_output_dir(spark, out_dir))
    linear_df, forest_df = (
        output.read(spark, summary.out_dir).selectExpr(
            f"upper - pred AS {model}_margin"
        )
        for model, output in (
            ("linear", outputs.LINEAR_FORECAST),
            ("forest", outputs.FOREST_FORECAST),
        )
    )
    margins_df = linear_df.unionByName(forest_df, allowMissingColumns=True)
    max_margins_df = margins_df.agg(
        *(F.max(name).alias(name) for name in margins_df.columns)
    )
    summary_struct = from_json(
        lit(json.dumps(asdict(summary))), outputs.EVALUATION.columns
    )
    summary_df = (
        max_margins_df.withColumn("returned", summary_struct)
        .select("*", "returned.*")
        .filter("poly2_coeffs IS NOT NULL")
    )
    metric_exprs = [
        f"{field} AS {name}" for name, field in outputs.EVALUATION_COLUMNS.items()
    ]
    linear_exprs = [expr for expr in metric_exprs if expr.startswith("linear")]
    return summary_df.selectExpr(
        *linear_exprs,
        "linear_margin",
        *metric_exprs[len(linear_exprs) :],
        "forest_margin",
    )


def forecast_job_rerun(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_year: int = 2025,
    end_year: int = 2035,
) -> DataFrame:
    """Simulate failure recovery: do a partial default run, then rerun in the same directory with a different horizon."""
    out_dir = resolve_output_dir(spark, out_dir)
    data_path = get_table_path(data_dir, "mortality_rates")
    partial_outputs = [outputs.NATIONAL_RATES, outputs.LINEAR_FORECAST]
    run_forecast(spark, data_path, out_dir, data_format="parquet", only=partial_outputs)
    run_forecast(spark, data_path, out_dir, start_year, end_year, data_format="parquet")
    return read_forecast(spark, out_dir)


def exploration_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exploration report for the CSV extracts and return its summary metrics."""
    with restored_csv_files(spark, data_dir) as csv_dir:
        return digest(
            run_exploration(spark, csv_dir, resolve_output_dir(spark, out_dir))
        )
