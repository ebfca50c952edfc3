"""Exploratory analysis job: profile a directory of CSV files before modelling."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, lit, row_number

from ratecast.functions.columns import weighted_mean
from ratecast.operators import profiling
from ratecast.operators.averages import compute_group_means, rank_by_avg_rate
from ratecast.operators.cleaning import clean
from ratecast.operators.csv_lines import REQUIRED_COLUMNS
from ratecast.session import run_concurrently
from ratecast.settings import OBSERVED_YEARS, YearRange
from ratecast.sources.csv_folder import read_csv_folder
from ratecast.sources.sinks import publish_tables
from ratecast.sources.workspace import checkpoint, staged

TOP_STATES = 10


def run_exploration(
    spark: SparkSession, data_path: str, out_dir: str, years: YearRange = OBSERVED_YEARS
) -> dict[str, DataFrame]:
    """Write each section of the report as a table, and return the sections by name. The files are parsed once."""
    parsed_df = read_csv_folder(spark, data_path)
    missing_columns = {
        name: lit(None).cast("string")
        for name in REQUIRED_COLUMNS
        if name not in parsed_df.columns
    }

    def publish_sections(
        build_sections: Callable[[DataFrame], dict[str, DataFrame]], df: DataFrame
    ) -> dict[str, DataFrame]:
        return publish_tables(build_sections(df), out_dir)

    with staged(parsed_df.withColumns(missing_columns)) as raw:
        rows = clean(raw, years)
        tasks = [
            (_profile_raw_data, raw),
            (_profile_clean_data, rows),
            (_build_chart_tables, rows),
        ]
        results = run_concurrently(
            spark, [partial(publish_sections, *task) for task in tasks]
        )
    return {
        name: section_df
        for sections in results
        for name, section_df in sections.items()
    }


def _profile_raw_data(raw: DataFrame) -> dict[str, DataFrame]:
    """Return the inferred schema, summary statistics and a preview of the raw data."""
    return {
        "schema": profiling.infer_schema(raw),
        "statistics": profiling.summary_statistics(raw),
        "raw_preview": profiling.get_first_rows(raw),
    }


def _profile_clean_data(rows: DataFrame) -> dict[str, DataFrame]:
    """Return a preview of the cleaned data and missing-value counts over all of its rows."""
    return {
        "clean_preview": profiling.get_first_rows(rows),
        "missing": profiling.count_missing_values(rows),
    }


def _build_chart_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """Compute mean rates by year, state and stratum from one shared aggregation, each ranked in plot order."""
    group_means_df = checkpoint(
        compute_group_means(rows, ["year", "locationabbr", "stratification1"])
    )

    def roll_up_by(key: str) -> DataFrame:
        return group_means_df.groupBy(key).agg(
            weighted_mean("avg_rate", "row_count").alias("avg_rate")
        )

    return {
        "years": roll_up_by("year").withColumn(
            "place", row_number().over(Window.orderBy("year"))
        ),
        "top_states": rank_by_avg_rate(
            roll_up_by("locationabbr"), "locationabbr", TOP_STATES
        ),
        "strata": rank_by_avg_rate(roll_up_by("stratification1"), "stratification1"),
    }


def digest(report: dict[str, DataFrame]) -> DataFrame:
    """Combine the report's key metrics into one table of ``section``, ``place``, ``label`` and ``amount``."""
    position = array_position(lit(list(REQUIRED_COLUMNS)), col("column_name")).cast(
        "int"
    )
    missing_df = report["missing"].withColumn("place", position).filter("place > 0")
    summary_df = (
        missing_df.selectExpr(
            "'missing'", "place", "column_name", "CAST(missing AS DOUBLE)"
        )
        .union(
            report["years"].selectExpr(
                "'year'", "place", "CAST(year AS STRING)", "avg_rate"
            )
        )
        .union(
            report["top_states"].selectExpr(
                "'top_state'", "place", "locationabbr", "avg_rate"
            )
        )
        .union(
            report["strata"].selectExpr(
                "'stratum'", "place", "stratification1", "avg_rate"
            )
        )
    )
    return summary_df.toDF("section", "place", "label", "amount")
