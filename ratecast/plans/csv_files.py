"""Validation and ingestion of the source CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ratecast.jobs.csv_load import RATES_TABLE, load_all_columns, load_csv_files
from ratecast.jobs.incremental_load import IncrementalTotalsStore
from ratecast.operators import csv_lines
from ratecast.plans.inputs import resolve_output_dir, restored_csv_files
from ratecast.sources.csv_folder import write_csv_files
from ratecast.sources.folders import glob_paths
from ratecast.sources.tables import SCHEMAS, read_table
from ratecast.sources.workspace import scratch_folder


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, revealing where one invalid value turns a numeric column into a string."""
    return csv_lines.infer_file_schemas(read_table(spark, data_dir, "rate_csv_lines"))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing columns, malformed lines and valid rows, for review before loading."""
    return csv_lines.validate_files(read_table(spark, data_dir, "rate_csv_lines"))


def csv_load_and_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load files of all layouts into one typed table and quarantine the rejected records."""
    with restored_csv_files(spark, data_dir) as files:
        return load_csv_files(spark, files, resolve_output_dir(spark, out_dir))[
            "observations"
        ]


def csv_load_all_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all columns from files of all layouts into a table that other queries can use as ``mortality_rates``."""
    with restored_csv_files(spark, data_dir) as files:
        rates_df = load_all_columns(spark, files, resolve_output_dir(spark, out_dir))[
            RATES_TABLE
        ]
    return rates_df.select(
        "file_id", *StructType.fromDDL(SCHEMAS["mortality_rates"]).names
    )


def incremental_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build totals per state and year by simulating incremental production loads, counting each file once.

    The first run loads the earlier files. The second scans the whole archive and loads only new
    files. The third repeats the second to simulate a scheduler retry, which must be idempotent.
    """
    lines_df = read_table(spark, data_dir, "rate_csv_lines")
    totals_store = IncrementalTotalsStore(spark, resolve_output_dir(spark, out_dir))
    min_file_id, max_file_id = (
        bound or 0 for bound in lines_df.agg(F.min("file_id"), F.max("file_id")).first()
    )
    batched_lines_df = lines_df.withColumn(
        "early", col("file_id") <= (min_file_id + max_file_id) // 2
    )
    with scratch_folder(spark, "extracts") as temp_dir:
        archive_dir = f"{temp_dir}/files"
        write_csv_files(batched_lines_df, archive_dir, grouped_by=["early"])
        for input_dir in (
            *glob_paths(spark, f"{archive_dir}/early=true"),
            archive_dir,
            archive_dir,
        ):
            totals_store.load_folder(input_dir)
    return totals_store.rates()
