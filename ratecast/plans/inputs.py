"""Shared input loaders and path helpers for queries on the mortality rates table."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecast.functions.columns import all_not_null
from ratecast.operators.cleaning import clean
from ratecast.operators.series import (
    aggregate_national_points,
    aggregate_yearly_points,
    build_yearly_series,
)
from ratecast.settings import OVERALL_STRATUM
from ratecast.sources.csv_folder import write_csv_files
from ratecast.sources.tables import read_table
from ratecast.sources.workspace import new_scratch_path, scratch_folder


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mortality rates table and return its cleaned rows."""
    return clean(read_table(spark, data_dir, "mortality_rates"))


def load_overall_stratum_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned rows of the overall stratum, which covers a county's entire population."""
    return clean_rows(spark, data_dir).filter(col("stratification1") == OVERALL_STRATUM)


def load_yearly_series(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Load the yearly series grouped by ``keys``, excluding rows with a null key."""
    return build_yearly_series(
        clean_rows(spark, data_dir).filter(all_not_null(keys)), keys
    )


def load_yearly_points(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Load the yearly mean rates grouped by ``keys``, excluding rows with a null key."""
    return aggregate_yearly_points(
        clean_rows(spark, data_dir).filter(all_not_null(keys)), keys
    )


def load_national_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly mean rates across all cleaned rows."""
    return aggregate_national_points(clean_rows(spark, data_dir))


@contextmanager
def restored_csv_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore the archived CSV extracts as their original files in a temporary directory and yield its path."""
    with scratch_folder(spark, "extracts") as temp_dir:
        write_csv_files(
            read_table(spark, data_dir, "rate_csv_lines"), f"{temp_dir}/files"
        )
        yield f"{temp_dir}/files"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path in the shared workspace."""
    return out_dir or new_scratch_path(spark, "outputs")
