"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "mortality_rates": (
        "year string, locationabbr string, data_value string, stratification1 string, "
        "stratificationcategory1 string, topic string, locationid bigint, locationdesc string, "
        "data_value_unit string, data_value_footnote string, confidence_limit_low double, "
        "confidence_limit_high double, longitude double, latitude double"
    ),
    "rate_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "rate_revisions": (
        "revision_id bigint, published_at timestamp_ntz, received_at timestamp_ntz, change_type string, "
        "year string, locationabbr string, data_value string, stratification1 string, topic string, "
        "locationid bigint"
    ),
    "county_population": "locationid bigint, year int, stratification1 string, population bigint",
    "counties": "locationid bigint, locationabbr string, locationdesc string, longitude double, latitude double",
    "forecast_requests": "request_id bigint, locationabbr string, model string, start_year int, end_year int",
    "state_codes": "locationabbr string, state_name string, region_name string",
}
# The key columns of a county series.
SERIES_SCHEMA = "locationid bigint, topic string, stratification1 string"


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path: a Parquet file or directory named ``<name>.parquet``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job.

    Only ``mortality_rates`` may be stored with different types, as happens after a CSV load, so it is cast on read.
    """
    if name == "mortality_rates":
        return spark.read.parquet(get_table_path(data_dir, name)).to(
            StructType.fromDDL(SCHEMAS[name])
        )
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
