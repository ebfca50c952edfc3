"""Validate CSV extracts and load them into one typed table, quarantining rejected rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number
from pyspark.sql.types import StructType

from ratecast.functions.numbers import to_bigint, to_double
from ratecast.operators.cleaning import clean, get_rejection_reason
from ratecast.operators.csv_lines import infer_file_schemas, validate_files
from ratecast.operators.profiling import with_inferred_types
from ratecast.settings import OBSERVED_YEARS, YearRange
from ratecast.sources.csv_folder import list_files, numbered_lines, read_csv_lines
from ratecast.sources.sinks import publish_tables
from ratecast.sources.tables import SCHEMAS
from ratecast.sources.workspace import staged

# The predefined queries look up the table by this name when run against the output directory.
RATES_TABLE = "mortality_rates.parquet"
LOADED_COLUMNS = (
    "year",
    "locationabbr",
    "data_value",
    "stratification1",
    "topic",
    "locationid",
)
OBSERVATION_SCHEMA = (
    "file_id bigint, year int, locationabbr string, data_value double, stratification1 string, "
    "topic string, locationid bigint"
)


def check_csv_files(
    spark: SparkSession, data_path: str, out_dir: str, years: YearRange = OBSERVED_YEARS
) -> dict[str, DataFrame]:
    """Run pre-load checks on each file and write the ``paths``, ``validation`` and ``schemas`` tables."""
    with numbered_lines(spark, data_path) as lines:
        checks = {
            "validation": validate_files(lines, years),
            "schemas": infer_file_schemas(lines),
        }
        return publish_tables(
            {"paths": list_files(spark, data_path), **checks}, out_dir
        )


def typed_observations(
    lines: DataFrame, years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Return the valid records from ``read_csv_lines`` in ``OBSERVATION_SCHEMA``. Malformed county ids become null."""
    return clean(lines.select("file_id", "record.*"), years).withColumn(
        "locationid", to_bigint(col("locationid"))
    )


def load_csv_files(
    spark: SparkSession, data_path: str, out_dir: str, years: YearRange = OBSERVED_YEARS
) -> dict[str, DataFrame]:
    """Overwrite the ``observations`` and ``quarantine`` tables in ``out_dir`` and return them by name.

    Every non-blank line after a header is written to one of them. The quarantine table keeps the raw
    line along with its source file, year, value and rejection reason.
    """
    lines = read_csv_lines(spark, data_path, LOADED_COLUMNS)
    return _parse_and_publish(
        lines, "observations", partial(typed_observations, years=years), out_dir, years
    )


def load_all_columns(
    spark: SparkSession, data_path: str, out_dir: str, years: YearRange = OBSERVED_YEARS
) -> dict[str, DataFrame]:
    """Like ``load_csv_files``, but write ``RATES_TABLE`` with the declared rate columns plus any extra columns.

    Values that don't fit their column's declared type become null. Each extra column gets the narrowest
    type that fits its valid rows; one named ``file_id`` is prefixed with underscores to avoid a collision.
    """
    declared_schema = StructType.fromDDL(SCHEMAS["mortality_rates"])
    parsers = {"bigint": to_bigint, "double": to_double}
    declared_types = {
        field.name: field.dataType.simpleString() for field in declared_schema
    }
    numeric_casts = {
        name: parsers[dtype](col(name))
        for name, dtype in declared_types.items()
        if dtype in parsers
    }

    def apply_schema(lines: DataFrame) -> DataFrame:
        col_names = lines.schema["record"].dataType.names
        file_id_alias = "file_id"
        while file_id_alias in col_names:
            file_id_alias = f"_{file_id_alias}"
        col_names = [file_id_alias if name == "file_id" else name for name in col_names]
        clean_df = clean(
            lines.select("file_id", "record.*").toDF("file_id", *col_names), years
        ).withColumns(numeric_casts)
        return with_inferred_types(
            clean_df, [name for name in col_names if name not in declared_types]
        )

    lines = read_csv_lines(
        spark, data_path, declared_schema.names, further_columns=True
    )
    return _parse_and_publish(lines, RATES_TABLE, apply_schema, out_dir, years)


def _parse_and_publish(
    lines: DataFrame,
    table_name: str,
    apply_schema: Callable[[DataFrame], DataFrame],
    out_dir: str,
    years: YearRange,
) -> dict[str, DataFrame]:
    """Parse the lines once, then publish the valid rows, typed by ``apply_schema``, and the quarantine table."""
    input_df = lines.select("*", "record.year", "record.data_value")
    validated_df = input_df.withColumn(
        "reason", get_rejection_reason(input_df, years)
    ).drop("year", "data_value")
    with staged(
        validated_df.withColumn(
            "line_text", expr("IF(reason IS NULL, NULL, line_text)")
        )
    ) as parsed_df:
        rejected_df = parsed_df.filter("reason IS NOT NULL")
        row_num = row_number().over(
            Window.partitionBy("source_file").orderBy("line_text")
        )
        duplicate_headers_df = (
            rejected_df.filter("is_header")
            .withColumn("copy_no", row_num)
            .filter("copy_no > 1")
        )
        columns = [
            "file_id",
            "source_file",
            "line_text",
            "record.year",
            "record.data_value",
            "reason",
        ]
        quarantine_df = (
            rejected_df.filter("NOT is_header")
            .select(*columns)
            .union(duplicate_headers_df.select(*columns))
        )
        return publish_tables(
            {
                table_name: apply_schema(parsed_df.filter("reason IS NULL")),
                "quarantine": quarantine_df,
            },
            out_dir,
        )
