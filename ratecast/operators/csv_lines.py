"""Parsing and validation of CSV files stored as rows of ``file_id``, ``line_no`` and ``line_text``.

Lines are processed in their existing partitions and headers are broadcast to them where possible,
so a very large file does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from ratecast.functions import csv_text
from ratecast.functions.columns import evaluate_once
from ratecast.operators.cleaning import is_clean
from ratecast.operators.lookups import lookup
from ratecast.settings import OBSERVED_YEARS, YearRange

REQUIRED_COLUMNS = ("year", "locationabbr", "data_value", "stratification1")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its lower-case column ``names``."""
    return lines.filter("line_no = 1").select(
        "file_id", csv_text.column_names(col("line_text")).alias("names")
    )


def parse_lines(
    lines: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    key: str = "file_id",
    header_bytes: int | None = None,
) -> DataFrame:
    """Parse each line into a ``record`` struct of string ``columns``, located by name in its file's header.

    Empty and missing fields become null and extra fields are ignored. ``headers`` has one row per ``key``
    with the column ``names``; its other columns are included in the output, along with each line's
    ``field_count``. ``header_bytes`` is the size of ``headers``, if already known.
    """
    positions = array(
        *(csv_text.header_index(col("names"), column) for column in columns)
    )
    header_positions = headers.withColumn("positions", positions).drop("names")
    joined = lookup(lines, header_positions, [key], table_bytes=header_bytes)
    passthrough_columns = [name for name in joined.columns if name != "positions"]
    extracted = joined.withColumn(
        "fields", csv_text.split_fields(col("line_text"))
    ).selectExpr(
        *passthrough_columns,
        "size(fields) AS field_count",
        *(f"get(fields, positions[{n}]) AS field{n}" for n in range(len(columns))),
    )
    record = struct(
        *(
            csv_text.unquote_field(col(f"field{n}")).alias(name)
            for n, name in enumerate(columns)
        )
    )
    return extracted.select(
        *passthrough_columns, "field_count", evaluate_once(record.alias("record"))
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its non-null values."""
    line = col("line_text")
    columns = lines.filter("line_no = 1").select(
        "file_id",
        posexplode(csv_text.parse_header(line)).alias("position", "column_name"),
    )
    column_stats = (
        lines.filter("line_no > 1")
        .select(
            "file_id",
            posexplode(csv_text.split_fields(line)).alias("position", "field"),
        )
        .withColumn("value", csv_text.unquote_field(col("field")))
        .groupBy("file_id", "position")
        .agg(
            F.max(csv_text.type_rank(col("value"))).alias("widest"),
            count("value").alias("filled"),
        )
    )
    return columns.join(column_stats, ["file_id", "position"], "left").select(
        "file_id",
        (col("position") + 1).alias("ordinal"),
        "column_name",
        csv_text.type_name_from_rank(col("widest")).alias("inferred_type"),
        coalesce("filled", lit(0)).alias("filled"),
    )


def validate_files(lines: DataFrame, years: YearRange = OBSERVED_YEARS) -> DataFrame:
    """Report each file's missing required columns and its counts of empty, short, long and clean lines."""
    missing_columns = array_except(lit(list(REQUIRED_COLUMNS)), "names")
    headers = extract_file_headers(lines).withColumns(
        {"missing_columns": array_join(missing_columns, ","), "width": size("names")}
    )
    parsed = parse_lines(lines, headers, ["year", "data_value"]).select("*", "record.*")
    is_record = "line_no > 1 AND line_text != ''"
    return parsed.groupBy("file_id", "missing_columns").agg(
        expr("count_if(line_no > 1 AND line_text = '') AS empty_lines"),
        expr(f"count_if({is_record}) AS records"),
        expr(f"count_if({is_record} AND field_count < width) AS short_records"),
        expr(f"count_if({is_record} AND field_count > width) AS long_records"),
        count_if(is_clean(parsed, years)).alias("clean_rows"),
    )


def build_line_checksum_aggs() -> list[Column]:
    """Build partial checksum aggregates over any subset of a file's lines, to be merged by ``fingerprint``.

    Each line is hashed together with its line number, so the hashes can be combined in any order and
    on any executor. Two 64-bit hashes and the line count make the collision probability negligible.
    """
    return [
        count("*").alias("lines"),
        bit_xor(xxhash64("line_no", "line_text")).alias("first_hash"),
        bit_xor(xxhash64("line_text", "line_no")).alias("second_hash"),
    ]


def fingerprint() -> Column:
    """Aggregate a file's ``build_line_checksum_aggs`` results into an order-sensitive content fingerprint string."""
    return format_string(
        "%d-%x-%x", F.sum("lines"), bit_xor("first_hash"), bit_xor("second_hash")
    )
