"""Read and write directories of CSV files whose headers differ from file to file.

Spark's CSV reader applies one file's header to all files, which silently misaligns columns. These
readers parse each file against its own header, in a single scan regardless of the number of schemas.
Large files are split across tasks as usual. Lines are parsed by ``operators.csv_lines``.

Files under a ``file_id=<n>`` directory are the part files, in path order, of the logical file with
that ID, and each repeats the header. Any other file uses a hash of its path as its ID.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lpad,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    row_number,
    xxhash64,
)

from ratecast.functions import csv_text
from ratecast.operators.csv_lines import parse_lines
from ratecast.operators.lookups import lookup
from ratecast.sources.workspace import checkpoint, staged

FEWEST_LINES_PER_PART = 10_000
MOST_LINES_PER_PART = 1_000_000
# Maximum number of file paths passed to a single read.
MAX_FILES_PER_BATCH = 10_000
# Data source used to list files. It only opens them if the ``content`` column is selected.
LISTING_FORMAT = "binaryFile"
LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def _file_id(path_col: str) -> Column:
    return coalesce(
        regexp_extract(path_col, r".*/file_id=(-?\d+)/", 1).try_cast("bigint"),
        xxhash64(path_col),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``file_id`` and ``source_file`` of a directory's files without opening them."""
    files_df = spark.read.format(LISTING_FORMAT).load(path, recursiveFileLookup=True)
    return files_df.select(
        _file_id("_metadata.file_path").alias("file_id"),
        col("path").alias("source_file"),
    )


def collect_escaped_paths(paths: DataFrame) -> list[str]:
    """Collect a small single-column DataFrame of paths to the driver, escaping glob characters."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for (path,) in paths.collect()]


def _read_lines_with_source(
    spark: SparkSession, paths: str | list[str], condition: str = "true"
) -> DataFrame:
    """Read the lines matching ``condition``, with their ``source_file`` and input split offset."""
    text_df = spark.read.text(paths, recursiveFileLookup=True).filter(condition)
    return text_df.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def _read_first_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the first non-empty line of each file, using one task per file that stops after that line.

    Spark plans ``limit`` as a ``LocalLimit`` under a ``GlobalLimit``. Only the local limit is needed,
    and the DataFrame API doesn't expose it. The scan configuration is isolated in a cloned session.
    """
    scan_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), _TASK_PER_FILE_CONF
    )
    local_limit_plan = (
        _read_lines_with_source(scan_session, paths, "value != ''")
        .limit(1)
        ._jdf.logicalPlan()
        .child()
    )
    lines_df = DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit_plan
        ),
        spark,
    )
    return lines_df.filter("split_start = 0")


def read_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return the ``source_file``, ``file_id``, ``header`` and column ``names`` of each file."""
    headers_df = (
        _read_first_lines(spark, paths)
        .selectExpr("source_file", "line_text AS header")
        .hint("rebalance")
    )
    derived_cols = {
        "file_id": _file_id("source_file"),
        "names": csv_text.column_names(col("header")),
    }
    return checkpoint(headers_df.withColumns(derived_cols))


def _collect_column_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, ordered by their earliest position."""
    names_df = headers_df.select(posexplode("names").alias("position", "name")).filter(
        "name != ''"
    )
    positions_df = names_df.groupBy("name").agg(F.min("position").alias("position"))
    return [
        name for _, name in sorted(positions_df.select("position", "name").collect())
    ]


def read_csv_lines(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str],
    further_columns: bool = False,
) -> DataFrame:
    """Read each non-empty line as ``file_id``, ``source_file``, ``line_text``, ``record`` and ``is_header``.

    ``record`` contains ``columns``, plus all other columns found in any header if ``further_columns`` is
    set. Column matching is case-insensitive. ``is_header`` is also true for repeated header lines.
    """
    headers_df = read_headers(spark, paths)
    if further_columns:
        columns = list(dict.fromkeys([*columns, *_collect_column_names(headers_df)]))
    lines_df = parse_lines(
        _read_lines_with_source(spark, paths, "value != ''"),
        headers_df,
        columns,
        key="source_file",
    )
    return lines_df.selectExpr(
        "file_id",
        "source_file",
        "line_text",
        "record",
        "line_text = header AS is_header",
    )


def read_csv_folder(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV file or directory tree as string ``columns`` (default: all columns found in any file)."""
    lines_df = read_csv_lines(
        spark, path, columns or (), further_columns=columns is None
    )
    return lines_df.filter("NOT is_header").select("record.*")


@contextmanager
def numbered_lines(spark: SparkSession, paths: str | list[str]) -> Iterator[DataFrame]:
    """Yield files or directories as ``file_id``, ``line_no`` and ``line_text`` rows, valid within the context.

    A line number is the line's position in its input split plus the line count of the preceding splits,
    so no task has to read a whole file.
    """
    raw_lines_df = _read_lines_with_source(spark, paths)
    file_window = Window.partitionBy("file_id").orderBy("source_file", "split_start")
    has_repeated_header = (col("split_start") == 0) & (
        row_number().over(file_window) > 1
    )
    with staged(
        raw_lines_df.withColumn("read_order", monotonically_increasing_id())
    ) as lines_df:
        splits_df = (
            lines_df.groupBy("source_file", "split_start")
            .agg(
                F.min("read_order").alias("first_read"),
                F.max("read_order").alias("last_read"),
            )
            .withColumn("file_id", _file_id("source_file"))
            .withColumn(
                "first_read", col("first_read") + has_repeated_header.cast("int")
            )
            .withColumn(
                "last_line_no",
                F.sum(expr("last_read - first_read + 1")).over(file_window),
            )
        )
        yield (
            lookup(lines_df, checkpoint(splits_df), ["source_file", "split_start"])
            .filter("read_order >= first_read")
            .selectExpr(
                "file_id",
                "last_line_no - (last_read - read_order) AS line_no",
                "line_text",
            )
        )


def write_csv_files(
    lines_df: DataFrame,
    path: str,
    lines_per_part: int | None = None,
    grouped_by: Sequence[str] = (),
) -> None:
    """Write numbered lines as CSV files under a new directory; the inverse of ``numbered_lines``.

    Large files are split into part files so that no task writes more than ``lines_per_part`` data lines of
    a file (default: based on the line count per core). The output is partitioned by the ``grouped_by`` columns.
    """
    if lines_per_part is None:
        lines_per_core = (
            lines_df.count() // lines_df.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_part = min(
            max(lines_per_core, FEWEST_LINES_PER_PART), MOST_LINES_PER_PART
        )
    part_index = expr(f"greatest(line_no - 2, 0) div {lines_per_part}")
    body_df = lines_df.filter("line_no > 1").withColumn("part", part_index)
    headers_df = (
        lines_df.filter("line_no = 1")
        .join(
            lines_df.groupBy("file_id").agg(F.max(part_index).alias("last_part")),
            "file_id",
        )
        .selectExpr("* EXCEPT (last_part)", "explode(sequence(0L, last_part)) AS part")
    )
    partition_cols = [*grouped_by, "file_id", "part"]
    (
        headers_df.unionByName(body_df)
        .withColumn("part", lpad(col("part").cast("string"), 9, "0"))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(path)
    )
