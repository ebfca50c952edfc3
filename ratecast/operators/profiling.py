"""Data profiling for tables of any schema. Each profile covers all columns and scans each column once."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    isnan,
    lit,
    shiftrightunsigned,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from ratecast.functions import csv_text, numbers
from ratecast.functions.columns import evaluate_once, named

# Aggregating many more columns at once generates code too large for the JVM to compile.
COLUMNS_PER_AGGREGATE = 2


def _aggregate_per_column(
    frame: DataFrame, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all columns' metrics in one aggregation, then unpivot them to one row per column."""
    structs = [
        struct(lit(name).alias("column_name"), *aggregates)
        for name, aggregates in metrics.items()
    ]
    return frame.agg(array(*structs).alias("columns")).select(inline("columns"))


def describe_schema(frame: DataFrame) -> DataFrame:
    """Return the declared schema as rows of ``ordinal``, ``column_name``, ``data_type`` and ``nullable``."""
    fields = {
        "ordinal": pa.array(range(1, len(frame.schema) + 1), pa.int32()),
        "column_name": frame.columns,
        "data_type": [field.dataType.simpleString() for field in frame.schema],
        "nullable": [field.nullable for field in frame.schema],
    }
    return frame.sparkSession.createDataFrame(pa.table(fields)).coalesce(1)


def infer_schema(raw_df: DataFrame) -> DataFrame:
    """Return the narrowest compatible type and the non-null count for each column of an all-string DataFrame."""
    metrics = {
        name: [
            lit(ordinal).alias("ordinal"),
            F.max(csv_text.type_rank(named(name))).alias("widest"),
            count(named(name)).alias("filled"),
        ]
        for ordinal, name in enumerate(raw_df.columns, start=1)
    }
    inferred_type = csv_text.type_name_from_rank(col("widest")).alias("inferred_type")
    return _aggregate_per_column(raw_df, metrics).select(
        "ordinal", "column_name", inferred_type, "filled"
    )


def with_inferred_types(
    frame: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast string ``columns`` (all by default) to their narrowest compatible types. Inference takes one scan."""
    columns = frame.columns if columns is None else columns
    if not columns:
        return frame
    inferred_types = dict(
        infer_schema(frame.select(*map(named, columns)))
        .select("column_name", "inferred_type")
        .collect()
    )
    return frame.select(
        *(
            named(name).cast(inferred_types.get(name, dtype)).alias(name)
            for name, dtype in frame.dtypes
        )
    )


def summary_statistics(frame: DataFrame) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min and max. Each task shuffles a single row.

    Numeric metrics cover only finite values, including numeric strings, so a single NaN or
    unparseable value doesn't invalidate them. String columns also get their min and max in
    code point order. Columns are scanned in small batches, which suits columnar formats.
    """
    column_batches = (
        frame.select(*map(named, names))
        for names in batched(frame.columns, COLUMNS_PER_AGGREGATE)
    )
    return reduce(DataFrame.union, map(_compute_column_statistics, column_batches))


def _compute_column_statistics(frame: DataFrame) -> DataFrame:
    value_cols, numeric_cols, metrics = [], [], {}
    for i, field in enumerate(frame.schema):
        value_cols.append(named(field.name).alias(f"value{i}"))
        numeric_cols.append(_to_finite_double(field).alias(f"number{i}"))
        is_string = isinstance(field.dataType, StringType)
        aggregates = [
            f"count(value{i}) AS filled",
            f"count(number{i}) AS number_count",
            f"avg(number{i}) AS mean",
            f"stddev_samp(number{i}) AS stddev",
            *(f"{func}(number{i}) AS {func}_number" for func in ("min", "max")),
            *(
                f"{f'{func}(value{i})' if is_string else 'string(NULL)'} AS {func}_text"
                for func in ("min", "max")
            ),
        ]
        metrics[field.name] = list(map(expr, aggregates))
    return _aggregate_per_column(
        frame.select(*value_cols, evaluate_once(*numeric_cols)), metrics
    )


def _to_finite_double(field: StructField) -> Column:
    """Cast finite numbers and numeric strings to double, and anything else to null."""
    column = named(field.name)
    if isinstance(field.dataType, StringType):
        return numbers.to_finite_double(column)
    is_numeric = isinstance(field.dataType, NumericType)
    return (when(numbers.is_finite(column), column) if is_numeric else lit(None)).cast(
        "double"
    )


def is_missing(field: StructField) -> Column:
    """Check whether a value is null, NaN or the string NaN. Empty strings and markers such as ``~`` are not missing."""
    column = named(field.name)
    if isinstance(field.dataType, StringType):
        may_be_nan = (column < "!") | column.startswith("N") | column.startswith("n")
        return column.isNull() | (
            may_be_nan & numbers.matches_pattern(column, numbers.NAN_PATTERN)
        )
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return column.isNull() | isnan(column)
    return column.isNull()


def count_missing_values(
    frame: DataFrame, scopes: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count missing values per column. ``scopes`` maps the name of each count to its row filter."""
    scopes = scopes or {"missing": lit(True)}
    missing_sums = [
        F.sum(is_missing(field).cast("int")).alias(f"missing{index}")
        for index, field in enumerate(frame.schema)
    ]
    by_scope = frame.groupBy(
        *(condition.alias(scope) for scope, condition in scopes.items())
    ).agg(*missing_sums)
    counts = {
        name: [
            expr(f"coalesce(sum(missing{index}) FILTER (WHERE {scope}), 0) AS {scope}")
            for scope in scopes
        ]
        for index, name in enumerate(frame.columns)
    }
    return _aggregate_per_column(by_scope, counts)


def estimate_distinct_counts(frame: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate the distinct count per column: exact up to ``2 ** log2_entries``, with about 1% error beyond that.

    A theta sketch retains the smallest hashes, so the estimate is independent of row order and
    duplicates. Values are hashed beforehand because the sketch would ignore empty strings.
    """
    hashes, metrics = [], {}
    for name in frame.columns:
        column = named(name)
        hashes.append(when(column.isNotNull(), xxhash64(column)).alias(name))
        estimate = theta_sketch_estimate(theta_sketch_agg(column, log2_entries))
        metrics[name] = [
            count(column).alias("filled"),
            estimate.alias("distinct_estimate"),
        ]
    return _aggregate_per_column(frame.select(evaluate_once(*hashes)), metrics)


def _all_columns_sort_order(frame: DataFrame) -> list[Column]:
    return [named(name).asc_nulls_last() for name in frame.columns]


def get_first_rows(frame: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows, sorted by all columns for determinism. Each task emits only its local top rows."""
    return frame.orderBy(*_all_columns_sort_order(frame)).limit(num_rows)


def build_preview(frame: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the result of ``get_first_rows`` with its row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*_all_columns_sort_order(frame)))
    return get_first_rows(frame, num_rows).select(row_number.alias("place"), "*")


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Sample each clean row of a Parquet table with probability ``fraction``.

    The hash includes the file name and row index. Unlike ``DataFrame.sample``, the result doesn't
    depend on how the files are partitioned; unlike a hash of the content alone, it samples
    duplicate rows independently.
    """
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.row_index", "year", "data_value"
    )
    return df.filter(shiftrightunsigned(row_hash, 11) < int(fraction * 2**53))


def compare_sample(df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return the total row count, sample size and sample mean per year."""
    sample_stats = sample_df.groupBy("year").agg(
        count("*").alias("sample_rows"), avg("data_value").alias("sample_rate")
    )
    total_counts = df.groupBy("year").agg(count("*").alias("row_count"))
    return total_counts.join(sample_stats, "year", "left").fillna(0, ["sample_rows"])
