"""Helpers for building small DataFrames and comparing results."""

import io
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from ratecast.sources.tables import SCHEMAS, get_table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from a DDL schema and tuple or dict rows. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows, as accepted by ``create_arrow_table``."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, result.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-8, atol: float = 1e-5
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Tolerances apply only to doubles."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in double_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in double_columns:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol, atol, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], f"{len(mismatches)} values of {name} differ"


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    """Write text files at paths relative to ``base_dir``, preserving line endings, and return the directory."""
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of an output directory, which must contain exactly one part file."""
    (part_file,) = output_dir.glob("part-*")
    return part_file.read_text().splitlines()


def physical_plan(result: DataFrame) -> str:
    """Return the formatted ``explain`` output for a DataFrame."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def measure_shuffle_row_counts(dfs: Iterable[DataFrame]) -> list[int]:
    """Re-execute the DataFrames and return the row count of each shuffle, to three significant digits."""
    counts = []
    for df in dfs:
        rerun_df = df.select("*")
        rerun_df.collect()
        counts += re.findall(
            r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)\)",
            physical_plan(rerun_df),
        )
    return [round(float(count)) for count in counts]


@contextmanager
def computed_frames() -> Iterator[list[DataFrame]]:
    """Yield a list that records every DataFrame written, checkpointed or collected within the context."""
    recorded_dfs = []

    def record_calls(method):
        return lambda df, *args: recorded_dfs.append(df) or method(df, *args)

    methods = {
        name: record_calls(getattr(ClassicFrame, name))
        for name in ("checkpoint", "collect")
    }
    with patch.multiple(
        ClassicFrame, write=property(record_calls(ClassicFrame.write.fget)), **methods
    ):
        yield recorded_dfs


class Stopped(Exception):
    """Raised to simulate a job crash."""


def stop(*_args, **_options):
    """Raise ``Stopped``. Patch this over a function to simulate a crash at that point."""
    raise Stopped


def make_failing_method(target, method):
    """Wrap ``method`` so that it simulates a crash when called on ``target``."""
    return lambda instance, *args: (
        stop() if instance is target else method(instance, *args)
    )
