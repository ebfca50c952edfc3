"""Output sinks. Each output is a named subdirectory of the output directory and is fully overwritten."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratecast.session import run_concurrently

log = logging.getLogger(__name__)

# RFC 4180 with a header, and no trimming: 'BR ' and 'BR' are different codes.
_CSV_FORMAT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that never occurs in the data, so an empty field reads as null and "" as an empty string.
_CSV_READ_OPTIONS = {"multiLine": True, "nullValue": "\0null\0"}


@dataclass(frozen=True)
class CsvOutput:
    """A CSV output with a header row.

    ``columns`` is a DDL schema whose field names form the header; DataFrames use the lowercase names.
    ``order_by`` produces a single sorted file, so use it only for small, bounded results.
    """

    name: str
    columns: str
    order_by: tuple[str, ...] = ()

    def write(self, frame: DataFrame, out_dir: str) -> None:
        """Overwrite the output with the rows of ``frame``."""
        if self.order_by:
            frame = frame.coalesce(1).sortWithinPartitions(*self.order_by)
        header = [column.split()[0] for column in self.columns.split(",")]
        output_df = frame.select(*(col(name.lower()).alias(name) for name in header))
        output_df.write.mode("overwrite").options(**_CSV_FORMAT_OPTIONS).csv(
            f"{out_dir}/{self.name}"
        )
        log.info("Wrote %s/%s.", out_dir, self.name)

    def read(self, spark: SparkSession, out_dir: str) -> DataFrame:
        """Read the output rows exactly as they were written."""
        reader = spark.read.schema(self.columns.lower()).options(
            **_CSV_FORMAT_OPTIONS, **_CSV_READ_OPTIONS
        )
        return reader.csv(f"{out_dir}/{self.name}")

    def publish(self, frame: DataFrame, out_dir: str) -> DataFrame:
        """Write the output and read it back to avoid recomputing it downstream."""
        self.write(frame, out_dir)
        return self.read(frame.sparkSession, out_dir)


@dataclass(frozen=True)
class RecordOutput:
    """A single record, written as one line of JSON. ``columns`` is its DDL schema."""

    name: str
    columns: str

    def write(self, frame: DataFrame, out_dir: str) -> None:
        """Overwrite the record with the single row of ``frame``."""
        frame.write.mode("overwrite").json(
            f"{out_dir}/{self.name}", ignoreNullFields=False
        )
        log.info("Wrote %s/%s.", out_dir, self.name)

    def write_values(
        self, spark: SparkSession, values: Mapping[str, object], out_dir: str
    ) -> None:
        """Overwrite the record from a mapping of column names to literal values."""
        literals = [lit(value).alias(name) for name, value in values.items()]
        self.write(spark.range(1, numPartitions=1).select(*literals), out_dir)

    def read(self, spark: SparkSession, out_dir: str) -> DataFrame:
        """Read the record as a single-row DataFrame."""
        return spark.read.schema(self.columns).json(f"{out_dir}/{self.name}")


def publish_table(frame: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``out_dir`` and read it back."""
    frame.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    log.info("Wrote %s/%s.", out_dir, name)
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{out_dir}/{name}")


def publish_tables(
    tables: Mapping[str, DataFrame], out_dir: str
) -> dict[str, DataFrame]:
    """Run ``publish_table`` concurrently for a mapping of table names to DataFrames."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(publish_table, df, out_dir, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))
