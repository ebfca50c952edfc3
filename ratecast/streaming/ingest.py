"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratecast.jobs.csv_load import (
    LOADED_COLUMNS,
    OBSERVATION_SCHEMA,
    typed_observations,
)
from ratecast.settings import OBSERVED_YEARS, YearRange
from ratecast.sources.batch_tables import AppendTable
from ratecast.sources.csv_folder import collect_escaped_paths, read_csv_lines
from ratecast.streaming import runner
from ratecast.streaming.runner import StreamOptions


class CsvIngest:
    """Appends the clean rows of incoming CSV files to a table with exactly-once semantics.

    Each file may have its own schema, so the stream carries only file paths, a bounded number per micro-batch.
    The files are then read with the batch CSV reader.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, years: YearRange = OBSERVED_YEARS
    ):
        self.folder = base_dir
        self.table = AppendTable(spark, f"{base_dir}/observations", OBSERVATION_SCHEMA)
        self.years = years

    def start(
        self, stream_df: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start or resume the query on a file stream read with ``LISTING_FORMAT``."""
        writer = stream_df.select("path").writeStream.foreachBatch(self._append)
        return runner.start(stream_df.sparkSession, writer, self.folder, options)

    def read(self) -> DataFrame:
        """Return the typed observations ingested so far."""
        return self.table.read().drop("batch")

    def _append(self, paths_df: DataFrame, batch_id: int) -> None:
        if file_paths := collect_escaped_paths(paths_df):
            lines_df = read_csv_lines(paths_df.sparkSession, file_paths, LOADED_COLUMNS)
            self.table.append(typed_observations(lines_df, self.years), batch_id)
