"""Incremental load of state and year totals from CSV files, with file-level deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from ratecast.operators.cleaning import is_clean
from ratecast.operators.csv_lines import (
    extract_file_headers,
    fingerprint,
    build_line_checksum_aggs,
    parse_lines,
)
from ratecast.operators.lookups import estimate_table_bytes
from ratecast.settings import OBSERVED_YEARS, YearRange
from ratecast.sources.batch_tables import AppendTable, KeyedTable
from ratecast.sources.csv_folder import (
    MAX_FILES_PER_BATCH,
    list_files,
    collect_escaped_paths,
    numbered_lines,
)
from ratecast.sources.workspace import checkpoint

_KEYS = ("locationabbr", "year")
_FILE_SCHEMA = "file_id bigint, fingerprint string, status string, copy_of bigint"
_TOTALS_SCHEMA = (
    "locationabbr string, year int, file_count bigint, row_count bigint, total double"
)


class IncrementalTotalsStore:
    """Folder-backed store of running totals and a journal of the processed files.

    The journal is a write-ahead log. Each run first appends one batch with the status of every new
    file and the deltas to apply, then upserts the totals from the journal alone. If a run fails
    between the two writes, the next run completes it, even if the source files are no longer available.
    """

    def __init__(
        self, spark: SparkSession, folder: str, years: YearRange = OBSERVED_YEARS
    ):
        self.spark = spark
        self.journal = AppendTable(
            spark, f"{folder}/journal", f"{_FILE_SCHEMA}, {_TOTALS_SCHEMA}"
        )
        self.totals = KeyedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA, _KEYS)
        self.years = years

    def files(self) -> DataFrame:
        """Return every processed file with its run and status: ``loaded``, or ``skipped`` as a duplicate."""
        file_entries = self.journal.read().filter("status IS NOT NULL")
        return file_entries.select(
            "file_id", "fingerprint", "status", "copy_of", col("batch").alias("run")
        )

    def rates(self) -> DataFrame:
        """Return the file count, row count and mean ``rate`` per state and year."""
        return self.totals.read().selectExpr(
            *_KEYS, "file_count", "row_count", "total / row_count AS rate"
        )

    def load_folder(
        self, data_path: str, files_per_run: int = MAX_FILES_PER_BATCH
    ) -> None:
        """Ingest new CSV files under ``data_path``, ``files_per_run`` at a time. Processed files are listed but not read."""
        self._finish_last_run()
        new_files = pending_files = checkpoint(
            list_files(self.spark, data_path).join(self.files(), "file_id", "left_anti")
        )
        while (
            last_id := pending_files.orderBy("file_id")
            .limit(files_per_run)
            .agg(F.max("file_id"))
            .first()[0]
        ) is not None:
            paths = collect_escaped_paths(
                pending_files.filter(col("file_id") <= last_id).select("source_file")
            )
            with numbered_lines(self.spark, paths) as lines:
                self.load(lines)
            pending_files = new_files.filter(col("file_id") > last_id)

    def load(self, lines: DataFrame) -> None:
        """Ingest the numbered ``lines`` whose ``file_id`` has not been processed yet."""
        last_run = self._finish_last_run()
        headers = checkpoint(
            extract_file_headers(lines).join(self.files(), "file_id", "left_anti")
        )
        header_bytes = estimate_table_bytes(headers)
        if not header_bytes:
            return
        parsed = parse_lines(
            lines, headers, [*_KEYS, "data_value"], header_bytes=header_bytes
        )
        file_totals = checkpoint(self._cells(parsed.select("*", "record.*")))
        file_statuses = self._verdicts(
            file_totals.groupBy("file_id").agg(fingerprint().alias("fingerprint"))
        )
        deltas = (
            file_totals.filter("year IS NOT NULL")
            .join(file_statuses.filter("status = 'loaded'"), "file_id", "left_semi")
            .groupBy(*_KEYS)
            .agg(
                count("*").alias("file_count"),
                F.sum("lines").alias("row_count"),
                F.sum("total").alias("total"),
            )
        )
        self.journal.append(
            file_statuses.unionByName(deltas, allowMissingColumns=True), last_run + 1
        )
        self._finish_last_run()

    def _cells(self, records: DataFrame) -> DataFrame:
        """Aggregate totals and checksums per file, state and year in one pass. Invalid lines get a null year."""
        year = when(is_clean(records, self.years), col("year").try_cast("int"))
        value = when(col("year").isNotNull(), col("data_value").try_cast("double"))
        grouped = records.withColumn("year", year).groupBy("file_id", *_KEYS)
        return grouped.agg(F.sum(value).alias("total"), *build_line_checksum_aggs())

    def _verdicts(self, new_files: DataFrame) -> DataFrame:
        """Deduplicate files by fingerprint, preferring a previously loaded file, then the lowest new ``file_id``."""
        loaded_files = (
            self.files()
            .filter("status = 'loaded'")
            .selectExpr("fingerprint", "file_id AS earlier_id")
        )
        canonical_files = (
            new_files.unionByName(loaded_files, allowMissingColumns=True)
            .groupBy("fingerprint")
            .agg(coalesce(F.min("earlier_id"), F.min("file_id")).alias("original"))
        )
        return new_files.join(canonical_files, "fingerprint").selectExpr(
            "file_id",
            "fingerprint",
            "IF(file_id = original, 'loaded', 'skipped') AS status",
            "nullif(original, file_id) AS copy_of",
        )

    def _finish_last_run(self) -> int:
        """Apply the last journaled run to the totals if it is still pending. Return its number, or 0 if there is none."""
        run = max(self.journal.batches(), default=0)
        if run and not self.totals.has(run):
            deltas = self.journal.read([run]).filter("status IS NULL")
            sum_aggs = [
                F.sum(measure).alias(measure)
                for measure in ("file_count", "row_count", "total")
            ]
            updated_totals = (
                deltas.unionByName(self.totals.read(), allowMissingColumns=True)
                .groupBy(*_KEYS)
                .agg(*sum_aggs, F.max("batch").alias("run"))
                .filter("run IS NOT NULL")
            )
            self.totals.upsert(updated_totals, run)
        return run
