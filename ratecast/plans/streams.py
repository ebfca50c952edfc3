"""Backfill the streaming jobs from the stored tables. Each query returns its job's final published output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

from ratecast.operators.averages import compute_group_means
from ratecast.operators.revisions import build_receipt_period_filters
from ratecast.plans.inputs import clean_rows
from ratecast.sources.tables import read_table
from ratecast.sources.workspace import new_scratch_path
from ratecast.streaming.backfill import backfill, backfill_csv_files
from ratecast.streaming.ingest import CsvIngest
from ratecast.streaming.revisions import BandAlerts, LatestRevisions, RevisionActivity
from ratecast.streaming.runner import StreamJob
from ratecast.streaming.trends import NationalTrend, StateForecasts

DELIVERIES = 3


def _backfill_rates(job: StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``job`` with observations, hash-partitioned into batches because they have no arrival timestamp."""
    rates_df = read_table(spark, data_dir, "mortality_rates").select(
        "year", "locationabbr", "data_value"
    )
    return backfill(job, rates_df, pmod(xxhash64(*rates_df.columns), lit(DELIVERIES)))


def _backfill_revisions(
    job: StreamJob, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Backfill ``job`` with revisions, batched in arrival order."""
    revisions_df = read_table(spark, data_dir, "rate_revisions")
    period_filters = build_receipt_period_filters(revisions_df, DELIVERIES)
    return backfill(
        job,
        revisions_df,
        coalesce(*(when(condition, i) for i, condition in enumerate(period_filters))),
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV extracts into a table of cleaned rows, then aggregate it by file and year."""
    job = CsvIngest(spark, new_scratch_path(spark, "csv-ingest"))
    lines_df = read_table(spark, data_dir, "rate_csv_lines")
    observations_df = backfill_csv_files(
        job, lines_df, pmod(xxhash64("file_id"), lit(DELIVERIES))
    )
    means_df = compute_group_means(observations_df, ["file_id", "year"])
    return means_df.selectExpr("file_id", "year", "row_count", "avg_rate AS mean_rate")


def stream_national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the national series and its linear forecast from the observation stream."""
    return _backfill_rates(
        NationalTrend(spark, new_scratch_path(spark, "national-trend")), spark, data_dir
    )


def stream_state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each state's mean rate and 2030 forecast from the observation stream."""
    return _backfill_rates(
        StateForecasts(spark, new_scratch_path(spark, "state-forecasts")),
        spark,
        data_dir,
    )


def stream_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision per observation key from a stream with late and duplicate messages."""
    return _backfill_revisions(
        LatestRevisions(spark, new_scratch_path(spark, "latest-revisions")),
        spark,
        data_dir,
    )


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, withdrawals and late arrivals per state and week in the revision stream."""
    return _backfill_revisions(
        RevisionActivity(spark, new_scratch_path(spark, "revision-activity")),
        spark,
        data_dir,
    )


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each streamed revision that falls outside the 95% band of its series."""
    job = BandAlerts(spark, new_scratch_path(spark, "band-alerts"))
    job.fit(clean_rows(spark, data_dir))
    return _backfill_revisions(job, spark, data_dir)
