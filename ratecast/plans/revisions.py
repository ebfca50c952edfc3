"""Batch processing of the rate revisions feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratecast.jobs.revisions import ForecastStore, RateStore
from ratecast.operators import revisions
from ratecast.plans.inputs import clean_rows, resolve_output_dir
from ratecast.sources.tables import read_table

# Quarter start dates from January 2021 to April 2023.
AUDIT_DATES = tuple(
    date(2021 + quarter // 4, 1 + quarter % 4 * 3, 1) for quarter in range(10)
)


def merge_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Store the published rates, merge the revisions into them in arrival order, and return the merged table.

    A rerun in the same directory skips batches that were already applied and applies those that differ.
    """
    store = RateStore(spark, resolve_output_dir(spark, out_dir))
    store.start(read_table(spark, data_dir, "mortality_rates"))
    revisions_df = read_table(spark, data_dir, "rate_revisions")
    for period_filter in revisions.build_receipt_period_filters(revisions_df, batches):
        store.merge(revisions_df.filter(period_filter))
    return store.rates()


def refresh_series_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each series' 2030 forecast, refit the series affected by revisions, and return old and new values."""
    store = ForecastStore(spark, resolve_output_dir(spark, out_dir))
    store.start(read_table(spark, data_dir, "mortality_rates"))
    return store.report(
        store.refresh(read_table(spark, data_dir, "rate_revisions")), since=0
    )


def national_rates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time national series at the start of each quarter, to show the effect of revisions."""
    valid_revisions_df = revisions.get_valid_revisions(
        read_table(spark, data_dir, "rate_revisions")
    )
    return revisions.compute_rates_as_of(
        revisions.published_figures(clean_rows(spark, data_dir)),
        valid_revisions_df,
        AUDIT_DATES,
    )
