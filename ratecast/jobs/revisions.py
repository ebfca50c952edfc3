"""Rate and forecast stores that are updated incrementally from the revision feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, count, lit

from ratecast.functions.columns import all_not_null
from ratecast.operators import revisions
from ratecast.operators.cleaning import clean
from ratecast.operators.forecasts import linear_prediction_agg
from ratecast.operators.series import (
    yearly_array_agg,
    explode_series,
    build_yearly_series,
)
from ratecast.session import run_concurrently
from ratecast.settings import (
    OBSERVATION_KEYS,
    OBSERVED_YEARS,
    SERIES,
    TARGET_YEAR,
    YearRange,
)
from ratecast.sources.batch_tables import BatchLedger, KeyedTable
from ratecast.sources.tables import SCHEMAS, SERIES_SCHEMA

_RATE_RECORD_SCHEMA = f"{SERIES_SCHEMA}, year int, rate double, revision_id bigint, published_at timestamp_ntz"
_QUARANTINE_SCHEMA = f"{SCHEMAS['rate_revisions']}, reason string"
_FORECAST_SCHEMA = f"{SERIES_SCHEMA}, year_count int, predicted_rate double"
_COUNTY_BUCKET_EXPR = "pmod(xxhash64(locationid), {buckets})"


class RateStore:
    """Folder-backed store of the current rate of every observation.

    A withdrawn observation is kept as a tombstone with its withdrawal timestamp, so that a
    late-arriving older revision can't restore it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, years: YearRange = OBSERVED_YEARS
    ):
        self.spark = spark
        self.figures = KeyedTable(
            spark,
            f"{folder}/figures",
            _RATE_RECORD_SCHEMA,
            OBSERVATION_KEYS,
            deleted_when="rate IS NULL",
            bucket=_COUNTY_BUCKET_EXPR,
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/revision_quarantine", _QUARANTINE_SCHEMA, ["revision_id"]
        )
        self.ledger = BatchLedger(spark, f"{folder}/ledger")
        self.years = years

    def start(self, rates: DataFrame) -> None:
        """Initialize the store from the raw ``rates``, unless it is already initialized.

        Each series is shuffled to its bucket as a single row. Its observations are written contiguously,
        so a later fit can partially aggregate them before its shuffle.
        """
        series = build_yearly_series(
            clean(rates, self.years).filter(all_not_null(SERIES)), SERIES, self.years
        )
        null_revision_cols = {
            "revision_id": lit(None).cast("bigint"),
            "published_at": lit(None).cast("timestamp_ntz"),
        }
        self.figures.create(
            series,
            unfold=lambda df: explode_series(df, self.years).withColumns(
                null_revision_cols
            ),
        )

    def merge(self, messages: DataFrame, batch: int | None = None) -> int:
        """Idempotently apply raw revision messages as a batch, and return the batch number.

        Batches are identified by content and may overlap. A number already used for different messages is rejected.
        """
        batch = self.ledger.number_for(messages, self.has, batch)
        self.apply(messages, batch)
        return batch

    def has(self, batch: int) -> bool:
        """Return whether a batch is fully committed."""
        return self.figures.has(batch) and self.quarantine.has(batch)

    def apply(self, messages: DataFrame, batch: int) -> None:
        """Commit a batch under its ledger-assigned number. Only the buckets of its counties are read."""
        if self.has(batch):
            return
        latest_revisions = revisions.get_latest_revisions(
            revisions.get_valid_revisions(messages, self.years)
        )
        changes = revisions.filter_newer_revisions(
            latest_revisions, self.figures.read(with_deleted=True, near=messages)
        )
        rejected = revisions.get_rejected_revisions(messages, self.years).distinct()
        writes = [
            partial(self.figures.upsert, changes, batch),
            partial(self.quarantine.upsert, rejected, batch),
        ]
        run_concurrently(self.spark, writes)

    def rates(self, up_to: int | None = None) -> DataFrame:
        """Return each observation's ``rate`` and the ``revision_id`` that set it, as of batch ``up_to`` (default: latest)."""
        return self.figures.read(up_to).select(*OBSERVATION_KEYS, "rate", "revision_id")


class ForecastStore:
    """Store of linear forecasts per series that refits only the series affected by revisions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target_year: int = TARGET_YEAR,
        years: YearRange = OBSERVED_YEARS,
    ):
        self.rates = RateStore(spark, folder, years)
        self.forecasts = KeyedTable(
            spark,
            f"{folder}/forecasts",
            _FORECAST_SCHEMA,
            SERIES,
            "predicted_rate IS NULL",
            bucket=_COUNTY_BUCKET_EXPR,
        )
        self.target_year = target_year

    def start(self, rates: DataFrame) -> None:
        """Initialize the rate store from the raw ``rates``, and write a forecast for every series."""
        self.rates.start(rates)
        self.forecasts.create(self._fit(self.rates.rates(up_to=0)))

    def refresh(self, messages: DataFrame, batch: int | None = None) -> int:
        """Apply messages as in ``RateStore.merge``, refit the affected series, and return the batch number."""
        batch = self.rates.ledger.number_for(messages, self.forecasts.has, batch)
        if not self.forecasts.has(batch):
            self.rates.apply(messages, batch)
            affected_series = revisions.get_valid_revisions(
                messages, self.rates.years
            ).select(*SERIES)
            # Tombstones are included with a null rate, so a series with all its years withdrawn is also refitted.
            observations = self.rates.figures.read_matching(
                affected_series, up_to=batch, fold=self._latest_points
            )
            self.forecasts.upsert(self._fit(observations), batch)
        return batch

    def report(self, batch: int, since: int | None = None) -> DataFrame:
        """Return the old and new year count and forecast of each series affected by a batch.

        Old values are read as of batch ``since``, which defaults to the previous batch.
        """
        new = self.forecasts.changes.read([batch]).alias("new")
        old = self.forecasts.read(
            batch - 1 if since is None else since, with_deleted=True, near=new
        ).alias("old")
        return new.join(old, list(SERIES), "left").selectExpr(
            *SERIES,
            "coalesce(old.year_count, 0) AS old_years",
            "new.year_count AS new_years",
            "old.predicted_rate AS old_pred",
            "new.predicted_rate AS new_pred",
        )

    def _latest_points(self, stored_df: DataFrame) -> Column:
        """Build an aggregate of a series' latest ``rate`` per stored ``year``, including years outside the configured range."""
        min_year, max_year = stored_df.agg(F.min("year"), F.max("year")).first()
        years = OBSERVED_YEARS if min_year is None else YearRange(min_year, max_year)
        points = arrays_zip(
            lit(list(years)), yearly_array_agg("max_by(rate, batch)", years)
        )
        return points.cast("array<struct<year int, rate double>>")

    def _fit(self, observations: DataFrame) -> DataFrame:
        return observations.groupBy(*SERIES).agg(
            count("rate").cast("int").alias("year_count"),
            linear_prediction_agg(self.target_year).alias("predicted_rate"),
        )
