"""Streaming jobs that incrementally update rates and forecasts from observations.

The streaming state is a sum and a count per group and year. Its size is bounded, so no
watermark is needed and late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit
from pyspark.sql.streaming import StreamingQuery

from ratecast.operators.cleaning import clean
from ratecast.operators.forecasts import forecast, summarize_group_forecasts
from ratecast.operators.series import (
    yearly_array_agg,
    explode_series,
    aggregate_yearly_points,
    build_yearly_series,
)
from ratecast.operators.trends import fit_trends
from ratecast.settings import (
    FORECAST_HORIZON,
    NATIONAL_KEYS,
    OBSERVED_YEARS,
    STATE_KEYS,
    TARGET_YEAR,
    YearRange,
)
from ratecast.sources.batch_tables import AppendTable, KeyedTable
from ratecast.sources.workspace import checkpoint
from ratecast.streaming import runner
from ratecast.streaming.runner import StreamOptions


class NationalTrend:
    """Republishes the national series and its linear forecast after every micro-batch.

    Each batch writes a full snapshot and readers load the latest one, so they never see partial results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        horizon: YearRange = FORECAST_HORIZON,
        years: YearRange = OBSERVED_YEARS,
    ):
        schema = "year int, row_count bigint, death_rate double, pred double, lower double, upper double"
        self.folder = folder
        self.editions = AppendTable(spark, f"{folder}/editions", schema)
        self.horizon = horizon
        self.years = years

    def start(
        self, stream: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw observations."""
        points_df = aggregate_yearly_points(clean(stream, self.years), NATIONAL_KEYS)
        writer = runner.foreach_batch_idempotent(points_df, "complete", self._publish)
        return runner.start(stream.sparkSession, writer, self.folder, options)

    def read(self) -> DataFrame:
        """Return the latest snapshot: the observed years, plus the forecast years with their prediction band."""
        return self.editions.read(self.editions.batches()[-1:]).drop("batch")

    def _publish(self, batch_df: DataFrame, batch_id: int) -> bool:
        points_df = checkpoint(batch_df).coalesce(1)
        forecast_df = forecast(
            fit_trends(points_df, NATIONAL_KEYS, years=self.years), self.horizon
        )
        snapshot_df = points_df.withColumnRenamed("rate", "death_rate").unionByName(
            forecast_df.select(
                "year",
                lit(0).cast("bigint").alias("row_count"),
                "pred",
                "lower",
                "upper",
            ),
            allowMissingColumns=True,
        )
        return self.editions.append(snapshot_df, batch_id)


class StateForecasts:
    """Maintains each state's mean rate and forecast, refitting only the states updated by a micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target_year: int = TARGET_YEAR,
        years: YearRange = OBSERVED_YEARS,
    ):
        schema = "locationabbr string, row_count bigint, year_count int, avg_rate double, predicted_rate double"
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/states", schema, STATE_KEYS)
        self.target_year = target_year
        self.years = years

    def start(
        self, stream: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw observations."""
        clean_df = clean(stream.filter("locationabbr IS NOT NULL"), self.years)
        series_df = build_yearly_series(
            clean_df,
            STATE_KEYS,
            self.years,
            also=[yearly_array_agg("count(*)", self.years).alias("row_counts")],
        )
        writer = runner.foreach_batch_idempotent(series_df, "update", self._upsert)
        return runner.start(stream.sparkSession, writer, self.folder, options)

    def read(self) -> DataFrame:
        """Return one row per state; ``predicted_rate`` is null until the state has enough data."""
        return self.table.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> bool:
        yearly_row_count = get("row_counts", col("year") - self.years.first)
        points_df = explode_series(batch_df, self.years).withColumn(
            "row_count", yearly_row_count
        )
        return self.table.upsert(
            summarize_group_forecasts(points_df, STATE_KEYS, self.target_year), batch_id
        )
