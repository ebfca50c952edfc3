"""Streaming jobs that consume the revision feed.

A message can be redelivered, or first arrive, any number of months late and must still be counted
exactly once. A watermark would evict IDs and drop such messages, so none is set. The IDs are
persisted on disk instead.
"""

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ratecast.functions.columns import all_not_null
from ratecast.operators import revisions
from ratecast.operators.lookups import lookup, can_broadcast, estimate_table_bytes
from ratecast.operators.series import build_yearly_series
from ratecast.operators.trends import fit_series
from ratecast.settings import OBSERVATION_KEYS, OBSERVED_YEARS, SERIES, YearRange
from ratecast.sources.batch_tables import AppendTable, KeyedTable
from ratecast.sources.tables import SERIES_SCHEMA
from ratecast.sources.workspace import checkpoint
from ratecast.streaming import runner
from ratecast.streaming.runner import StreamOptions

_LATEST_REVISION_SCHEMA = f"{SERIES_SCHEMA}, year int, revision_id bigint, withdrawn boolean, rate double, revision_count bigint"
_ACTIVITY_SCHEMA = "week_start date, locationabbr string, messages bigint, withdrawals bigint, late_messages bigint"
_LINEAR_TREND_SCHEMA = f"{SERIES_SCHEMA}, centre int, c0 double, c1 double, rmse double"
_ALERT_SCHEMA = (
    f"revision_id bigint, {SERIES_SCHEMA}, year int, data_value double, lower double, upper double, "
    "published_at timestamp_ntz"
)
_WEEK_BUCKET_EXPR = "unix_date(CAST(published_at AS DATE)) DIV 7"


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["revision_id"]
        yield batch.take(pc.index_in(ids.unique(), ids))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``revision_id``, emitting each ID in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a heavily duplicated
    message would skew a single task. Each Arrow batch is deduplicated map-side, before that shuffle.
    """
    return messages.mapInArrow(_deduplicate_batches, messages.schema).dropDuplicates(
        ["revision_id"]
    )


class LatestRevisions:
    """Maintains the latest revision and the distinct revision count for each observation."""

    def __init__(
        self, spark: SparkSession, folder: str, years: YearRange = OBSERVED_YEARS
    ):
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/figures", _LATEST_REVISION_SCHEMA, OBSERVATION_KEYS
        )
        self.years = years

    def start(
        self, stream: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw messages."""
        deduplicated_df = deduplicate_messages(
            revisions.get_valid_revisions(stream, self.years).drop("received_at")
        )
        latest_df = revisions.get_latest_revisions(deduplicated_df).withColumn(
            "withdrawn", col("rate").isNull()
        )
        writer = runner.foreach_batch_idempotent(latest_df, "update", self.table.upsert)
        return runner.start(
            stream.sparkSession, writer, self.folder, options, growing_state=True
        )

    def read(self) -> DataFrame:
        """Return one row per observation that has at least one valid revision."""
        return self.table.read()


class RevisionActivity:
    """Counts messages per state and publication week. Late messages update previously written weeks."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/weeks", _ACTIVITY_SCHEMA, ["week_start", "locationabbr"]
        )

    def start(
        self, stream: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw messages."""
        deduplicated_df = deduplicate_messages(
            stream.select(
                "revision_id",
                "published_at",
                "received_at",
                "change_type",
                "locationabbr",
            )
        )
        writer = runner.foreach_batch_idempotent(
            revisions.aggregate_weekly_activity(deduplicated_df),
            "update",
            self.table.upsert,
        )
        return runner.start(
            stream.sparkSession, writer, self.folder, options, growing_state=True
        )

    def read(self) -> DataFrame:
        """Return one row per week and state, treating a null state as its own group."""
        return self.table.read()


class BandAlerts:
    """Appends an alert for each new value outside the prediction band of its series' linear trend.

    Trends are fitted once, by ``fit``, so that a bad revision can't widen its own band. Alerts are
    deduplicated against the alerts table, so the stream is stateless. The table is bucketed by
    publication week, which duplicates of a message share, so a micro-batch reads only its own weeks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, years: YearRange = OBSERVED_YEARS
    ):
        self.folder = folder
        self.lines = AppendTable(spark, f"{folder}/lines", _LINEAR_TREND_SCHEMA)
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            _ALERT_SCHEMA,
            ["revision_id"],
            bucket=_WEEK_BUCKET_EXPR,
        )
        self.years = years

    def fit(self, clean_df: DataFrame) -> None:
        """Fit and store a linear trend for each series with at least three points, unless already fitted."""
        series_df = build_yearly_series(
            clean_df.filter(all_not_null(SERIES)), SERIES, self.years
        )
        self.lines.append(
            fit_series(series_df, years=self.years).filter("point_count >= 3"), batch=0
        )

    def start(
        self, stream: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw messages."""
        if not self.lines.has(0):
            raise RuntimeError("Fit the trends before starting the alerts.")
        writer = revisions.get_valid_revisions(
            stream, self.years
        ).writeStream.foreachBatch(self._append)
        return runner.start(stream.sparkSession, writer, self.folder, options)

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self.alerts.read().drop("published_at")

    @cached_property
    def _line_bytes(self) -> int:
        return estimate_table_bytes(self.lines.read())

    def _lines_for(self, valid_df: DataFrame) -> tuple[DataFrame, int]:
        """Return the trends and their size in bytes, filtered to the batch's series if too large to broadcast."""
        if can_broadcast(valid_df.sparkSession, self._line_bytes):
            return self.lines.read(), self._line_bytes
        series_keys_df = checkpoint(valid_df.select(*SERIES).distinct())
        matched_trends_df = checkpoint(
            lookup(self.lines.read(), series_keys_df, SERIES, "left_semi")
        )
        return matched_trends_df, estimate_table_bytes(matched_trends_df)

    def _append(self, valid_df: DataFrame, batch_id: int) -> None:
        outliers_df = checkpoint(
            revisions.find_out_of_band_revisions(
                valid_df, *self._lines_for(valid_df)
            ).distinct()
        )
        self.alerts.upsert(
            outliers_df.join(
                self.alerts.read(near=outliers_df), "revision_id", "left_anti"
            ),
            batch_id,
        )
