"""Helpers for running streaming queries with bounded micro-batches, checkpointing and exactly-once writes."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratecast.session import session_settings
from ratecast.sources.csv_folder import LISTING_FORMAT, MAX_FILES_PER_BATCH

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming query.

    With a trigger interval such as ``every="5 minutes"``, the query runs until stopped. Without one, it
    processes the available data and terminates, which suits scheduled jobs. ``state_partitions``
    overrides the session's shuffle partitions; Spark fixes the number when the query first starts.
    """

    every: str | None = None
    state_partitions: int | None = None


class StreamJob(Protocol):
    """A streaming job with its own directory for checkpoints and output."""

    def start(
        self, stream: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""

    def read(self) -> DataFrame:
        """Return the output the job has published so far."""


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    batch_bytes: int = 8 * 2**30,
) -> DataFrame:
    """Read the files under ``folder`` recursively as a stream, limited to ``batch_bytes`` per micro-batch.

    A listing-only stream is limited by file count instead. Files must be moved into place
    atomically. No file is skipped for having an old timestamp.
    """
    is_listing = file_format == LISTING_FORMAT
    rate_limit = (
        {"maxFilesPerTrigger": MAX_FILES_PER_BATCH}
        if is_listing
        else {"maxBytesPerTrigger": batch_bytes}
    )
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d", **rate_limit}
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(folder)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    options: StreamOptions,
    growing_state: bool = False,
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under ``folder``.

    ``growing_state`` stores state in RocksDB instead of on the executor heap, unless the session
    already configures a state store provider.
    """
    conf_overrides = {}
    if (
        growing_state
        and spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None) is None
    ):
        conf_overrides |= _ROCKSDB_STATE_CONF
    if options.state_partitions:
        conf_overrides["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    # A streaming query copies the session configuration when it starts.
    with session_settings(spark, conf_overrides):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


def foreach_batch_idempotent(
    stream: DataFrame, output_mode: str, write_batch: Callable[[DataFrame, int], bool]
) -> DataStreamWriter:
    """Pass each micro-batch to ``write_batch``, which returns False if it has already written that batch.

    Spark replays a batch that was written but not yet committed. The replayed rows must still be
    consumed, or stateful operators would never commit their state for that batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
