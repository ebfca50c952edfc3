"""Replay historical data through a streaming job to rebuild its tables or test it before deployment.

The history is split into a few deliveries. The job stops after each one and resumes from its
checkpoint, exactly as it does when a scheduler triggers it for each production delivery.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from ratecast.session import get_shuffle_partitions
from ratecast.sources.csv_folder import LISTING_FORMAT, LISTING_SCHEMA, write_csv_files
from ratecast.sources.folders import (
    get_folder_size,
    make_folder,
    glob_paths,
    move_folder,
)
from ratecast.sources.workspace import scratch_folder
from ratecast.streaming.runner import StreamJob, StreamOptions, read_file_stream

# Each state store partition adds files and latency to every micro-batch, so small backfills use fewer of them.
BYTES_PER_STATE_PARTITION = 2**20


def backfill(job: StreamJob, history_df: DataFrame, delivery_col: Column) -> DataFrame:
    """Stream ``history_df`` through a job in ``delivery_col`` order and return the job's result."""
    spark = history_df.sparkSession
    with scratch_folder(spark, "backfill") as scratch_dir:
        history_df.withColumn("delivery", delivery_col).write.partitionBy(
            "delivery"
        ).parquet(f"{scratch_dir}/waiting")
        _replay_deliveries(
            spark, job, scratch_dir, history_df.schema.toDDL(), "parquet"
        )
    return job.read()


def backfill_csv_files(
    job: StreamJob, lines_df: DataFrame, delivery_col: Column
) -> DataFrame:
    """Backfill from CSV files stored as numbered lines. All lines of a file must be in the same delivery."""
    spark = lines_df.sparkSession
    with scratch_folder(spark, "backfill") as scratch_dir:
        write_csv_files(
            lines_df.withColumn("delivery", delivery_col),
            f"{scratch_dir}/waiting",
            grouped_by=["delivery"],
        )
        _replay_deliveries(spark, job, scratch_dir, LISTING_SCHEMA, LISTING_FORMAT)
    return job.read()


def _replay_deliveries(
    spark: SparkSession, job: StreamJob, scratch_dir: str, schema: str, file_format: str
) -> None:
    """Move each pending delivery into the stream's source directory and run the job until it is processed."""
    estimated_partitions = math.ceil(
        get_folder_size(spark, f"{scratch_dir}/waiting") / BYTES_PER_STATE_PARTITION
    )
    options = StreamOptions(
        state_partitions=min(estimated_partitions, get_shuffle_partitions(spark))
    )
    source_dir = f"{scratch_dir}/arrived"
    make_folder(spark, source_dir)
    for path in sorted(
        glob_paths(spark, f"{scratch_dir}/waiting/delivery=*"),
        key=_parse_delivery_number,
    ):
        move_folder(spark, path, f"{source_dir}/{_parse_delivery_number(path)}")
        job.start(
            read_file_stream(spark, source_dir, schema, file_format), options
        ).awaitTermination()


def _parse_delivery_number(path: str) -> int:
    return int(path.rsplit("=", 1)[1])
