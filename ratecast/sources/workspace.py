"""Checkpointing and staging of intermediate results on shared storage that survives executor loss."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from ratecast.session import session_settings
from ratecast.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MOST_ROWS_PER_PARTITION = 500_000

MaterializeFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Useful for aggregates that are read several times."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a uniquely named scratch directory and delete it on exit.

    Any DataFrame derived from its files must be written or checkpointed before the context exits.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function that writes a DataFrame to a ``scratch_folder`` as Parquet and reads it back.

    Staged data survives executor loss and supports column pruning. Its shuffle files are cleaned up
    immediately, so a multi-step job needs shuffle disk space for only one step at a time.
    """
    with scratch_folder(spark, purpose) as staging_dir:

        def materialize(frame: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex}"
            with session_settings(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
                frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(path)

        yield materialize


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a single DataFrame with ``staging`` for the duration of the context."""
    with staging(frame.sparkSession, "staged") as materialize:
        yield materialize(frame)


def checkpoint_deterministically(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ()
) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame with deterministic partitioning and ordering, and return it with its row count.

    Seeded sampling draws per partition in row order, so it is reproducible only if the layout is
    independent of the input files and the cluster. ``keys`` must uniquely identify a row, and break
    ties in ``order_by``. The partition count is a power of two that scales with the square root of
    the row count, until partitions reach ``MOST_ROWS_PER_PARTITION``.
    """
    checkpointed_df = checkpoint(frame)
    row_count = checkpointed_df.count()
    num_partitions = max(
        2 ** (math.isqrt(row_count) // 100).bit_length(),
        math.ceil(row_count / MOST_ROWS_PER_PARTITION),
    )
    return (
        checkpoint(
            checkpointed_df.repartition(num_partitions, *keys).sortWithinPartitions(
                *order_by, *keys
            )
        ),
        row_count,
    )
