"""Parquet tables updated in numbered batches with exactly-once semantics.

Each batch is a subdirectory and is committed once Spark writes its ``_SUCCESS`` marker. Partial
writes are never visible to readers, and rewriting a committed batch is a no-op.
Each table supports only one writer at a time.
"""

import logging
import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, inline, lit, max_by, struct
from pyspark.sql.types import StructType

from ratecast.functions.columns import all_not_null
from ratecast.operators.lookups import lookup, can_broadcast, estimate_table_bytes
from ratecast.session import session_settings, get_shuffle_partitions
from ratecast.sources.folders import make_folder, glob_paths
from ratecast.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# A table partition, identified by (batch, bucket).
Part = tuple[int, int]

_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}
# Spark can't infer that expanded rows are still sorted, so it re-sorts them unless concurrent writers are enabled.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class AppendTable:
    """An append-only table. ``schema`` is a DDL string."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def batches(self, up_to: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = sorted(
            int(re.search(r"batch=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if up_to is None or batch_id <= up_to
        ]

    def has(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return bool(glob_paths(self.spark, f"{self.path}/batch={batch}/_SUCCESS"))

    def append(
        self, df: DataFrame, batch: int, partition_cols: Sequence[str] = ()
    ) -> bool:
        """Write ``df`` as a batch partitioned by ``partition_cols``. Return False if it is already committed."""
        if self.has(batch):
            log.info("Batch %d of %s is there already.", batch, self.path)
            return False
        writer = (
            df.select(*self.schema.names, *partition_cols)
            .write.mode("overwrite")
            .options(**_SUCCESS_MARKER_OPTIONS)
        )
        writer.parquet(f"{self.path}/batch={batch}", partitionBy=list(partition_cols))
        log.info("Wrote batch %d of %s.", batch, self.path)
        return True

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), including the ``batch`` column."""
        return self._read(
            [
                f"{self.path}/batch={batch}"
                for batch in (self.batches() if batches is None else batches)
            ]
        )

    def parts(self, up_to: int | None = None) -> list[Part]:
        """Return the (batch, bucket) partitions of committed batches, oldest batch first."""
        committed_batches = set(self.batches(up_to))
        paths = glob_paths(self.spark, f"{self.path}/batch=*/bucket=*")
        partitions = (
            tuple(map(int, re.search(r"batch=(\d+)/bucket=(-?\d+)$", path).groups()))
            for path in paths
        )
        return sorted(
            partition for partition in partitions if partition[0] in committed_batches
        )

    def folders_of(self, partitions: Collection[Part]) -> list[str]:
        """Return the directory paths of the given partitions."""
        return [
            f"{self.path}/batch={batch}/bucket={bucket}"
            for batch, bucket in sorted(partitions)
        ]

    def read_parts(self, partitions: Collection[Part]) -> DataFrame:
        """Read the given partitions, including the ``batch`` column."""
        return self._read(self.folders_of(partitions))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).filter("false")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("bucket")
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch size, not table size.

    Rows are bucketed by the SQL expression ``bucket``, which must give the same value for all versions
    of a key. Its ``{buckets}`` placeholder is the shuffle partition count of the session that first used
    the table. An upsert writes only the changed rows. Readers merge a bucket's changes with its latest
    snapshot, and a bucket is compacted into a new snapshot once ``snapshot_every`` batches have changed it.

    Rows matching the SQL condition ``deleted_when`` are tombstones: they are hidden from readers, but
    let writers determine when a key was deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        deleted_when: str = "false",
        snapshot_every: int = 16,
        bucket: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self.changes = AppendTable(spark, f"{path}/changes", schema)
        self.keys = list(keys)
        self.deleted_when = deleted_when
        self.snapshot_every = snapshot_every
        self._bucket_rule = bucket

    def create(
        self, df: DataFrame, unfold: Callable[[DataFrame], DataFrame] | None = None
    ) -> bool:
        """Write the initial snapshot as batch 0, unless it already exists. Upserts start at batch 1.

        With ``unfold``, each row of ``df`` packs several rows that share a bucket and a key prefix. It is
        shuffled to its bucket as a single row, then expanded by ``unfold``, which must keep its other columns.
        """
        if unfold is None:
            return self._write(self.snapshots, df, 0)
        with session_settings(self.spark, _CONCURRENT_WRITERS_CONF):
            return self.snapshots.append(unfold(self._in_buckets(df)), 0, ["bucket"])

    def has(self, batch: int) -> bool:
        """Return whether the batch's upsert is committed."""
        return self.changes.has(batch)

    def upsert(self, df: DataFrame, batch: int) -> bool:
        """Upsert ``df``, which must have one row per key, unless the batch is already committed.

        Return whether the rows were written. Batch IDs must be strictly increasing.
        """
        if self.has(batch):
            return False
        latest_batch = max(
            self.snapshots.batches() + self.changes.batches(), default=-1
        )
        if batch <= latest_batch:
            raise ValueError(
                f"Batch {batch} comes too late: the table is at batch {latest_batch}."
            )
        self._write(self.changes, df, batch)
        pending_counts = Counter(bucket for _, bucket in self._parts()[1])
        if buckets_to_compact := {
            bucket
            for bucket, count in pending_counts.items()
            if count >= self.snapshot_every
        }:
            self._write(
                self.snapshots, self._overlay(buckets=buckets_to_compact), batch
            )
        return True

    def read(
        self,
        up_to: int | None = None,
        with_deleted: bool = False,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of batch ``up_to`` (default: latest). ``near`` prunes to the buckets of its rows."""
        df = self._overlay(up_to, None if near is None else self._buckets_of(near))
        return df if with_deleted else df.filter(f"NOT ({self.deleted_when})")

    def read_matching(
        self,
        keys_df: DataFrame,
        up_to: int | None = None,
        fold: Callable[[DataFrame], Column] | None = None,
    ) -> DataFrame:
        """Return the rows, including tombstones, that match ``keys_df`` on the key columns it contains.

        Only the relevant buckets are read, and they are filtered before merging, so a small lookup shuffles no bucket.

        With ``fold``, the snapshot rows for each lookup key are merged with their changes in one aggregated row.
        ``fold`` takes the snapshot rows and returns an aggregate expression: an array of structs holding the
        required columns from each key's latest ``batch``.
        """
        keys_df, keys = checkpoint(keys_df.distinct()), keys_df.columns
        keys_bytes = estimate_table_bytes(keys_df)
        buckets = self._buckets_of(keys_df)
        filter_by_keys = partial(
            lookup, table=keys_df, keys=keys, how="left_semi", table_bytes=keys_bytes
        )
        if fold is None:
            return self._overlay(up_to, buckets, filter_by_keys)

        snapshot_parts, pending_parts = self._parts(up_to, buckets)
        snapshot_df = self.snapshots.read_parts(snapshot_parts)
        changes_df = self.changes.read_parts(pending_parts)
        # Changes contribute only their keys and batch here, to mask the snapshot rows they replace.
        versions_df = snapshot_df.unionByName(
            changes_df.select(*self.keys, "batch"), allowMissingColumns=True
        )
        agg_expr = fold(snapshot_df).alias("folded")
        if can_broadcast(self.spark, keys_bytes):
            grouped_df = filter_by_keys(versions_df).groupBy(*keys).agg(agg_expr)
        else:
            # Flag the requested groups with a union, since a join would shuffle the snapshot rows unaggregated.
            flags_df = keys_df.filter(all_not_null(keys)).withColumn(
                "is_wanted", lit(True)
            )
            flagged_df = versions_df.unionByName(flags_df, allowMissingColumns=True)
            grouped_df = (
                flagged_df.groupBy(*keys)
                .agg(agg_expr, expr("any(is_wanted) AS is_wanted"))
                .filter("is_wanted")
            )
        unchanged_df = grouped_df.select(*keys, inline("folded"))
        return unchanged_df.unionByName(
            self._latest(filter_by_keys(changes_df), pending_parts).select(
                unchanged_df.columns
            )
        )

    def superseded(self) -> list[str]:
        """Return the directories needed only to read earlier versions. The table's owner may delete them.

        The success markers of the first and latest batches are excluded, because reruns check for them.
        """
        paths = []
        for table, active_parts in zip((self.snapshots, self.changes), self._parts()):
            batches = table.batches()
            retained_batches = {0, *batches[-1:], *(batch for batch, _ in active_parts)}
            paths += [
                f"{table.path}/batch={batch}"
                for batch in batches
                if batch not in retained_batches
            ]
            paths += table.folders_of(
                {part for part in table.parts() if part[0] in retained_batches}
                - set(active_parts)
            )
        return paths

    @cached_property
    def _bucket(self) -> Column:
        bucket_expr = self._bucket_rule or "0"
        if "{buckets}" not in bucket_expr:
            return expr(bucket_expr)
        markers = glob_paths(self.spark, f"{self.path}/buckets=*")
        marker = (
            markers[0]
            if markers
            else f"{self.path}/buckets={get_shuffle_partitions(self.spark)}"
        )
        make_folder(self.spark, marker)
        return expr(bucket_expr.format(buckets=marker.rsplit("=", 1)[1]))

    def _buckets_of(self, df: DataFrame) -> set[int]:
        return set(df.agg(collect_set(self._bucket)).first()[0])

    def _write(self, table: AppendTable, df: DataFrame, batch: int) -> bool:
        return table.append(self._in_buckets(df), batch, ["bucket"])

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` column and, for bucketed tables, rebalance by it and sort by the available keys."""
        df = df.withColumn("bucket", self._bucket)
        if self._bucket_rule:
            sort_keys = [key for key in self.keys if key in df.columns]
            df = df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *sort_keys
            )
        return df

    def _parts(
        self, up_to: int | None = None, buckets: set[int] | None = None
    ) -> tuple[list[Part], list[Part]]:
        """Return each bucket's latest snapshot partition, if any, and the change partitions written since."""
        snapshot_parts, change_parts = (
            [
                (batch, bucket)
                for batch, bucket in table.parts(up_to)
                if buckets is None or bucket in buckets
            ]
            for table in (self.snapshots, self.changes)
        )
        latest_by_bucket = {bucket: batch for batch, bucket in snapshot_parts}
        pending_parts = [
            (batch, bucket)
            for batch, bucket in change_parts
            if batch > latest_by_bucket.get(bucket, -1)
        ]
        return [
            (batch, bucket) for bucket, batch in latest_by_bucket.items()
        ], pending_parts

    def _overlay(
        self,
        up_to: int | None = None,
        buckets: set[int] | None = None,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge the buckets' snapshots with their pending changes. Unchanged buckets skip the merge."""
        snapshot_parts, pending_parts = self._parts(up_to, buckets)
        pending_counts = Counter(bucket for _, bucket in pending_parts)
        up_to_date_parts = [
            part for part in snapshot_parts if part[1] not in pending_counts
        ]
        up_to_date_df = filter_fn(
            self.snapshots.read_parts(up_to_date_parts).drop("batch")
        )
        if not pending_parts:
            return up_to_date_df
        snapshot_df = filter_fn(
            self.snapshots.read_parts(set(snapshot_parts) - set(up_to_date_parts)).drop(
                "batch"
            )
        )
        changes_df = filter_fn(self.changes.read_parts(pending_parts))
        join_condition = [
            col(f"stored.{key}").eqNullSafe(col(f"changed.{key}")) for key in self.keys
        ]
        unchanged_df = snapshot_df.alias("stored").join(
            changes_df.alias("changed"), join_condition, "left_anti"
        )
        return up_to_date_df.unionByName(unchanged_df).unionByName(
            self._latest(changes_df, pending_parts)
        )

    def _latest(self, changes_df: DataFrame, partitions: Collection[Part]) -> DataFrame:
        """Return the latest change per key. No deduplication is needed if each bucket has only one partition."""
        if len({bucket for _, bucket in partitions}) == len(partitions):
            return changes_df.drop("batch")
        value_cols = [
            name for name in self.changes.schema.names if name not in self.keys
        ]
        latest_df = changes_df.groupBy(*self.keys).agg(
            max_by(struct(*value_cols), "batch").alias("latest")
        )
        return latest_df.select(*self.keys, "latest.*")


class BatchLedger:
    """Maps batch IDs to content fingerprints, stored as empty directories named ``<id>=<fingerprint>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def number_for(
        self,
        df: DataFrame,
        is_committed: Callable[[int], bool],
        batch_id: int | None = None,
    ) -> int:
        """Return the batch ID already assigned to the same content, or assign the next one, starting at 1.

        An uncommitted batch gets a new ID if a later batch has been registered since. An explicit
        ``batch_id`` raises ``ValueError`` if it is already assigned to different content.
        """
        fingerprint_expr = expr(
            "format_string('%d_%s', count(*), sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38))))"
        )
        fingerprint = df.agg(fingerprint_expr).first()[0]
        entries = (
            path.rsplit("/", 1)[1].split("=")
            for path in glob_paths(self.spark, f"{self.path}/*=*")
        )
        fingerprints = {int(entry_id): digest for entry_id, digest in entries}
        if batch_id is None:
            last_id = max(fingerprints, default=0)
            reusable_ids = (
                n
                for n, digest in fingerprints.items()
                if digest == fingerprint and (n == last_id or is_committed(n))
            )
            batch_id = max(reusable_ids, default=last_id + 1)
        if fingerprints.get(batch_id, fingerprint) != fingerprint:
            raise ValueError(
                f"Batch {batch_id} held other messages; use a new number for these."
            )
        make_folder(self.spark, f"{self.path}/{batch_id}={fingerprint}")
        return batch_id
