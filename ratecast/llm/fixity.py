"""Fixity checks for replicated WARC files, using Merkle trees.

The leaves of a file's tree are its records. Internal nodes cover increasingly wide byte ranges, up to
a single root, and each hashes the ordered offsets and digests of its children. The trees are plain
tables, so those built when an archive was ingested can be compared with its replicas years later.

An audit compares the roots and descends only into nodes that differ. An intact file takes one
comparison, and a corrupted byte takes a few per level.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from ratecast.llm.warc import VERSION_PREFIX, RECORD_SEPARATOR, get_header_field
from ratecast.operators.running_totals import with_exclusive_running_total
from ratecast.sources.workspace import MaterializeFn, checkpoint, staging

NODE_KEY = ("archive", "offset")


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Tree layout: ``range_levels`` levels of byte ranges, starting at ``range_bytes`` and widening by ``fanout``."""

    range_bytes: int = 2**16
    fanout: int = 32
    range_levels: int = 3

    def parent_offset(self, level: int) -> Column:
        """Return the start offset of the parent of a node at ``level``. Records are level 0."""
        width = self.range_bytes * self.fanout**level
        return expr(f"offset - offset % {width}" if level < self.range_levels else "0L")


def audit_replicas(
    replicas: Mapping[str, DataFrame], config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Compare replicas, given as a mapping of name to ``read_warc`` output. See ``compare_trees`` for the result."""
    replica_dfs = (
        records.withColumn("replica", lit(name)) for name, records in replicas.items()
    )
    records = reduce(DataFrame.unionByName, replica_dfs)
    with staging(records.sparkSession, "fixity") as materialize:
        return checkpoint(
            compare_trees(
                build_merkle_trees(records, materialize, config), len(replicas), config
            )
        )


def build_merkle_trees(
    records: DataFrame,
    materialize: MaterializeFn,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> list[DataFrame]:
    """Build a tree per ``replica`` and ``archive``, and return one DataFrame per level from leaves to roots.

    Every node has a start ``offset`` and a SHA-256 ``digest``. Record contents are never shuffled.
    """
    hashed = records.select(
        "replica",
        "archive",
        "split",
        "ordinal",
        (octet_length("record") + len(RECORD_SEPARATOR)).alias("size"),
        sha2("record", 256).alias("digest"),
        get_header_field(col("record"), "WARC-Record-ID").alias("record_id"),
        get_header_field(col("record"), "WARC-Target-URI").alias("target_uri"),
    )
    with_offsets = with_exclusive_running_total(
        materialize(hashed),
        col("size"),
        "before",
        group=["replica", "archive"],
        section="split",
        order=["ordinal"],
    )
    offset = greatest(col("before") - len(VERSION_PREFIX), lit(0))
    levels = [
        materialize(
            with_offsets.select(
                "replica",
                "archive",
                offset.alias("offset"),
                "digest",
                "record_id",
                "target_uri",
            )
        )
    ]
    for level in range(config.range_levels + 1):
        children = sort_array(collect_list(struct("offset", "digest")))
        by_parent = levels[-1].groupBy(
            "replica", "archive", config.parent_offset(level).alias("parent")
        )
        digests = by_parent.agg(sha2(to_json(children), 256).alias("digest"))
        levels.append(materialize(digests.withColumnRenamed("parent", "offset")))
    return levels


def compare_trees(
    levels: Sequence[DataFrame],
    replica_count: int,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return a row for each intact file and for each record not found at the same offset in all replicas.

    The columns are ``archive``, ``status``, ``replica``, ``offset``, ``record_id``, ``target_uri`` and
    ``copies``, the number of replicas with identical bytes. With three or more replicas, the one that
    disagrees with the majority is the corrupted one. The status is one of:

    - ``intact``: the file is identical in all replicas;
    - ``moved``: all replicas have the record, but earlier content changed in length;
    - ``altered``: all replicas have a record with this id or at this offset, but the bytes differ;
    - ``unmatched``: at least one replica has no corresponding record. An empty file counts as missing.
    """
    roots = _with_replica_count(levels[-1], *NODE_KEY, "digest")
    mismatched = roots.filter(col("copies") < replica_count)
    for level in reversed(range(len(levels) - 1)):
        parents = checkpoint(mismatched.selectExpr("archive", "offset AS parent"))
        level_nodes = levels[level].withColumn("parent", config.parent_offset(level))
        children = level_nodes.join(parents, ["archive", "parent"], "left_semi")
        mismatched = _with_replica_count(children, *NODE_KEY, "digest").filter(
            col("copies") < replica_count
        )

    is_changed = col("copies") < replica_count

    def is_changed_in_all_replicas(key: Column) -> Column:
        replicas = collect_set(when(is_changed, col("replica"))).over(
            Window.partitionBy("archive", key)
        )
        return size(replicas) == replica_count

    is_altered = is_changed_in_all_replicas(
        coalesce("record_id", "digest")
    ) | is_changed_in_all_replicas(col("offset"))
    status = (
        when(~is_changed, "moved").when(is_altered, "altered").otherwise("unmatched")
    )
    discrepancies = _with_replica_count(mismatched, "archive", "digest").select(
        "archive",
        status.alias("status"),
        "replica",
        "offset",
        "record_id",
        "target_uri",
        "copies",
    )
    intact = (
        roots.filter(~is_changed)
        .select("archive", lit("intact").alias("status"), "copies")
        .distinct()
    )
    return discrepancies.unionByName(intact, allowMissingColumns=True)


def _with_replica_count(nodes: DataFrame, *keys: str) -> DataFrame:
    """Add ``copies``, the number of replicas that have a node with the same ``keys``."""
    return nodes.withColumn(
        "copies", size(collect_set("replica").over(Window.partitionBy(*keys)))
    )
