"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

Two documents share an edge when the probability Jaccard similarity of their weighted word shingles
meets the threshold. A cluster is a connected component, identified by its minimum ``doc_id``. Every
edge is verified on the full texts, and any two texts that share a band are either compared or already
known to be connected, so buckets are never capped or expanded into candidate pairs:

1. Identical texts are collapsed into one node.
2. Each node is grouped under the minimum node it shares a bucket with. Groups are hash-partitioned
   into blocks, and each block is reduced to one node per cluster, recursively. A very large group of
   near duplicates therefore takes linear time.
3. In buckets that still contain uncompared nodes, the largest cluster is not compared with itself.
   The other nodes are compared with it and with each other, one pair of blocks at a time.

Texts with no words are all duplicates of each other. Rows with a null ``doc_id`` have no cluster and
are kept. Rows that share a ``doc_id`` count as one document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from ratecast.llm.batches import split_text_batches
from ratecast.llm.components import find_connected_components
from ratecast.llm.documents import packed, text_tag, unpack_rows, text_or_empty
from ratecast.llm.probminhash import (
    hash_bands,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from ratecast.operators.lookups import salted_join
from ratecast.sources.workspace import MaterializeFn, checkpoint, staging

# Floating-point tolerance, so a similarity equal to the threshold matches despite rounding error.
ROUNDING = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold, LSH and block size settings for near-duplicate detection.

    Texts with similarity s share no band with probability (1 - s ** band_slots) ** bands, a false
    negative rate of 6 in 100,000 at the default threshold. A task compares at most two blocks at a time,
    each of about ``block_docs`` documents or ``block_bytes`` of text, whichever is smaller.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    block_docs: int = 256
    block_bytes: int = 2 * 2**20


def find_near_duplicates(
    docs: DataFrame, resemblance: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, the cluster's ``class_id`` and ``kept`` (true for the cluster's minimum id) for every row."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    with staging(docs.sparkSession, "near-duplicates") as materialize:
        hashed = texts.withColumn("digest", unhex(sha2("text", 256)))
        schema = "doc_id long, digest binary, buckets array<long>"
        sketches = materialize(
            hashed.mapInArrow(partial(_compute_lsh_bands, resemblance), schema)
        )
        sketches_with_id = sketches.filter("doc_id IS NOT NULL")
        nodes = materialize(
            sketches_with_id.groupBy("digest", "buckets").agg(
                F.min("doc_id").alias("node")
            )
        )

        bucket_members = materialize(_find_candidate_buckets(nodes))
        groups = bucket_members.groupBy("node").agg(F.min("least_node").alias("group"))
        candidates = (
            texts.withColumnRenamed("doc_id", "node").join(groups, "node").distinct()
        )
        candidates = materialize(
            candidates.withColumn("load", _text_block_bytes(resemblance))
        )
        labels = _link_within_groups(candidates, resemblance, materialize)
        roots = find_connected_components(
            _link_across_units(
                bucket_members, candidates, labels, resemblance, materialize
            ),
            materialize,
        )

        merged_labels = salted_join(
            labels, roots.withColumnRenamed("node", "label"), ["label"], "left"
        )
        clusters = nodes.join(merged_labels, "node", "left").selectExpr(
            "digest", "coalesce(root, label, node) AS least_id"
        )
        assignments = salted_join(
            sketches.select("doc_id", "digest"), clusters, ["digest"], "left"
        )
        assignments = assignments.selectExpr(
            "doc_id", "IF(doc_id IS NULL, NULL, least_id) AS class_id"
        )
        return checkpoint(assignments.selectExpr("*", "doc_id <=> class_id AS kept"))


def drop_near_duplicates(
    docs: DataFrame, resemblance: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row per cluster and every row with a null ``doc_id``, preserving all columns."""
    kept_ids = find_near_duplicates(docs, resemblance).filter("kept").select("doc_id")
    packed_docs = packed(docs, doc_id=col("doc_id").cast("long"), text_tag=text_tag())
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_tag"))
    unique_by_id = (
        packed_docs.filter("doc_id IS NOT NULL")
        .withColumn("copy_no", row_number)
        .filter("copy_no = 1")
    )
    return unpack_rows(unique_by_id.join(kept_ids, "doc_id", "left_semi")).union(
        docs.filter("doc_id IS NULL")
    )


def _compute_lsh_bands(
    resemblance: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingles = build_weighted_shingles(batch["text"], resemblance.shingle_words)
        hashes = hash_bands(
            compute_signatures(shingles, resemblance.bands * resemblance.band_slots),
            resemblance.bands,
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(0, hashes.size + 1, resemblance.bands), hashes.ravel()
        )
        yield batch.select(["doc_id", "digest"]).append_column("buckets", buckets)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with more than one node, along with each bucket's ``least_node``."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_bounds = entries.groupBy("bucket").agg(
        F.min("node").alias("least_node"), F.max("node").alias("greatest_node")
    )
    return salted_join(
        entries,
        bucket_bounds.filter("least_node < greatest_node").drop("greatest_node"),
        ["bucket"],
    )


def _text_block_bytes(resemblance: NearDedupConfig) -> Column:
    """Return a text's size in bytes, with a lower bound that limits a block to about ``block_docs`` texts."""
    return greatest(
        octet_length("text"), lit(resemblance.block_bytes // resemblance.block_docs)
    )


def _required_block_count(size_bytes: Column, resemblance: NearDedupConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold texts of the given sizes."""
    return ceil(F.sum(size_bytes) / resemblance.block_bytes)


def _link_within_groups(
    candidates: DataFrame,
    resemblance: NearDedupConfig,
    materialize: MaterializeFn,
    depth: int = 0,
) -> DataFrame:
    """Assign each node a ``label`` (a node connected to it) and a ``unit`` (a set needing no more internal comparisons).

    A group that fits in one block is a single unit. In larger groups each label is a unit, and the labels
    are recursively partitioned into blocks as long as that at least halves the group's block count.
    """
    group_sizes = candidates.groupBy("group").agg(
        _required_block_count(col("load"), resemblance).alias("blocks"),
        F.min("node").alias("first_node"),
    )
    with_sizes = salted_join(
        candidates.withColumn("label", col("node")), group_sizes, ["group"]
    )
    block_id = pmod(xxhash64("node", lit(depth)), "blocks")
    linked = materialize(
        _compare(with_sizes.withColumn("tile", struct("group", block_id)), resemblance)
    )
    labels = linked.select(
        "node", col("root").alias("label"), "blocks", "first_node"
    ).distinct()

    representatives = linked.filter("blocks > 1 AND node = root")
    remaining_sizes = representatives.groupBy("group", "blocks").agg(
        _required_block_count(col("load"), resemblance).alias("blocks_left")
    )
    halved_groups = checkpoint(
        remaining_sizes.filter("2 * blocks_left <= blocks").select("group")
    )
    if halved_groups.count():
        next_candidates = candidates.join(
            representatives.join(halved_groups, "group").select("node"),
            "node",
            "left_semi",
        )
        next_labels = _link_within_groups(
            materialize(next_candidates), resemblance, materialize, depth + 1
        )
        relabelled = salted_join(
            labels,
            next_labels.selectExpr("node AS label", "label AS later"),
            ["label"],
            "left",
        )
        labels = relabelled.withColumn("label", coalesce("later", "label"))
    return materialize(
        labels.selectExpr("node", "label", "IF(blocks = 1, first_node, label) AS unit")
    )


def _link_across_units(
    bucket_members: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    resemblance: NearDedupConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return the edges between labels found in buckets that contain more than one unit.

    Buckets with the same largest unit (``host``) are processed together, so similar texts that share
    many bands are not compared once per band. Nodes from the other units are flagged ``is_guest``.
    """
    labelled_members = materialize(
        bucket_members.join(labels, "node").select("bucket", "node", "label", "unit")
    )
    largest_units = (
        labelled_members.groupBy("bucket", "unit")
        .count()
        .groupBy("bucket")
        .agg(
            expr("min_by(unit, struct(-count, unit)) AS host"),
            count("*").alias("units"),
        )
        .filter("units > 1")
    )
    nodes_to_compare = salted_join(
        labelled_members, largest_units, ["bucket"]
    ).selectExpr("host", "node", "label", "unit != host AS is_guest")
    nodes_to_compare = materialize(
        nodes_to_compare.distinct().join(candidates.drop("group"), "node")
    )
    block_counts = nodes_to_compare.groupBy("host").agg(
        _required_block_count(expr("IF(is_guest, load, 0)"), resemblance).alias(
            "guest_blocks"
        ),
        _required_block_count(expr("IF(is_guest, 0, load)"), resemblance).alias(
            "host_blocks"
        ),
    )
    # Guest blocks are numbered first and paired with every other block. Host blocks are never paired with each other.
    block_expr = "IF(is_guest, pmod(xxhash64(node), guest_blocks), guest_blocks + pmod(xxhash64(node), host_blocks))"
    paired_blocks_expr = "sequence(0, guest_blocks + IF(is_guest, host_blocks, 0) - 1)"
    tiles = (
        salted_join(nodes_to_compare, block_counts, ["host"])
        .selectExpr(
            "host",
            "node",
            "label",
            "text",
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .filter("block != partner")
        .selectExpr(
            "node",
            "label",
            "text",
            "struct(host, least(block, partner), greatest(block, partner)) AS tile",
        )
    )
    return (
        _compare(tiles, resemblance)
        .filter("label != root")
        .selectExpr("label AS node", "root")
    )


def _compare(tiles: DataFrame, resemblance: NearDedupConfig) -> DataFrame:
    """Cluster the rows in each tile, replacing ``tile`` and ``text`` with ``root``, the minimum connected label."""
    threshold = resemblance.threshold - ROUNDING

    def cluster_tile(tile: pa.Table) -> pa.Table:
        shingles = build_weighted_shingles(
            tile["text"].combine_chunks(), resemblance.shingle_words
        )
        candidate_mask = np.triu(similarity_upper_bounds(shingles) >= threshold, 1)
        roots = tile["label"].to_numpy().copy()
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            for j in np.flatnonzero(candidate_mask[i] & (roots != roots[i])):
                min_root, max_root = sorted(roots[[i, j]])
                if min_root != max_root and similarity(shingles, i, j) >= threshold:
                    roots[roots == max_root] = min_root
        return tile.drop_columns(["tile", "text"]).append_column(
            "root", pa.array(roots)
        )

    schema = tiles.drop("tile", "text").withColumn("root", col("label")).schema
    return tiles.groupBy("tile").applyInArrow(cluster_tile, schema)
