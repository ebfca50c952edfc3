"""Histogram-based random forests, trained from aggregates, for datasets with many rows and few features.

Trees split only at bin edges, so they cannot distinguish examples in the same *cell*, i.e. those that
share a bin for every feature. Each tree uses a Poisson bootstrap sample, so choosing a split needs only
each cell's sample count (``draws``) and sum of sampled labels (``totals``). After one pass over the
examples, each tree level takes one pass over these aggregates and yields the same splits as the sampled
examples would. In a sparse (``thin``) cell, the raw examples take far less space than the per-tree
aggregates, so they are stored as is and resampled deterministically on each pass.

Training follows the rules of MLlib's ``RandomForestRegressor`` and produces a ``RandomForestRegressionModel``.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, posexplode, xxhash64

from ratecast.models.mllib import ForestSpec, forest_of_nodes
from ratecast.session import run_concurrently, session_settings
from ratecast.sources.workspace import SHUFFLE_CLEANUP_KEY, staging

NUM_BINS = 32
CELL_COLUMN = "forest_cell"
# Feature values are quantised to multiples of this step when computing bin edges.
EDGE_STEP = 2**-10
# Chunk sizes for operations vectorised across all trees, chosen to keep the working set in the CPU cache.
EXAMPLES_AT_ONCE = 256
RUNS_AT_ONCE = 24
CELLS_AT_ONCE = 64
# For cells with fewer examples than this, resampling is faster than reading stored aggregates.
MIN_EXAMPLES_TO_AGGREGATE = 16
# Approximate maximum number of examples a task sorts at a time.
SORT_BUFFER_EXAMPLES = 1_000_000
# Maximum examples per stored row, chosen so that their sample counts fit in 16 bits.
EXAMPLES_PER_BLOCK = 7000
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}
# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_EXAMPLE_DTYPE = np.dtype([("cell", "i8"), ("hash", "i8"), ("label", "f8")])
# Trees use a heap layout: node n has children 2n + 1 and 2n + 2. A leaf has zero gain and routes all cells left.
_NODE_DTYPE = np.dtype(
    [
        ("draws", "f8"),
        ("total", "f8"),
        ("gain", "f8"),
        ("feature", "i8"),
        ("last_left_bin", "u1"),
    ]
)
_SPLITS_SCHEMA = (
    "tree long, node long, draws double, total double, "
    "gain double, feature long, last_left_bin long, left_draws double, left_total double"
)


def grow_forests(
    examples_df: DataFrame,
    keys: Sequence[str],
    edges: Mapping[str, np.ndarray],
    specs: Sequence[ForestSpec],
) -> list[RandomForestRegressionModel]:
    """Fit one forest per spec to the ``label`` of all examples, using ``edges`` from ``compute_bin_edges``.

    An example's bootstrap counts depend only on its ``keys`` and the seed, not on partitioning. A smaller forest
    is the first trees and top levels of a larger one, so specs that differ only in size are trained together.
    """
    spark = examples_df.sparkSession
    nodes_by_spec = {}
    for seed in {spec.forest.seed for spec in specs}:
        seed_specs = [spec for spec in specs if spec.forest.seed == seed]
        with staging(spark, "forest-sums") as stage, session_settings(
            spark, {SHUFFLE_CLEANUP_KEY: "true"}
        ):
            aggregates_df = stage(
                aggregate_by_cell(
                    examples_df,
                    keys,
                    edges,
                    max(spec.forest.trees for spec in seed_specs),
                    seed,
                )
            )
            example_count = aggregates_df.agg(F.sum("examples")).first()[0]
            for features, min_leaf_fraction in {
                (spec.features, spec.least_leaf_share) for spec in seed_specs
            }:
                matching_specs = [
                    spec
                    for spec in seed_specs
                    if (spec.features, spec.least_leaf_share)
                    == (features, min_leaf_fraction)
                ]
                trees, depth = max(spec.forest.trees for spec in matching_specs), max(
                    spec.forest.depth for spec in matching_specs
                )
                digits = [list(edges).index(name) for name in features]
                with session_settings(spark, _SMALL_BATCH_CONF):
                    nodes_by_spec |= dict.fromkeys(
                        matching_specs,
                        _grow_trees(
                            aggregates_df,
                            digits,
                            trees,
                            depth,
                            seed,
                            min_leaf_fraction * example_count,
                        ),
                    )
    return run_concurrently(
        spark,
        [
            partial(
                forest_of_nodes, spark, _build_node_table(nodes_by_spec[s], s, edges), s
            )
            for s in specs
        ],
        4,
    )


def compute_bin_edges(
    examples_df: DataFrame, features: Sequence[str], weight: Column | None = None
) -> dict[str, np.ndarray]:
    """Compute approximately equal-frequency bin edges for each feature.

    Each row counts as ``weight`` examples, or as one if no weight is given.
    """
    quantised_values = posexplode(
        F.array(*(floor(col(name) / EDGE_STEP) for name in features))
    )
    count_expr = F.count("*") if weight is None else F.sum(weight)
    counts_df = (
        examples_df.select("*", quantised_values)
        .groupBy("pos", "col")
        .agg(count_expr.alias("count"))
    )
    counts_pdf = counts_df.toArrow().to_pandas().sort_values("col")
    edges = {}
    for feature_index, feature_pdf in counts_pdf.groupby("pos"):
        values = feature_pdf["col"].to_numpy(float)
        counts = feature_pdf["count"].to_numpy()
        edge_indices = np.arange(min(NUM_BINS, len(values)) - 1)
        quantile_indices = np.searchsorted(
            counts.cumsum() - counts / 2, (edge_indices + 1) * counts.sum() / NUM_BINS
        )
        # Shift quantiles that land on the same frequent value to the following values, so that no bin is lost.
        bin_starts = (
            np.maximum.accumulate(quantile_indices - edge_indices).clip(
                1, len(values) - len(edge_indices)
            )
            + edge_indices
        )
        edges[features[feature_index]] = (
            (values[bin_starts - 1] + 1 + values[bin_starts]) / 2 * EDGE_STEP
        )
    return edges


def build_cell_encoder(edges: Mapping[str, np.ndarray]) -> PipelineModel:
    """Build a pipeline that adds ``CELL_COLUMN``, a cell ID whose base-``NUM_BINS`` digits are the row's bin indices."""
    if NUM_BINS ** len(edges) > 2**63:
        raise ValueError(f"The bins of {len(edges)} features don't fit one number.")
    bin_cols = [f"{name}_bin" for name in edges]
    # Bucketizer requires at least two buckets, even for a constant feature.
    splits = [
        [-math.inf, *(feature_edges.tolist() or [0.0]), math.inf]
        for feature_edges in edges.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(edges), outputCols=bin_cols
    )
    cell_id_sql = " + ".join(
        f"bigint({name}) * {NUM_BINS**position}"
        for position, name in enumerate(bin_cols)
    )
    return PipelineModel(
        [
            bucketizer,
            SQLTransformer(
                statement=f"SELECT *, {cell_id_sql} AS {CELL_COLUMN} FROM __THIS__"
            ),
        ]
    )


def sample_bootstrap_counts(hashes: np.ndarray, trees: int) -> np.ndarray:
    """Return bootstrap counts of shape (trees, examples), from a SplitMix64 stream seeded by each example's hash."""
    counters = np.arange(1, math.ceil(trees / 4) + 1, dtype=np.uint64)
    bits = hashes.view(np.uint64)[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return _take(_POISSON_LOOKUP, bits.view(np.uint16)).T[:trees]


def aggregate_by_cell(
    examples_df: DataFrame,
    keys: Sequence[str],
    edges: Mapping[str, np.ndarray],
    trees: int,
    seed: int,
) -> DataFrame:
    """Aggregate examples by cell, returning one row of packed arrays per block of examples.

    ``cells`` lists the block's dense cells, with their per-tree sample counts in ``draws`` and sampled label
    sums in ``totals``. ``thin`` holds the cell, hash and label of each example in a sparse cell. A cell may
    span several blocks, whose partial aggregates are additive.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sorted_examples in _sort_by_cell(batches):
            for start in range(0, len(sorted_examples), EXAMPLES_PER_BLOCK):
                yield _pack_block(
                    sorted_examples[start : start + EXAMPLES_PER_BLOCK], trees
                )

    return (
        build_cell_encoder(edges)
        .transform(examples_df)
        .select(CELL_COLUMN, xxhash64(lit(seed), *keys).alias("hash"), "label")
        .hint("rebalance", CELL_COLUMN)
        .mapInArrow(
            aggregate_partition,
            "examples long, cells binary, draws binary, totals binary, thin binary",
        )
    )


def _sort_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield all rows as bounded-size ``_EXAMPLE_DTYPE`` arrays, each sorted by cell independently."""
    for first_batch in batches:
        table = pa.Table.from_batches(
            [
                first_batch,
                *islice(batches, SORT_BUFFER_EXAMPLES // max(len(first_batch), 1)),
            ]
        )
        examples = np.empty(len(table), _EXAMPLE_DTYPE)
        for name, column in zip(_EXAMPLE_DTYPE.names, table.columns):
            examples[name] = column.to_numpy()
        yield examples.take(examples["cell"].argsort())


def _pack_block(examples: np.ndarray, trees: int) -> pa.RecordBatch:
    """Pack examples into one ``aggregate_by_cell`` output row. They must be sorted by cell."""
    if not np.isfinite(examples["label"]).all():
        raise ValueError("Labels must be finite.")
    _, cell_sizes = np.unique(examples["cell"], return_counts=True)
    is_sparse = np.repeat(cell_sizes < MIN_EXAMPLES_TO_AGGREGATE, cell_sizes)
    cells, counts, label_sums = _compute_bootstrap_sums(
        examples.compress(~is_sparse), trees
    )
    arrays = {
        "cells": cells,
        "draws": counts.astype(np.uint16),
        "totals": label_sums,
        "thin": examples.compress(is_sparse),
    }
    return pa.record_batch(
        {"examples": [len(examples)]}
        | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _compute_bootstrap_sums(
    examples: np.ndarray, trees: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell ID and per-tree sample counts and label sums for each run of consecutive examples in a cell."""
    is_run_start = np.diff(examples["cell"], prepend=-1) != 0
    run_ids = is_run_start.cumsum() - 1
    sums = np.zeros((2 * is_run_start.sum(), trees))
    # The cost of the matrix product below scales with examples times runs, so limit both per chunk.
    chunk_starts = np.union1d(
        np.flatnonzero(is_run_start)[::RUNS_AT_ONCE],
        np.arange(0, len(run_ids), EXAMPLES_AT_ONCE),
    )
    for start, end in pairwise([*chunk_starts.tolist(), len(run_ids)]):
        chunk = examples[start:end]
        rows = 2 * (run_ids[start:end] - run_ids[start])
        # Each run has two matrix rows: one counts its examples and the other sums their labels.
        agg_matrix = np.zeros((rows[-1] + 2, len(rows)))
        columns = np.arange(len(rows))
        agg_matrix[rows, columns], agg_matrix[rows + 1, columns] = 1, chunk["label"]
        sums[2 * run_ids[start] :][
            : len(agg_matrix)
        ] += agg_matrix @ sample_bootstrap_counts(chunk["hash"], trees).T.astype(
            np.float64
        )
    return examples["cell"][is_run_start], sums[::2], sums[1::2]


def sample_feature_subsets(
    num_features: int, trees: int, level: int, seed: int
) -> np.ndarray:
    """Sample the candidate features for each tree and node at a level: a random third, or all for a single tree."""
    random_keys = np.random.default_rng([seed % 2**64, level]).random(
        (trees, 2**level, num_features)
    )
    return random_keys.argsort()[
        ..., : math.ceil(num_features / 3) if trees > 1 else num_features
    ]


def _grow_trees(
    aggregates_df: DataFrame,
    digits: Sequence[int],
    trees: int,
    depth: int,
    seed: int,
    min_leaf_samples: float,
) -> np.ndarray:
    """Grow trees level by level and return a ``_NODE_DTYPE`` array indexed by tree and node.

    ``digits`` gives each feature's digit position in the cell ID. Tasks build partial histograms from
    their cells, which are then shuffled by tree and merged to find the best splits.
    """
    nodes = np.zeros((trees, 2 ** (depth + 2)), _NODE_DTYPE)
    nodes["last_left_bin"] = NUM_BINS
    blocks_df = aggregates_df.drop("examples").coalesce(
        aggregates_df.sparkSession.sparkContext.defaultParallelism
    )
    for level in range(max(depth, 1)):
        feature_subsets = sample_feature_subsets(len(digits), trees, level, seed)

        def find_tree_splits(histograms: pa.Table) -> pa.Table:
            return _find_best_splits(
                histograms, feature_subsets, max(min_leaf_samples, 1)
            )

        splits = (
            blocks_df.mapInArrow(
                partial(
                    _build_histograms, digits, nodes[:, : 2**level], feature_subsets
                ),
                "tree long, histogram binary",
            )
            .groupBy("tree")
            .applyInArrow(find_tree_splits, _SPLITS_SCHEMA)
            .toArrow()
        )
        tree = splits["tree"].to_numpy()
        node = splits["node"].to_numpy()
        for field in _NODE_DTYPE.names:
            nodes[field][tree, node] = splits[field].to_numpy()
        for field in ("draws", "total"):
            nodes[field][tree, 2 * node + 1] = splits[f"left_{field}"].to_numpy()
            nodes[field][tree, 2 * node + 2] = (
                nodes[field][tree, node] - nodes[field][tree, 2 * node + 1]
            )
    return nodes


def _iter_cell_sums(
    batches: Iterator[pa.RecordBatch], trees: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield cell IDs, sample counts and label sums for the sparse and dense cells in ``aggregate_by_cell`` rows."""
    for batch in batches:
        for block in batch.to_pylist():
            yield _compute_bootstrap_sums(
                np.frombuffer(block["thin"], _EXAMPLE_DTYPE), trees
            )
            if len(cells := np.frombuffer(block["cells"], np.int64)):
                counts = np.frombuffer(block["draws"], np.uint16)
                label_sums = np.frombuffer(block["totals"])
                yield cells, counts.reshape(len(cells), -1)[
                    :, :trees
                ], label_sums.reshape(len(cells), -1)[:, :trees]


def _build_histograms(
    digits: Sequence[int],
    upper: np.ndarray,
    offered: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one histogram per tree of sample counts and label sums by candidate feature, node and bin.

    Histograms cover the level below the ``upper`` nodes; ``offered`` holds that level's feature subsets.
    """
    trees, num_nodes, subset_size = offered.shape
    # Nodes at each level are numbered consecutively across all trees, so node n has children 2n and 2n + 1.
    levels = [
        upper[:, 2**level - 1 : 2 ** (level + 1) - 1]
        for level in range(num_nodes.bit_length() - 1)
    ]
    splits = [
        (level["feature"].ravel(), level["last_left_bin"].ravel()) for level in levels
    ]
    candidate_features = np.ascontiguousarray(offered.reshape(-1, subset_size).T)
    row_offsets, roots = np.mgrid[: CELLS_AT_ONCE * len(digits) : len(digits), :trees]
    # Store counts in the real part and label sums in the imaginary part, so that one operation accumulates both.
    histograms = np.zeros((subset_size, trees * num_nodes * NUM_BINS), complex)
    buffer = np.empty(roots.shape, complex)
    for cells, counts, label_sums in _iter_cell_sums(batches, trees):
        all_bins = (cells[:, None] // NUM_BINS ** np.array(digits) % NUM_BINS).astype(
            np.uint8
        )
        for start in range(0, len(cells), CELLS_AT_ONCE):
            chunk = slice(start, start + CELLS_AT_ONCE)
            bins = all_bins[chunk]
            offsets = row_offsets[: len(bins)]
            node = roots[: len(bins)].copy()
            increments = buffer[: len(bins)]
            increments.real, increments.imag = counts[chunk], label_sums[chunk]
            for feature, last_left_bin in splits:
                goes_right = _take(bins, _take(feature, node) + offsets) > _take(
                    last_left_bin, node
                )
                node += node
                node += goes_right
            node_offsets = node * NUM_BINS
            for histogram, candidate_feature in zip(histograms, candidate_features):
                histogram_indices = node_offsets + _take(
                    bins, _take(candidate_feature, node) + offsets
                )
                np.add.at(histogram, histogram_indices.ravel(), increments.ravel())
    for tree, tree_histogram in enumerate(
        histograms.reshape(subset_size, trees, -1).swapaxes(0, 1)
    ):
        yield pa.record_batch(
            {
                "tree": [tree],
                "histogram": [
                    np.array([tree_histogram.real, tree_histogram.imag]).tobytes()
                ],
            }
        )


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by flat index using NumPy's fastest mode. Indices must be in bounds."""
    return values.take(indices, mode="clip")


def _find_best_splits(
    histograms: pa.Table, offered: np.ndarray, min_leaf_samples: float
) -> pa.Table:
    """Find the split with the largest variance reduction for each node at one level of one tree."""
    tree, (_, num_nodes, subset_size) = histograms["tree"][0].as_py(), offered.shape
    merged_histogram = sum(
        map(np.frombuffer, histograms["histogram"].to_pylist())
    ).reshape(2, subset_size, num_nodes, NUM_BINS)
    left_count, left_sum = (
        merged_histogram.cumsum(axis=3).transpose(0, 2, 1, 3).reshape(2, num_nodes, -1)
    )
    total_count = left_count[:, -1:]
    total_sum = left_sum[:, -1:]
    right_count = total_count - left_count
    right_sum = total_sum - left_sum
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left_count
            * right_count
            * ((left_sum / left_count - right_sum / right_count) / total_count) ** 2
        )
    gains = np.where(np.minimum(left_count, right_count) >= min_leaf_samples, gains, 0)
    node = np.arange(num_nodes)
    best_split = gains.argmax(axis=1)
    return pa.table(
        {
            "tree": np.full(num_nodes, tree),
            "node": node + num_nodes - 1,
            "draws": total_count[:, 0],
            "total": total_sum[:, 0],
            "gain": gains[node, best_split],
            "feature": offered[tree, node, best_split // NUM_BINS],
            "last_left_bin": np.where(
                gains[node, best_split] > 0, best_split % NUM_BINS, NUM_BINS
            ),
            "left_draws": left_count[node, best_split],
            "left_total": left_sum[node, best_split],
        }
    )


def _build_node_table(
    nodes: np.ndarray, spec: ForestSpec, edges: Mapping[str, np.ndarray]
) -> pa.Table:
    """Build the ``forest_of_nodes`` input table from the reachable nodes within the spec's tree count and depth."""
    nodes = nodes[: spec.forest.trees]
    is_reachable, is_split = np.zeros((2, *nodes.shape), bool)
    is_reachable[:, 0] = True
    for node in range(2**spec.forest.depth - 1):
        is_split[:, node] = is_reachable[:, node] & (nodes["gain"][:, node] > 0)
        is_reachable[:, 2 * node + 1] = is_reachable[:, 2 * node + 2] = is_split[
            :, node
        ]
    (tree, node), node_ids = is_reachable.nonzero(), is_reachable.cumsum(axis=1) - 1
    reachable_nodes = nodes[is_reachable]
    is_leaf = ~is_split[is_reachable]
    padded_edges = np.array(
        [
            np.pad(edges[name], (0, NUM_BINS + 1 - len(edges[name])))
            for name in spec.features
        ]
    )
    return pa.table(
        {
            "tree": tree,
            "id": node_ids[is_reachable],
            "draws": reachable_nodes["draws"],
            "total": reachable_nodes["total"],
            "gain": pa.array(reachable_nodes["gain"], mask=is_leaf),
            "feature": pa.array(reachable_nodes["feature"], mask=is_leaf),
            "threshold": pa.array(
                np.nextafter(
                    padded_edges[
                        reachable_nodes["feature"], reachable_nodes["last_left_bin"]
                    ],
                    -np.inf,
                ),
                mask=is_leaf,
            ),
            "left_id": pa.array(node_ids[tree, 2 * node + 1], mask=is_leaf),
        }
    )
