"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are the square roots of relative n-gram frequencies, which normalizes for text length.
Each n-gram is hashed both verbatim and by word shape, so low-quality text is detected even when its
words were not seen in training. Scores depend only on the text; a null or empty text is scored by
the intercept alone. With no training examples, every score is 0.5.

Training partitions the examples into shards of bounded size. In each epoch, every shard applies
follow-the-regularized-leader updates one example at a time, and the accumulators are averaged across
shards (McMahan et al. 2013; McDonald et al. 2010). The model is independent of the input partitioning.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, octet_length, pmod, xxhash64

from ratecast.llm.batches import (
    GOLDEN_GAMMA,
    changes,
    count_hashes_by_text,
    expand_group_indices,
    mix64,
    hash_spans,
    split_words,
    chunk_texts,
    hash_words,
)
from ratecast.llm.documents import text_or_empty
from ratecast.operators.lookups import lookup
from ratecast.sources.workspace import checkpoint, staging

THRESHOLD = 0.5
# Each word produces several features, so intermediate arrays are about 60x the size of the input text.
SLICE_BYTES = 2**18


@dataclass(frozen=True)
class TrainingConfig:
    """Feature settings, optimizer hyperparameters and size limits for a training run.

    Training uses the full text of at most ``max_examples`` labeled documents, sampled by a hash of
    their id. ``alpha`` and ``beta`` control the per-feature learning rate.
    """

    longest_ngram: int = 2
    feature_bits: int = 18
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    max_examples: int = 50_000
    shard_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. ``weights`` holds one weight per hashed feature, followed by the intercept."""

    training: TrainingConfig
    weights: np.ndarray

    def score(self) -> Column:
        """Return a column with the predicted probability that a document's label is 1."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for chunk in chunk_texts(texts, SLICE_BYTES):
                text_idx, feature_idx, values = features(texts[chunk], self.training)
                margins[chunk] = np.bincount(
                    text_idx,
                    self.weights[feature_idx] * values,
                    chunk.stop - chunk.start,
                )
            return pa.array(_sigmoid(margins + self.weights[-1]))

        return arrow_udf(predict_proba, "double")(text_or_empty())


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on documents whose ``doc_id`` has a ``label`` of 0 or 1. Multiple labels for an id are averaged."""
    state = np.zeros((2, 2**config.feature_bits + 1))
    with staging(docs.sparkSession, "examples") as materialize:
        examples = materialize(
            _sample_training_examples(docs, labels, config.max_examples)
        )
        num_shards = math.ceil(
            (examples.agg(F.sum("size")).first()[0] or 0) / config.shard_bytes
        )
        for epoch in range(config.epochs if num_shards else 0):
            shuffled = examples.withColumn(
                "order", xxhash64("doc_id", "text", lit(epoch))
            )
            state += _compute_mean_update(shuffled, num_shards, state, config)
    return QualityModel(config, _ftrl_weights(*state, config))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column, which is 1 when the score is at least 0.5."""
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep only the documents for which the model predicts 1."""
    return docs.filter(model.score() >= THRESHOLD)


def features(
    texts: pa.Array, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as sparse unit vectors in COO format (text index, feature index, value), sorted by text."""
    words, offsets = split_words(texts)
    ngram_sizes = np.arange(1, config.longest_ngram + 1)
    group_idx, positions = expand_group_indices(
        np.maximum(np.diff(offsets)[:, None] - ngram_sizes + 1, 0).ravel()
    )
    text_idx, size_idx = np.divmod(group_idx, len(ngram_sizes))
    starts = offsets[text_idx] + positions
    stops = starts + ngram_sizes[size_idx]
    hashes = hash_words(words)
    ngrams = [
        hash_spans(tokens, starts, stops)
        for tokens in (hashes, _hash_word_shapes(words, hashes, offsets))
    ]
    text_idx, feature_idx, counts = count_hashes_by_text(
        np.tile(text_idx, 2), np.concatenate(ngrams), config.feature_bits
    )
    return (
        text_idx,
        feature_idx.view(np.int64),
        np.sqrt(counts / np.bincount(text_idx, counts)[text_idx]),
    )


def _hash_word_shapes(
    words: pa.Array, hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Hash each word's shape: its case, its character classes and whether it repeats the previous word."""
    shapes = changes(hashes, expand_group_indices(np.diff(offsets))[0]).astype(
        np.uint64
    )
    trimmed = pc.utf8_rtrim(words, ".,")
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = 2 * shapes + predicate(trimmed).to_numpy(zero_copy_only=False)
    return mix64(shapes + GOLDEN_GAMMA)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labeled documents with the smallest id hashes, dropping duplicate rows."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    valid_labels = checkpoint(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter with a safety margin so that tasks don't each send max_examples rows to the final limit.
    candidates = valid_labels.filter(
        sample_key <= (2 * max_examples + 100) / max(valid_labels.count(), 1)
    )
    sampled_labels = checkpoint(
        candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    examples = lookup(
        docs.select("doc_id", text_or_empty().alias("text")), sampled_labels, ["doc_id"]
    )
    return examples.distinct().withColumn("size", octet_length("text") + 1)


def _compute_mean_update(
    examples: DataFrame, num_shards: int, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Run one epoch and return the per-feature accumulator deltas, averaged across shards."""

    def train_shard(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, state, config)

    sharded = examples.withColumn(
        "shard", pmod("order", lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature long, z double, n double"
    )
    totals = (
        deltas.groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    total_delta = np.zeros_like(state)
    total_delta[:, totals["feature"].to_numpy()] = (
        totals["z"].to_numpy(),
        totals["n"].to_numpy(),
    )
    return total_delta / num_shards


def _train_shard(
    shard: pa.Table, initial_state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Run one FTRL pass over a shard and return the deltas of accumulators ``z`` and ``n`` for each updated feature."""
    z, n = state = initial_state.copy()
    intercept_idx = len(z) - 1
    shard = shard.sort_by("order")
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    for chunk in chunk_texts(texts, SLICE_BYTES):
        text_idx, feature_idx, feature_values = features(texts[chunk], config)
        offsets = np.searchsorted(text_idx, np.arange(chunk.stop - chunk.start + 1))
        for label, (start, stop) in zip(labels[chunk], pairwise(offsets)):
            active = np.append(feature_idx[start:stop], intercept_idx)
            values = np.append(feature_values[start:stop], 1.0)
            old_n = n[active]
            weights = _ftrl_weights(z[active], old_n, config)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[active] = new_n = old_n + gradient**2
            z[active] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
            )
    deltas = state - initial_state
    updated = np.flatnonzero(deltas.any(axis=0))
    return pa.table(
        {"feature": updated, "z": deltas[0, updated], "n": deltas[1, updated]}
    )


def _ftrl_weights(z: np.ndarray, n: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Return the weights that minimize the cumulative regularized, linearized loss; 0 where ``abs(z) <= l1``."""
    soft_thresholded = z - np.clip(z, -config.l1, config.l1)
    return -soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
