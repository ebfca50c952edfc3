"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl (2020) for the signatures, and Moulton and Jiang (2018) for the similarity. When no shingle
repeats within a text, the similarity equals the standard Jaccard similarity of the shingle sets.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecast.llm.batches import (
    GOLDEN_GAMMA,
    changes,
    count_hashes_by_text,
    expand_group_indices,
    mix64,
    hash_spans,
    split_words,
    hash_words,
)

SHINGLE_BITS = 44
ARRIVALS_AT_ONCE = 2**15
MATRIX_COLUMNS = 2**11


class Shingles(NamedTuple):
    """Distinct shingles of a batch of texts, sorted by text and hash. ``shares`` are weights that sum to 1 per text."""

    texts: np.ndarray
    hashes: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray


def build_weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build frequency-weighted shingles of ``width`` lowercase words. A shorter or empty text yields one shingle."""
    words, offsets = split_words(pc.utf8_lower(texts))
    shingles_per_text = np.maximum(np.diff(offsets) - width + 1, 1)
    text_idx, positions = expand_group_indices(shingles_per_text)
    starts = offsets[text_idx] + positions
    hashes = hash_spans(
        hash_words(words), starts, np.minimum(starts + width, offsets[text_idx + 1])
    )
    text_idx, hashes, counts = count_hashes_by_text(text_idx, hashes, SHINGLE_BITS)
    return Shingles(
        text_idx,
        hashes,
        counts / shingles_per_text[text_idx],
        np.searchsorted(text_idx, np.arange(len(texts) + 1)),
    )


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Compute ProbMinHash signatures: for each text and slot, a fingerprint of the earliest-arriving shingle.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate and arrivals
    assigned to random slots. The probability that two texts match in a slot equals their similarity.
    A process stops early once its arrival time exceeds the current minimum in every slot of its text.
    """
    text_count = len(shingles.bounds) - 1
    # Positive floats sort like their bit patterns, so one integer can pack the arrival time and the fingerprint.
    min_arrivals = np.full((text_count, num_slots), np.iinfo(np.uint64).max, np.uint64)
    text_idx = shingles.texts
    seeds = mix64(shingles.hashes + GOLDEN_GAMMA)
    rates = shingles.shares
    last_elapsed, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = max(1, min(ARRIVALS_AT_ONCE // len(seeds), num_slots))
        random_bits = mix64(
            seeds[:, None]
            + GOLDEN_GAMMA
            * np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
        )
        intervals = -np.log(((random_bits >> 32) + 0.5) / 2**32)
        intervals[:, 0] += last_elapsed
        elapsed = np.cumsum(intervals, axis=1) if batch_size > 1 else intervals
        times = (
            (elapsed / rates[:, None])
            .astype(np.float32)
            .view(np.uint32)
            .astype(np.uint64)
        )
        arrivals = (times << 32) | (seeds[:, None] >> 32)
        slot_idx = (((random_bits & 0xFFFFFFFF) * num_slots) >> 32).view(np.int64)
        np.minimum.at(
            min_arrivals.ravel(),
            (text_idx[:, None] * num_slots + slot_idx).ravel(),
            arrivals.ravel(),
        )

        active = np.flatnonzero(arrivals[:, -1] < min_arrivals.max(axis=1)[text_idx])
        text_idx = text_idx[active]
        seeds = seeds[active]
        rates = rates[active]
        last_elapsed = elapsed[active, -1]
        num_drawn += batch_size
    return min_arrivals & 0xFFFFFFFF


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, salting by position so that different bands hash differently."""
    salted = mix64(
        signatures
        + GOLDEN_GAMMA * np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)
    )
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def similarity(shingles: Shingles, text_idx: int, other: int) -> float:
    """Return the probability Jaccard similarity of two texts: the sum over shared i of 1 / sum_j max(x_j/x_i, y_j/y_i)."""
    left, right = (slice(*shingles.bounds[idx : idx + 2]) for idx in (text_idx, other))
    _, left_idx, right_idx = np.intersect1d(
        shingles.hashes[left], shingles.hashes[right], True, return_indices=True
    )
    x = shingles.shares[left][left_idx]
    y = shingles.shares[right][right_idx]
    # Sorted by y/x, the maximum is x_j/x_i for j <= i and for shingles only in x, and y_j/y_i otherwise.
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - x.sum() + np.cumsum(x)) / x + (1 - np.cumsum(y)) / y))
    )


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Return a matrix of upper bounds on the ``similarity`` of each pair of distinct texts.

    If two texts have fractions a and b of their weight on shared shingles, their similarity is at most
    ab / (a + b - ab), with equality when no shingle repeats. Matrix products give a and b for all pairs.
    """
    text_count = len(shingles.bounds) - 1
    order = np.argsort(shingles.hashes)
    is_new_hash = changes(shingles.hashes[order])
    is_shared = ~(is_new_hash & np.roll(is_new_hash, -1))
    shared_idx = order[is_shared]
    columns = np.cumsum(is_new_hash[is_shared]) - 1

    shared_weight = np.zeros((text_count, text_count))
    for first_column in range(0, columns.max(initial=-1) + 1, MATRIX_COLUMNS):
        block = slice(
            *np.searchsorted(columns, [first_column, first_column + MATRIX_COLUMNS])
        )
        matrix = np.zeros((text_count, columns[block.stop - 1] - first_column + 1))
        matrix[shingles.texts[shared_idx[block]], columns[block] - first_column] = (
            shingles.shares[shared_idx[block]]
        )
        shared_weight += matrix @ np.sign(matrix).T
    product = shared_weight * shared_weight.T
    return product / np.maximum(
        shared_weight + shared_weight.T - product, np.finfo(float).tiny
    )
