"""Vectorized helpers for chunking, tokenizing and hashing Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A chunk's intermediate arrays take tens of times as much memory as its text.
SLICE_BYTES = 2**20
ROW_OVERHEAD_BYTES = 256
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def chunk_by_size(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Return consecutive slices, grouping items whose start offsets fall in the same ``chunk_size`` interval."""
    starts = np.flatnonzero(
        changes(counts_to_offsets(sizes)[:-1] // chunk_size)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def chunk_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Chunk whole texts by byte size, to bound task memory regardless of Spark's batch size."""
    return chunk_by_size(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, slice_bytes
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying ``chunk_texts`` to their ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"]))


def split_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts on ASCII whitespace, and return the flattened words and each text's offset into them."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        counts_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: pa.LargeStringArray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
    padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(7, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    block_counts = (np.diff(offsets) + 7) // 8
    word_idx, block_idx = expand_group_indices(block_counts)
    starts = offsets[word_idx] + 8 * block_idx
    remaining_bytes = (offsets[word_idx + 1] - starts).view(np.uint64)
    blocks = uint64_view[starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return mix64(
        np.add.reduceat(
            mix64(blocks + remaining_bytes * GOLDEN_GAMMA),
            counts_to_offsets(block_counts)[:-1],
        )
    )


def hash_spans(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial rolling hash of each ``hashes[start:stop]``."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])


def count_hashes_by_text(
    text_ids: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of text index and leading ``bits`` of a hash, with their counts."""
    packed_keys, counts = np.unique(
        (text_ids.view(np.uint64) << bits) | (hashes >> (64 - bits)), return_counts=True
    )
    return (
        (packed_keys >> bits).view(np.int64),
        packed_keys & np.uint64(2**bits - 1),
        counts,
    )
