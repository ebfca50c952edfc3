"""Recompression of word sequences, so that identical passages get identical interior symbols (Jeż 2016).

Each level replaces runs of a repeated symbol with new symbols, then does the same for pairs of a "left"
and a "right" symbol. A symbol's id is a hash of its content, and its side is a hash of its id, so all
tasks assign the same ids without a shared dictionary.

Each symbol records its context (``reach_start:reach_stop``): the words that determine it, namely its own
and a few on either side. A passage that contains a symbol's context produces that symbol wherever it occurs.
"""

from typing import NamedTuple

import numpy as np

from ratecast.llm.batches import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    counts_to_offsets,
    hash_spans,
)


class Symbols(NamedTuple):
    """Symbol ids (``names``) with their word spans ``start:stop`` and context spans ``reach_start:reach_stop``."""

    names: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    reach_start: np.ndarray
    reach_stop: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def recompress(word_hashes: np.ndarray, levels: int) -> Symbols:
    """Return one symbol per word, followed by the symbols created at each level."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    sequence = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    all_symbols = [sequence]
    for level in range(levels):
        sequence, run_idx = _compress_runs(sequence, word_hashes)
        all_symbols.append(sequence.take(run_idx))
        sequence, pair_idx = _compress_pairs(sequence, level)
        all_symbols.append(sequence.take(pair_idx))
    return Symbols(*map(np.concatenate, zip(*all_symbols)))


def find_window_anchors(
    word_hashes: np.ndarray, word_lengths: np.ndarray, window: int, levels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor index of the window starting at each word, and the key for each anchor index.

    A window's anchor is the longest symbol, measured by ``word_lengths``, whose context lies within the
    window. The key hashes the symbol's id and its context. Identical windows therefore have identical
    keys, and adjacent windows usually share an anchor.
    """
    symbols = recompress(word_hashes, levels)
    context_widths = symbols.reach_stop - symbols.reach_start
    eligible = np.flatnonzero(
        (context_widths <= window)
        & (symbols.reach_start >= 0)
        & (symbols.reach_stop <= len(word_hashes))
    )
    symbols = symbols.take(eligible)
    context_widths = context_widths[eligible]
    offsets = counts_to_offsets(word_lengths)
    # Break length ties by lowest symbol index, which is also consistent across identical windows.
    priorities = ((offsets[symbols.stop] - offsets[symbols.start]) << 32) - np.arange(
        len(context_widths)
    )

    max_priority = np.zeros(len(word_hashes) + 1, np.int64)
    for width in range(1, window + 1):
        max_priority = np.maximum(max_priority[:-1], max_priority[1:])
        symbol_idx = np.flatnonzero(context_widths == width)
        np.maximum.at(
            max_priority, symbols.reach_start[symbol_idx], priorities[symbol_idx]
        )
    return -max_priority & 0xFFFFFFFF, symbols.names ^ hash_spans(
        word_hashes, symbols.reach_start, symbols.reach_stop
    )


def _merge_symbols(
    symbols: Symbols, is_group_start: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Merge each group of consecutive symbols, keeping its first id. Also return each group's first and last index."""
    first = np.flatnonzero(is_group_start)
    last = np.append(first[1:], len(is_group_start)) - 1
    context = np.minimum.reduceat(symbols.reach_start, first), np.maximum.reduceat(
        symbols.reach_stop, first
    )
    return (
        Symbols(
            symbols.names[first], symbols.start[first], symbols.stop[last], *context
        ),
        first,
        last,
    )


def _neighbour_extents(
    symbols: Symbols, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context start of the symbol before each group and the context stop of the one after (out of bounds if none)."""
    return (
        np.append(-1, symbols.reach_start)[first],
        np.append(symbols.reach_stop, symbols.stop[-1] + 1)[last + 1],
    )


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Replace each run of a repeated symbol with a new symbol. Return the sequence and the new symbols' indices."""
    merged, first, last = _merge_symbols(symbols, changes(symbols.names))
    run_idx = np.flatnonzero(last > first)
    merged.names[run_idx] = mix64(
        merged.names[run_idx] + GOLDEN_GAMMA * (last - first)[run_idx].view(np.uint64)
    )

    # One adjacent word is enough context to end a run, unless it could belong to another copy of the symbol.
    left_extent, right_extent = _neighbour_extents(symbols, first, last)
    left_extent = np.where(
        word_hashes[merged.start - 1] == word_hashes[merged.stop - 1],
        left_extent,
        merged.start - 1,
    )
    right_extent = np.where(
        word_hashes.take(merged.stop, mode="clip") == word_hashes[merged.start],
        right_extent,
        merged.stop + 1,
    )
    np.minimum(merged.reach_start, left_extent, out=merged.reach_start)
    np.maximum(merged.reach_stop, right_extent, out=merged.reach_stop)
    return merged, run_idx


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Replace each adjacent left-right pair with a new symbol. Return the sequence and the new symbols' indices."""
    is_left = (mix64(symbols.names + np.uint64(level)) & 1).astype(bool)
    merged, first, last = _merge_symbols(
        symbols, is_left | ~np.append(False, is_left[:-1])
    )
    pair_idx = np.flatnonzero(last > first)
    merged.names[pair_idx] = mix64(
        merged.names[pair_idx] * GOLDEN_GAMMA + symbols.names[last[pair_idx]]
    )

    # An unpaired symbol's context includes the neighbor it could have been paired with.
    left_extent, right_extent = _neighbour_extents(symbols, first, last)
    np.minimum(
        merged.reach_start,
        np.where(is_left[first], merged.start, left_extent),
        out=merged.reach_start,
    )
    np.maximum(
        merged.reach_stop,
        np.where(is_left[last], right_extent, merged.stop),
        out=merged.reach_stop,
    )
    return merged, pair_idx
