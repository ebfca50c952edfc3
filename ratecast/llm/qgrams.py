"""Approximate passage matching using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of m characters that matches with at most k edits retains at least
m + 1 - q(k + 1) of its q-grams, and these lie on k + 1 adjacent diagonals (text position minus
passage position). Shared q-grams are therefore counted in half-overlapping bands of diagonals, and
only bands that meet this threshold are aligned. The filter has no false negatives.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ratecast.llm.batches import expand_group_indices, counts_to_offsets, chunk_by_size

SPACE = ord(" ")
TABLE_BITS = 22
MAX_HITS_PER_BATCH = 2**20
MAX_BANDS_PER_BATCH = 2**12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class PassageIndex(NamedTuple):
    """Passages as padded rows of code points, with their edit budgets and their q-grams sorted by hash."""

    q: int
    characters: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    gram_hashes: np.ndarray
    gram_passages: np.ndarray
    gram_places: np.ndarray
    is_listed: np.ndarray


def build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to themselves and all others to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalnum(code_points.view("U1")), code_points, np.uint32(SPACE)
    )


def normalize_texts(
    texts: Sequence[str], table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all lowercased words, with one space after each word, and the text offsets."""
    lowered = [text.lower() + " " for text in texts]
    code_points = table[np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)]
    is_space = code_points == SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    offsets = counts_to_offsets(np.array([len(text) for text in lowered]))
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def index_passages(passages: Sequence[str], q: int, edit_rate: float) -> PassageIndex:
    """Index normalized passages of at least ``q`` characters. Edit budgets are capped to leave one q-gram intact."""
    lengths = np.array([len(passage) for passage in passages])
    characters = np.array(passages).view(np.uint32).reshape(len(passages), -1)
    budgets = np.minimum(
        (lengths * edit_rate + 1e-9).astype(np.int64), lengths // q - 1
    )
    passage_idx, positions = expand_group_indices(lengths - q + 1)
    hashes = _hash_qgrams(characters.ravel(), q)[
        passage_idx * characters.shape[1] + positions
    ]
    order = np.argsort(hashes)
    is_indexed = np.zeros(2**TABLE_BITS, bool)
    is_indexed[hashes >> (32 - TABLE_BITS)] = True
    return PassageIndex(
        q,
        characters,
        lengths,
        budgets,
        hashes[order],
        passage_idx[order],
        positions[order],
        is_indexed,
    )


def find_passages(
    code_points: np.ndarray, offsets: np.ndarray, index: PassageIndex
) -> dict[tuple[int, int], int]:
    """Search normalized texts and return the minimum edit distance of each (text, passage) match within budget."""
    hashes = _hash_qgrams(code_points, index.q)
    positions = np.flatnonzero(index.is_listed[hashes >> (32 - TABLE_BITS)])
    first_gram = np.searchsorted(index.gram_hashes, hashes[positions])
    hit_counts = (
        np.searchsorted(index.gram_hashes, hashes[positions], "right") - first_gram
    )
    half_band = int(index.budgets.max()) + 1

    matches = {}
    for chunk in chunk_by_size(hit_counts, MAX_HITS_PER_BATCH):
        # Overlap chunks by the maximum match length so that every match is fully contained in one chunk.
        overlap_end = positions[chunk.stop - 1] + index.characters.shape[1] + half_band
        extended = slice(chunk.start, np.searchsorted(positions, overlap_end))
        bands = _find_candidate_bands(
            positions[extended],
            first_gram[extended],
            hit_counts[extended],
            offsets,
            half_band,
            index,
        )
        for start in range(0, bands.shape[1], MAX_BANDS_PER_BATCH):
            text_idx, passage_idx, diagonals = bands[
                :, start : start + MAX_BANDS_PER_BATCH
            ]
            window = diagonals[:, None] + np.arange(
                index.characters.shape[1] + 2 * half_band
            )
            in_bounds = (window >= offsets[text_idx, None]) & (
                window < offsets[text_idx + 1, None] - 1
            )
            regions = np.where(in_bounds, code_points.take(window, mode="clip"), 0)
            distances = _banded_edit_distance(
                index.characters[passage_idx],
                index.lengths[passage_idx],
                regions,
                2 * half_band,
            )
            for text, passage, distance in np.c_[text_idx, passage_idx, distances][
                distances <= index.budgets[passage_idx]
            ].tolist():
                matches[text, passage] = min(
                    distance, matches.get((text, passage), distance)
                )
    return matches


def _hash_qgrams(code_points: np.ndarray, q: int) -> np.ndarray:
    """Return a 32-bit hash of the q-gram at each position. Collisions only add candidate bands to align."""
    hashes = np.zeros(max(len(code_points) - q + 1, 0), np.uint32)
    for shift in range(q):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _find_candidate_bands(
    positions: np.ndarray,
    first_gram: np.ndarray,
    hit_counts: np.ndarray,
    offsets: np.ndarray,
    half_band: int,
    index: PassageIndex,
) -> np.ndarray:
    """Return the text index, passage index and lowest diagonal of each band that meets the q-gram threshold."""
    # Pad between texts so that no band contains hits from more than one text.
    padding = index.characters.shape[1] + 2 * half_band
    padded_offsets = offsets + padding * np.arange(len(offsets))
    padded_positions = positions + padding * np.searchsorted(
        offsets, positions, "right"
    )
    bins_per_passage = padded_offsets[-1] // half_band + 2

    hit_idx, rank = expand_group_indices(hit_counts)
    gram_idx = first_gram[hit_idx] + rank
    bin_idx = (padded_positions[hit_idx] - index.gram_places[gram_idx]) // half_band
    bins, counts = np.unique(
        index.gram_passages[gram_idx] * bins_per_passage + bin_idx, return_counts=True
    )

    # Each bin is the lower half of a band. If the previous bin has no hits, also add the band where it is the upper half.
    has_next = np.diff(bins, append=-1) == 1
    has_no_previous = ~np.roll(has_next, 1)
    bands = np.concatenate([bins, bins[has_no_previous] - 1])
    shared_counts = np.concatenate(
        [counts + has_next * np.roll(counts, -1), counts[has_no_previous]]
    )
    passage_idx, lower_bin = np.divmod(bands, bins_per_passage)
    is_candidate = (
        shared_counts
        >= (index.lengths + 1 - index.q * (index.budgets + 1))[passage_idx]
    )
    diagonals = lower_bin[is_candidate] * half_band
    text_idx = np.searchsorted(padded_offsets, diagonals, "right") - 1
    return np.stack(
        [text_idx, passage_idx[is_candidate], diagonals - padding * (text_idx + 1)]
    )


def _banded_edit_distance(
    passages: np.ndarray, lengths: np.ndarray, regions: np.ndarray, band_width: int
) -> np.ndarray:
    """Return each passage's minimum edit distance to a substring of its region, over the first ``band_width`` diagonals."""
    passages = passages.T
    regions = np.ascontiguousarray(regions.T)
    diagonals = np.arange(band_width, dtype=np.int32)[:, None]
    costs = np.zeros((band_width, len(lengths)), np.int32)
    distances = np.zeros(len(lengths), np.int32)
    for row in range(lengths.max()):
        deletion_costs = costs[1:] + 1
        costs += regions[row : row + band_width] != passages[row]
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        costs = np.minimum.accumulate(costs - diagonals) + diagonals
        finished = lengths == row + 1
        distances[finished] = costs[:, finished].min(axis=0)
    return distances
