"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

Texts are duplicates when they are identical after removing ASCII whitespace; null is treated as
empty. Within each group, the row with the most code points is kept, with ties broken by the smallest
``doc_id`` (nulls last). If rows tie on both, exactly one is kept.

The first pass counts text hashes in the cells of a distributed counting filter. Cells with more than
one hit are added to a compact Bloom filter, which is broadcast. In the second pass, rows that miss
this filter are guaranteed unique and skip the shuffle. Only the remaining rows are shuffled and
compared by SHA-256, so a false positive costs time but never changes the result.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    count,
    expr,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from ratecast.functions.columns import evaluate_once
from ratecast.llm.documents import WHITESPACE_CHARS, unpack_rows, text_or_empty
from ratecast.operators.lookups import salted_join
from ratecast.sources.workspace import checkpoint

# About 1 in CELLS_PER_ROW unique rows collides with another row's cell.
CELLS_PER_ROW = 128
# Each entry sets NUM_HASH_FUNCTIONS bits in one 64-bit word. At this size the false positive rate is 0.5%.
BITS_PER_ENTRY = 16
NUM_HASH_FUNCTIONS = 5
# Broadcast size limit. A filter capped at this size lets more unique rows into the shuffle.
MAX_FILTER_BYTES = 64 * 2**20


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row."""
    fingerprints = checkpoint(
        docs.select("doc_id", *_fingerprint_columns()).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    unique, candidates = DuplicateBloomFilter(fingerprints, max_filter_bytes).split(
        fingerprints
    )
    groups = (
        candidates.groupBy("text_sha256")
        .agg(
            F.min(struct("precedence", "row_no", "doc_id")).alias("keeper"),
            count("*").alias("group_size"),
        )
        .selectExpr(
            "text_sha256",
            "group_size",
            "keeper.doc_id AS keep_id",
            "keeper.row_no AS keep_row_no",
        )
    )
    joined = salted_join(candidates, groups, ["text_sha256"])
    candidate_results = joined.selectExpr(
        "doc_id", "keep_id", "group_size", "row_no = keep_row_no AS kept", "text_sha256"
    )
    return candidate_results.union(
        unique.selectExpr("doc_id", "doc_id", "1L", "true", "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Drop exact duplicates, preserving all columns. Each task shuffles at most one copy of a text."""
    bloom_filter = DuplicateBloomFilter(
        checkpoint(docs.select(*_fingerprint_columns()).select("text_sha256")),
        max_filter_bytes,
    )
    unique, candidates = bloom_filter.split(
        docs.select(struct("*").alias("row"), evaluate_once(*_fingerprint_columns()))
    )
    deduplicated = candidates.groupBy("text_sha256").agg(
        min_by("row", "precedence").alias("row")
    )
    return unpack_rows(unique).union(unpack_rows(deduplicated))


class DuplicateBloomFilter:
    """Bloom filter of the duplicate ``text_sha256`` values in a materialized DataFrame, with no false negatives."""

    def __init__(self, df: DataFrame, max_bytes: int):
        cell = pmod(
            xxhash64("text_sha256"), lit(CELLS_PER_ROW * max(df.count(), 1))
        ).alias("cell")
        duplicate_cells = checkpoint(
            df.groupBy(cell).count().filter("count > 1").select("cell")
        )
        num_words = max(
            1,
            min(
                math.ceil(duplicate_cells.count() * BITS_PER_ENTRY / 64), max_bytes // 8
            ),
        )
        bit_masks = [
            expr(f"shiftleft(1L, CAST(xxhash64(cell, {seed}) & 63 AS INT))")
            for seed in range(NUM_HASH_FUNCTIONS)
        ]

        self._cell = cell
        self._address = {
            "word": pmod(xxhash64("cell"), lit(num_words)),
            "mask": reduce(Column.bitwiseOR, bit_masks),
        }
        with_address = duplicate_cells.withColumns(self._address)
        self.words = checkpoint(
            with_address.groupBy("word").agg(bit_or("mask").alias("bits"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into guaranteed unique rows and duplicate candidates, without a shuffle."""
        with_address = df.select("*", self._cell).withColumns(self._address)
        probed = with_address.join(broadcast(self.words), "word", "left")
        is_candidate = expr("(coalesce(bits, 0) & mask) = mask")
        return probed.filter(~is_candidate).select(*df.columns), probed.filter(
            is_candidate
        ).select(*df.columns)


def _fingerprint_columns() -> list[Column]:
    """Return the deduplication hash and a sort key that ranks the row to keep first."""
    normalized_text = regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", "")
    precedence = struct(-length(text_or_empty()), isnull("doc_id"), "doc_id")
    return [
        sha2(normalized_text, 256).alias("text_sha256"),
        precedence.alias("precedence"),
    ]
