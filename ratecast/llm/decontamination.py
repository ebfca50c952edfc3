"""Detect and remove documents that contain benchmark text, using approximate string matching.

Texts are normalized to lowercase alphanumeric words, so case, punctuation and spacing are ignored.
Each benchmark item is split into overlapping passages. A document is contaminated when one of its
substrings is within the maximum edit distance of a passage, which ``qgrams`` checks exactly.

Passages are indexed in blocks of bounded size. Each block is broadcast and matched against the whole
corpus in one pass, so document text is never shuffled and the benchmark can be of any size. Null or
empty texts match nothing, and duplicate rows get the same result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ratecast.llm.batches import chunk_texts, split_text_batches
from ratecast.llm.documents import DOCUMENT_KEY, select_keyed_texts, text_or_empty
from ratecast.llm.qgrams import (
    PassageIndex,
    find_passages,
    normalize_texts,
    build_normalization_table,
    index_passages,
)
from ratecast.sources.workspace import checkpoint, staging

MATCHES_SCHEMA = "doc_id long, text_tag long, item_id long, passage_id long, edits int"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for matching documents against a benchmark.

    A passage is one to two times ``passage_chars`` long, or the whole item if that is shorter. A match
    allows ``edit_rate`` edits per character. Items shorter than ``min_item_chars`` are skipped, since
    any text could contain them by chance. Each index block holds about ``block_chars`` of passage text.

    Longer q-grams are rarer and therefore faster to count, but as ``q`` approaches 1 / ``edit_rate``,
    a single hit triggers alignment of a band. A passage's edit budget always leaves at least one of
    its q-grams intact.
    """

    edit_rate: float = 0.1
    q: int = 8
    passage_chars: int = 80
    min_item_chars: int = 24
    block_chars: int = 1_000_000

    def __post_init__(self):
        if (
            self.q > min(self.passage_chars, self.min_item_chars)
            or self.q * self.edit_rate >= 1
        ):
            raise ValueError(
                "q must fit into every passage and be less than 1 / edit_rate."
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the number of matched ``passages`` and the minimum ``edits`` per document and matched ``item_id``."""
    with staging(docs.sparkSession, "leaks") as materialize:
        block_matches = []
        for block in _broadcast_index_blocks(benchmark, config):
            block_matches.append(
                materialize(
                    select_keyed_texts(docs).mapInArrow(
                        partial(_match_batches, block), MATCHES_SCHEMA
                    )
                )
            )
            block.destroy()
        by_item = reduce(DataFrame.union, block_matches).groupBy(
            *DOCUMENT_KEY, "item_id"
        )
        return checkpoint(
            by_item.agg(
                count_distinct("passage_id").alias("passages"),
                F.min("edits").alias("edits"),
            )
        )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the ``quoted_items`` count and ``fewest_edits`` (null if clean) per row."""
    key = struct(*DOCUMENT_KEY).alias("key")
    match_stats = (
        find_contamination(docs, benchmark, config)
        .groupBy(key)
        .agg(count("*").alias("n"), F.min("edits").alias("edits"))
    )
    joined = select_keyed_texts(docs).select(key).join(match_stats, "key", "left")
    return joined.selectExpr(
        "key.doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS quoted_items",
        "edits AS fewest_edits",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that match a benchmark item, without shuffling them. Checkpoints between index blocks."""
    for block_idx, block in enumerate(_broadcast_index_blocks(benchmark, config)):
        docs = (checkpoint(docs) if block_idx else docs).filter(
            ~_contains_passage(block)
        )
    return docs


def extract_benchmark_passages(
    benchmark: DataFrame, config: DecontaminationConfig = DecontaminationConfig()
) -> DataFrame:
    """Split each item into equal windows with 50% overlap and return the distinct ``item_id`` and ``passage`` pairs."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalization_table = build_normalization_table()
        for batch in split_text_batches(batches):
            code_points, offsets = normalize_texts(
                batch["text"].to_pylist(), normalization_table
            )
            normalized = code_points.tobytes().decode("utf-32-le")
            passages = [
                _split_into_passages(normalized[start:stop].rstrip(), config)
                for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "passages": pa.array(passages, pa.list_(pa.string())),
                }
            )

    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    item_passages = items.mapInArrow(
        split_items, "item_id long, passages array<string>"
    )
    return item_passages.select(
        "item_id", explode("passages").alias("passage")
    ).distinct()


def _split_into_passages(item: str, config: DecontaminationConfig) -> list[str]:
    if len(item) < config.min_item_chars:
        return []
    num_segments = 2 * max(len(item) // config.passage_chars, 1)
    boundaries = [len(item) * i // num_segments for i in range(num_segments + 1)]
    return [item[start:stop] for start, stop in zip(boundaries, boundaries[2:])]


def _broadcast_index_blocks(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[Broadcast]:
    """Yield at least one broadcast block, each holding its index fields and its item and passage ids."""
    passages = checkpoint(
        extract_benchmark_passages(benchmark, config).withColumn(
            "passage_id", xxhash64("passage")
        )
    )
    num_blocks = max(
        1,
        math.ceil(
            (passages.agg(F.sum(length("passage"))).first()[0] or 0)
            / config.block_chars
        ),
    )
    for block_idx in range(num_blocks):
        block = passages.filter(
            pmod(xxhash64("item_id", "passage"), lit(num_blocks)) == block_idx
        ).toArrow()
        index = (
            index_passages(block["passage"].to_pylist(), config.q, config.edit_rate)
            if block.num_rows
            else ()
        )
        ids = {name: block[name].combine_chunks() for name in ("item_id", "passage_id")}
        yield benchmark.sparkSession.sparkContext.broadcast((tuple(index), ids))


def _search_block(texts: pa.Array, block: Broadcast) -> np.ndarray:
    """Return a (3, n_matches) array of text indices, passage indices and edit distances."""
    index_fields = block.value[0]
    results = []
    normalization_table = build_normalization_table()
    for chunk in chunk_texts(texts) if index_fields else ():
        matches = find_passages(
            *normalize_texts(texts[chunk].to_pylist(), normalization_table),
            PassageIndex(*index_fields),
        )
        results += [
            (chunk.start + text_idx, passage_idx, edits)
            for (text_idx, passage_idx), edits in matches.items()
        ]
    return np.array(results, np.int32).reshape(-1, 3).T


def _match_batches(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_indices, passage_indices, edits = _search_block(batch["text"], block)
        columns = {name: batch[name].take(text_indices) for name in DOCUMENT_KEY}
        columns |= {
            name: ids.take(passage_indices) for name, ids in block.value[1].items()
        }
        yield pa.record_batch(columns | {"edits": edits})


def _contains_passage(block: Broadcast) -> Column:
    """Return a boolean column that is true when the document matches any passage in the block."""

    def has_match(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(_search_block(texts, block)[0], minlength=len(texts)) > 0
        )

    return arrow_udf(has_match, "boolean")(text_or_empty())
