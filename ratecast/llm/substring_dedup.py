"""Substring deduplication: remove passages that also occur in an earlier document.

A window is a fixed number of consecutive words. A word is removed if any window covering it also occurs
in a document with a smaller ``doc_id``. Repeats within a single document are kept.

``recompression`` assigns each window an anchor that is the same for all its occurrences. Adjacent windows
with the same anchor are merged into a span, and only the spans are shuffled, partitioned by anchor:

- a span is ``COPIED`` if an earlier document has the same words at the same anchor;
- if an anchor occurs with different words, such as at the boundaries of a repeat, its spans are
  ``UNCLEAR``, and only their windows are compared individually;
- all other spans are ``ORIGINAL``.

Words are compared using 128 bits of hashes. Rows with the same id are not deduplicated against each
other. Rows with a null id are left unchanged and cause no removals from other rows.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct, udf, when

from ratecast.llm.batches import (
    changes,
    expand_group_indices,
    mix64,
    hash_spans,
    split_words,
    split_text_batches,
    hash_words,
)
from ratecast.llm.documents import (
    DOCUMENT_KEY,
    WHITESPACE_CHARS,
    select_keyed_texts,
    unpack_rows,
    join_document_results,
)
from ratecast.llm.recompression import find_window_anchors
from ratecast.sources.workspace import checkpoint, staging

WINDOW_WORDS = 13
RECOMPRESSION_LEVELS = 2
ORIGINAL, UNCLEAR, COPIED = range(3)
CANDIDATE_SPANS_SCHEMA = "anchor long, content long, doc_id long, text_tag long, start int, stop int, verdict int"
_WORD_WITH_WHITESPACE_PATTERN = re.compile(
    f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"
)


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, levels: int = RECOMPRESSION_LEVELS
) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the word spans to remove from each affected document. Spans may overlap.

    More recompression ``levels`` produce longer anchors, which suit longer windows. The same words are removed.
    """
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    with staging(docs.sparkSession, "repeats") as materialize:
        spans = materialize(
            _classify_spans(
                texts.mapInArrow(
                    partial(_extract_candidate_spans, window, levels),
                    CANDIDATE_SPANS_SCHEMA,
                )
            )
        )
        unclear_docs = texts.join(_collect_spans(spans, UNCLEAR), list(DOCUMENT_KEY))
        windows = materialize(
            _classify_spans(
                unclear_docs.mapInArrow(
                    partial(_expand_to_windows, window), CANDIDATE_SPANS_SCHEMA
                )
            )
        )
        return checkpoint(_collect_spans(spans.union(windows), COPIED))


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, levels: int = RECOMPRESSION_LEVELS
) -> DataFrame:
    """Remove repeated passages from ``text``, and add ``n_words`` (the original word count) and ``n_removed``.

    Each word is removed with its trailing whitespace. Texts with nothing to remove, including nulls, are unchanged.
    """
    remove_spans_udf = udf(
        _remove_spans, "text string, n_words long, n_removed long", useArrow=True
    )
    joined = join_document_results(docs, find_repeated_spans(docs, window, levels))
    joined = joined.withColumn("cut", remove_spans_udf("row.text", "starts", "stops"))
    return unpack_rows(
        joined,
        text=col("cut.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
    )


def _classify_spans(spans: DataFrame) -> DataFrame:
    """Compare spans that share an anchor and return those classified as ``COPIED`` or ``UNCLEAR``."""
    by_content = Window.partitionBy("anchor").orderBy("content")
    same_anchor = by_content.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_content = by_content.rangeBetween(Window.currentRow, Window.currentRow)
    verdict = (
        when(F.min("doc_id").over(same_content) < col("doc_id"), COPIED)
        .when(
            F.min("content").over(same_anchor) < F.max("content").over(same_anchor),
            UNCLEAR,
        )
        .otherwise(F.max("verdict").over(same_anchor))
    )
    classified = spans.select(*DOCUMENT_KEY, "start", "stop", verdict.alias("verdict"))
    return classified.filter(col("verdict") != ORIGINAL)


def _collect_spans(spans: DataFrame, verdict: int) -> DataFrame:
    """Aggregate the spans with the given verdict into per-document ``starts`` and ``stops`` arrays."""
    by_document = spans.filter(col("verdict") == verdict).groupBy(*DOCUMENT_KEY)
    aggregated = by_document.agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans")
    )
    return aggregated.selectExpr(
        *DOCUMENT_KEY, "spans.start AS starts", "spans.stop AS stops"
    )


def _extract_candidate_spans(
    window: int, levels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words, offsets = split_words(batch["text"])
        text_idx, positions = expand_group_indices(
            np.maximum(np.diff(offsets) - window + 1, 0)
        )
        if len(text_idx):
            hashes = hash_words(words)
            anchor_idx, anchor_keys = find_window_anchors(
                hashes, pc.binary_length(words).to_numpy(), window, levels
            )
            window_starts = offsets[text_idx] + positions
            first_window = np.flatnonzero(changes(anchor_idx[window_starts]))
            starts = window_starts[first_window]
            stops = (
                window_starts[np.append(first_window[1:], len(text_idx)) - 1] + window
            )
            anchors = anchor_keys[anchor_idx[starts]]
            content_hashes = hash_spans(hashes, starts, stops)
            text_idx = text_idx[first_window]
            yield _classify_within_batch(
                batch,
                text_idx,
                anchors,
                content_hashes,
                starts - offsets[text_idx],
                stops - offsets[text_idx],
            )


def _expand_to_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each document's spans into one span per window, using the window's own hash as its anchor."""
    for batch in split_text_batches(batches):
        words, offsets = split_words(batch["text"])
        span_starts, span_stops = (
            batch[name].flatten().to_numpy() for name in ("starts", "stops")
        )
        span_idx, positions = expand_group_indices(
            span_stops - span_starts - window + 1
        )
        text_idx = batch["starts"].value_parent_indices().to_numpy()[span_idx]
        starts = span_starts[span_idx] + positions
        hashes, window_starts = hash_words(words), offsets[text_idx] + starts
        anchors, content_hashes = (
            hash_spans(values, window_starts, window_starts + window)
            for values in (hashes, mix64(hashes))
        )
        yield _classify_within_batch(
            batch, text_idx, anchors, content_hashes, starts, starts + window
        )


def _classify_within_batch(
    batch: pa.RecordBatch,
    text: np.ndarray,
    anchors: np.ndarray,
    content_hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> pa.RecordBatch:
    """Classify spans within a single batch, before the shuffle.

    Spans that need no further comparison get a salted anchor to avoid skew. However common a passage
    is, only one document per batch then sends it to the task that processes its anchor.
    """
    batch_doc_ids = batch["doc_id"].to_numpy()
    order = np.lexsort((starts, text, batch_doc_ids[text], content_hashes, anchors))
    # A repeating word or phrase produces identical overlapping spans. They share a verdict, so merge them into one row.
    is_new_span = changes(anchors[order], content_hashes[order], text[order]) | (
        starts[order] > np.roll(stops[order], 1)
    )
    text, anchors, content_hashes, starts = (
        column[order[is_new_span]] for column in (text, anchors, content_hashes, starts)
    )
    doc_ids = batch_doc_ids[text]
    stops = stops[order[np.roll(is_new_span, -1)]]

    is_new_anchor = changes(anchors)
    is_new_content = changes(anchors, content_hashes)
    is_copied = doc_ids > doc_ids[is_new_content][np.cumsum(is_new_content) - 1]
    anchor_idx = np.cumsum(is_new_anchor) - 1
    is_unclear = (np.bincount(anchor_idx, is_new_content) > 1)[anchor_idx]
    salted_anchors = mix64(
        mix64(anchors + doc_ids.view(np.uint64)) + starts.astype(np.uint64)
    )
    return pa.record_batch(
        {
            "anchor": np.where(
                is_copied | (is_unclear & ~is_new_anchor), salted_anchors, anchors
            ).view(np.int64),
            "content": content_hashes.view(np.int64),
            "doc_id": doc_ids,
            "text_tag": batch["text_tag"].take(text),
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "verdict": np.select(
                [is_copied, is_unclear], [COPIED, UNCLEAR], ORIGINAL
            ).astype(np.int32),
        }
    )


def _remove_spans(
    text: str | None, starts: list[int] | None, stops: list[int] | None
) -> tuple[str | None, int, int]:
    if starts is None:
        return text, len((text or "").encode().split()), 0
    words = _WORD_WITH_WHITESPACE_PATTERN.findall(text)
    keep_mask = bytearray(b"\1" * len(words))
    for start, stop in zip(starts, stops):
        keep_mask[start:stop] = bytes(stop - start)
    leading_whitespace = text[: text.index(words[0])]
    return (
        leading_whitespace + "".join(compress(words, keep_mask)),
        len(words),
        keep_mask.count(0),
    )
