"""Line-level deduplication of boilerplate shared by many documents, such as menus and licence notices.

Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line with
ASCII whitespace trimmed and A-Z lowercased. Only 128-bit hashes of the keys are shuffled.

To avoid skew, the hashes are range-partitioned by hash and document, so even a line that appears in
every document is spread over many tasks. Each partition is also sorted by line number. A task scans
its runs of equal hashes and, for common lines, drops the occurrences after the first document. Only
the first and last run can cross a partition boundary, so the task emits their first few documents to
be resolved in a second step.

Rows that share a ``doc_id`` count as one document. Rows with a null id are unchanged and not counted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc,
    col,
    collect_set,
    concat,
    dense_rank,
    desc,
    rank,
    sort_array,
    udf,
)

from ratecast.llm.batches import changes, expand_group_indices, split_text_batches
from ratecast.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    unpack_rows,
    join_document_results,
)
from ratecast.sources.workspace import checkpoint, staging

LINE_HASH_COLUMNS = ("hash_high", "hash_low")
LINES_SCHEMA = "hash_high long, hash_low long, doc_id long, text_tag long, line long"


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line deduplication.

    A line whose key has at least ``min_chars`` code points and appears in at least ``min_docs``
    documents is kept only in the document with the smallest id, or the largest with ``keep_last``.
    With ``once_only``, that document keeps only the first occurrence.
    """

    min_chars: int = 40
    min_docs: int = 5
    keep_last: bool = False
    once_only: bool = False

    def document_order(self) -> Column:
        """Return the sort order in which the first document is the one that keeps a line."""
        return desc("doc_id") if self.keep_last else asc("doc_id")


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Build the run-length encoded bitmap ``keep_runs`` for each document that has lines to drop.

    Run lengths alternate between kept and dropped lines, starting with kept; any remaining lines
    are kept. For example, ``[0, 2, 5, 1]`` drops lines 0, 1 and 7.
    """
    with staging(docs.sparkSession, "lines") as materialize:
        lines = materialize(
            select_keyed_texts(docs)
            .filter("doc_id IS NOT NULL")
            .mapInArrow(partial(_hash_lines, rule), LINES_SCHEMA)
        )
        ordered = lines.repartitionByRange(*LINE_HASH_COLUMNS, rule.document_order())
        ordered = ordered.sortWithinPartitions(
            *LINE_HASH_COLUMNS, rule.document_order(), "line"
        )
        scanned = materialize(
            ordered.mapInArrow(
                partial(_scan_sorted_partition, rule),
                f"{LINES_SCHEMA}, settled boolean",
            )
        )
        dropped = scanned.filter("settled").unionByName(
            _resolve_boundary_lines(scanned.filter("NOT settled"), rule)
        )

        # A new run starts wherever a line is dropped or follows a dropped line, but not both.
        dropped_lines = collect_set("line")
        next_lines = collect_set(col("line") + 1)
        run_starts = sort_array(
            concat(
                array_except(dropped_lines, next_lines),
                array_except(next_lines, dropped_lines),
            )
        )
        run_lengths_expr = "transform(flips, (flip, place) -> flip - coalesce(get(flips, place - 1), 0)) AS keep_runs"
        return checkpoint(
            dropped.groupBy(*DOCUMENT_KEY)
            .agg(run_starts.alias("flips"))
            .selectExpr(*DOCUMENT_KEY, run_lengths_expr)
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``."""
    filter_lines_udf = udf(
        _apply_keep_runs, "text string, n_lines long, n_dropped long", useArrow=True
    )
    filtered = join_document_results(docs, bitmaps).withColumn(
        "cut", filter_lines_udf("row.text", "keep_runs")
    )
    return unpack_rows(
        filtered,
        text=col("cut.text"),
        n_lines=col("cut.n_lines"),
        n_dropped=col("cut.n_dropped"),
    )


def drop_common_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove common lines by running ``build_keep_bitmaps`` and then ``apply_bitmaps``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rule))


def _hash_lines(
    rule: LineDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        is_eligible = pc.utf8_length(keys).to_numpy() >= rule.min_chars
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                keys.filter(is_eligible).cast(pa.binary()).to_pylist(),
            )
        )
        row_idx, line_idx = expand_group_indices(lines.value_lengths().to_numpy())
        columns = dict(
            zip(LINE_HASH_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T)
        )
        columns |= {
            name: batch[name].take(row_idx[is_eligible]) for name in DOCUMENT_KEY
        }
        yield pa.record_batch(columns | {"line": line_idx[is_eligible]})


def _scan_sorted_partition(
    rule: LineDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop from a sorted partition, followed by its unresolved boundary lines."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_new_run = changes(*(rows[name].to_numpy() for name in LINE_HASH_COLUMNS))
        is_new_doc = is_new_run | changes(rows["doc_id"].to_numpy())
        run_idx = np.cumsum(is_new_run) - 1
        doc_idx = np.cumsum(is_new_doc)
        line_idx = rows["line"].to_numpy()
        doc_rank = doc_idx - doc_idx[is_new_run][run_idx]
        is_common = (np.bincount(run_idx, is_new_doc) >= rule.min_docs)[run_idx]
        is_repeat = (doc_rank > 0) | (
            rule.once_only & (line_idx > line_idx[is_new_run][run_idx])
        )
        is_unresolved = ((run_idx == 0) | (run_idx == run_idx[-1])) & (
            doc_rank < rule.min_docs
        )
        yield _with_settled_flag(
            rows.filter(is_common & is_repeat & ~is_unresolved), settled=True
        )
        is_duplicate_row = ~changes(doc_idx, line_idx, rows["text_tag"].to_numpy())
        pending = [rows.filter(is_unresolved & ~is_duplicate_row)]
    yield from (_with_settled_flag(rows, settled=False) for rows in pending)


def _with_settled_flag(batch: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return batch.append_column("settled", pa.array(np.full(len(batch), settled)))


def _resolve_boundary_lines(
    boundary_lines: DataFrame, rule: LineDedupConfig
) -> DataFrame:
    """Return the partition boundary lines to drop. Each partition contributes only a few rows per key."""
    key_window = Window.partitionBy(*LINE_HASH_COLUMNS)
    ordered_window = key_window.orderBy(
        rule.document_order(), *(["line"] if rule.once_only else [])
    )
    ranked = boundary_lines.withColumn(
        "document_no", dense_rank().over(key_window.orderBy(rule.document_order()))
    )
    should_drop = (F.max("document_no").over(key_window) >= rule.min_docs) & (
        rank().over(ordered_window) > 1
    )
    return (
        ranked.withColumn("goes", should_drop)
        .filter("goes")
        .select(*boundary_lines.columns)
    )


def _apply_keep_runs(
    text: str | None, keep_runs: list[int] | None
) -> tuple[str | None, int, int]:
    if keep_runs is None:
        return text, (text or "").count("\n") + 1, 0
    lines = (text or "").split("\n")
    boundaries = [0, *accumulate(keep_runs), len(lines)]
    kept_lines = chain.from_iterable(
        lines[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return "\n".join(kept_lines), len(lines), sum(keep_runs[1::2])
