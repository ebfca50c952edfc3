"""Tests for line deduplication against a brute-force reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from ratecast.llm.line_dedup import (
    LineDedupConfig,
    drop_common_lines,
    build_keep_bitmaps,
)
from ratecast.session import session_settings
from tests.llm.support import (
    MANY_PARTITIONS_CONF,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(rows: list[tuple], config: LineDedupConfig) -> Counter:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in map(normalize_line, (text or "").split("\n")):
            if doc_id is not None and len(key) >= config.min_chars:
                doc_ids_by_key[key].add(doc_id)
    canonical_doc_ids = {
        key: (max if config.keep_last else min)(ids)
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= config.min_docs
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = []
        seen_keys = set()
        for line, key in zip(lines, map(normalize_line, lines)):
            if (
                doc_id is None
                or key not in canonical_doc_ids
                or canonical_doc_ids[key] == doc_id
                and not (config.once_only and key in seen_keys)
            ):
                retained_lines.append(line)
            seen_keys.add(key)
        results[
            doc_id,
            text if retained_lines == lines else "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupConfig(keep_last=True),
        LineDedupConfig(min_docs=3, once_only=True),
        LineDedupConfig(min_chars=0, min_docs=1),
    ],
)
def test_matches_brute_force_when_duplicates_span_tasks_and_batches(spark, rule):
    rng = random.Random(1)
    common_line = random_text(0, 9)
    lines = [random_text(n, 9) for n in range(1, 120)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        " ",
    ] * 2
    lines += [
        common_line,
        f" {common_line}\r",
        common_line.title(),
        f"{common_line}\xa0",
    ] * 20
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for n in range(200)]
    rows += [*edge_case_rows(), rows[3], (4, common_line), (None, common_line)]
    with session_settings(
        spark,
        MANY_PARTITIONS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"},
    ):
        result_df = drop_common_lines(
            with_conflicting_columns(documents(spark, rows)), rule
        )
        assert Counter(
            check_and_drop_conflicting_columns(result_df)
        ) == brute_force_dedup(rows, rule)


def test_bitmaps_run_length_encode_kept_and_dropped_lines(spark):
    rows = [(1, "x\ny"), (2, "\n".join("xyabcdexf")), (3, "g")]
    bitmaps_df = build_keep_bitmaps(
        documents(spark, rows), LineDedupConfig(min_chars=1, min_docs=2)
    )
    assert collect_sorted_rows(bitmaps_df.select("doc_id", "keep_runs")) == [
        (2, [0, 2, 5, 1])
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).isEmpty()
