"""Tests for substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm import substring_dedup
from ratecast.llm.batches import GOLDEN_GAMMA, mix64
from ratecast.llm.recompression import find_window_anchors
from ratecast.llm.substring_dedup import drop_repeated_passages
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

SMALL_VOCAB_STRATEGY = st.integers(0, 2)


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    results = Counter()
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_window[tuple(words[start : start + window])] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results[
            doc_id,
            b" ".join(w for n, w in enumerate(words) if n not in removed),
            len(words),
            len(removed),
        ] += 1
    return results


def run_dedup_operator(docs_df, window: int, levels: int) -> Counter:
    rows = check_and_drop_conflicting_columns(
        drop_repeated_passages(with_conflicting_columns(docs_df), window, levels)
    )
    return Counter(
        (doc_id, b" ".join((text or "").encode().split()), *counts)
        for doc_id, text, *counts in rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(SMALL_VOCAB_STRATEGY, min_size=1, max_size=25),
    st.lists(SMALL_VOCAB_STRATEGY),
    st.lists(SMALL_VOCAB_STRATEGY),
    st.integers(0, 5),
)
def test_window_anchor_is_independent_of_context(window, prefix, suffix, levels):
    def get_anchor(words: list[int], start: int) -> int:
        hashes = mix64(np.array(words, np.uint64) + GOLDEN_GAMMA)
        anchor_indices, anchor_keys = find_window_anchors(
            hashes, np.array(words) + 1, len(window), levels
        )
        return anchor_keys[anchor_indices[start]]

    assert get_anchor(prefix + window + suffix, len(prefix)) == get_anchor(window, 0)


@pytest.mark.parametrize(("window", "levels"), [(13, 2), (4, 3), (30, 6)])
def test_matches_brute_force_on_repetitive_text(spark, window, levels):
    rng = random.Random(window)
    passages = [random_text(n, rng.randint(3, 45)).split() for n in range(12)]
    passages += [
        ["a"] * 40,
        ["a", "b"] * 20,
        ["a", "a", "b"] * 14,
        rng.choices("ab", k=60),
    ]

    def sample_excerpt() -> list[str]:
        return rng.choice(passages)[rng.randrange(6) :][: rng.randint(1, 50)]

    texts = [
        " ".join(word for _ in range(rng.randint(0, 4)) for word in sample_excerpt())
        for _ in range(300)
    ]
    rows = list(zip(rng.sample(range(-400, 400), 450), texts + texts[:1] * 150))
    with session_settings(
        spark,
        MANY_PARTITIONS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        assert run_dedup_operator(
            documents(spark, rows), window, levels
        ) == brute_force_dedup(rows, window)


def test_matches_brute_force_on_edge_cases(spark):
    tail = " ".join(random_text(-500, 200_000).split()[-20:])
    rows = [
        *edge_case_rows(),
        (1, tail),
        (2, random_text(-503, 30)),
        (None, random_text(-504, 30)),
        (-9, random_text(-505, 20)),
    ]
    assert run_dedup_operator(documents(spark, rows), 13, 2) == brute_force_dedup(
        rows, 13
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " a\nb\tc  d e\n\nf "), (3, None), (4, "x y z x y z")]
    expected = [
        (1, "b c d", 3, 0),
        (2, " a\ne\n\nf ", 6, 3),
        (3, None, 0, 0),
        (4, "x y z x y z", 6, 0),
    ]
    assert (
        collect_sorted_rows(drop_repeated_passages(documents(spark, rows), window=3))
        == expected
    )


def test_batch_emits_few_rows_and_common_passage_once_per_anchor():
    texts = [
        f"{random_text(n, 30)} {random_text(-1000, 40)} {random_text(n + 5000, 30)}"
        for n in range(498)
    ]
    texts += ["ha " * 900, "tick tock " * 450]
    batch = pa.record_batch(
        {"doc_id": range(500), "text_tag": range(500), "text": texts}
    )
    (spans,) = substring_dedup._extract_candidate_spans(13, 2, [batch])
    assert len(spans) < 500 * 100 / 3
    assert max(Counter(spans["anchor"].to_pylist()).values()) == 1

    periodic_batch = pa.record_batch(
        {
            "doc_id": [1],
            "text_tag": [1],
            "text": texts[-1:],
            "starts": [[0]],
            "stops": [[900]],
        }
    )
    assert sum(map(len, substring_dedup._expand_to_windows(13, [periodic_batch]))) == 2


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).isEmpty()
