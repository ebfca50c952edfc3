"""Tests for the quality classifier against held-out labels and a reference FTRL update. Junk text is synthetic."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ratecast.llm import quality
from ratecast.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_documents,
    train_classifier,
)
from ratecast.llm.queries import quality_scores, read_training_labels
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"
WORD_CORRUPTIONS = (
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} {word} {word}",
    lambda word: f"{word} |",
)


def make_example_text(doc_id: int) -> str:
    """Return clean text for odd IDs and corrupted text for even IDs."""
    text = random_text(doc_id, 40)
    return (
        text
        if doc_id % 2
        else " ".join(map(WORD_CORRUPTIONS[doc_id % 3], text.split()))
    )


ROWS = [(n, make_example_text(n)) for n in range(200)]
LABEL_ROWS = [(n, n % 2) for n in range(120)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (121, None),
        (122, 7),
        (-7, 1),
        (-7, 1),
        (-8, 0),
        (-8, 1),
        (-1, 0),
        (10**6, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, ROWS + edge_case_rows()))
    return train_classifier(
        docs_df,
        create_dataframe(spark, LABELS_SCHEMA, LABEL_ROWS + edge_case_labels),
        TrainingConfig(shard_bytes=20_000),
    )


def test_drops_only_low_quality_held_out_documents(spark, model):
    assert (
        collect_sorted_rows(drop_low_quality(documents(spark, ROWS[120:]), model))
        == ROWS[121::2]
    )


def test_scores_every_edge_case_row(spark, model):
    scored_rows = check_and_drop_conflicting_columns(
        score_documents(
            with_conflicting_columns(documents(spark, edge_case_rows())), model
        )
    )
    assert Counter(row[:2] for row in scored_rows) == Counter(edge_case_rows())
    for _, text, score, predicted in scored_rows:
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        if not (text or "").strip():
            assert score == pytest.approx(1 / (1 + math.exp(-model.weights[-1])))


def test_ftrl_updates_match_per_coordinate_reference():
    config = TrainingConfig(feature_bits=8, l1=0.05)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else (math.copysign(config.l1, z[i]) - z[i]) / denominator
        )

    for doc_id, text in ROWS[:30]:
        vector = dict(zip(*quality.features(pa.array([text]), config)[1:])) | {256: 1.0}
        weights = {i: compute_weight(i) for i in vector}
        error = (
            1 / (1 + math.exp(-sum(weights[i] * x for i, x in vector.items())))
            - doc_id % 2
        )
        for i, x in vector.items():
            z[i] += (
                error * x
                - (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i]))
                / config.alpha
                * weights[i]
            )
            n[i] += (error * x) ** 2
    shard = pa.Table.from_pylist(
        [{"order": k, "text": text, "label": k % 2} for k, text in reversed(ROWS[:30])]
    )
    updates = quality._train_shard(shard, np.zeros((2, 257)), config).to_pydict()
    assert dict(zip(updates["feature"], updates["z"])) == pytest.approx(z)


def test_sample_respects_max_examples_and_training_ignores_row_order(spark):
    labels_df = create_dataframe(spark, LABELS_SCHEMA, LABEL_ROWS)
    config = TrainingConfig(max_examples=9, epochs=1)
    assert (
        quality._sample_training_examples(documents(spark, ROWS), labels_df, 9).count()
        == 9
    )
    first, second = (
        train_classifier(documents(spark, rows), labels_df, config)
        for rows in (ROWS, ROWS[::-1])
    )
    np.testing.assert_allclose(first.weights, second.weights)


def test_untrained_model_keeps_all_documents(spark):
    untrained_model = train_classifier(
        documents(spark, []), create_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a")]), untrained_model)
    ) == [(1, "a", 0.5, 1)]
    assert score_documents(documents(spark, []), untrained_model).isEmpty()


def test_query_predicts_held_out_labels(spark, corpus):
    scores = {row.doc_id: row for row in quality_scores(spark, str(corpus)).collect()}
    assert sorted(scores) == sorted(
        doc_id for (doc_id,) in read_table_rows(corpus, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    assert not any(
        scores[row.doc_id].held_out
        for row in read_training_labels(spark, str(corpus)).collect()
    )
    for expected_label in (0, 1):
        class_rows = [
            scores[n]
            for n, label in read_table_rows(corpus, "labels", "doc_id", "quality")
            if label == expected_label
        ]
        assert (
            np.mean(
                [row.predicted == expected_label for row in class_rows if row.held_out]
            )
            >= 0.9
        )
