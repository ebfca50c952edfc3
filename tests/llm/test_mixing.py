"""Tests for the invariants of temperature-based source mixing."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ratecast.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from tests.llm.support import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["web"] * 2000 + ["books"] * 400 + [None] * 150 + [""] * 50
MAX_WORDS = 20
ROWS = [
    (n, "word " * random.Random(n).randint(1, MAX_WORDS), source)
    for n, source in enumerate(SOURCES)
]
TOKEN_COUNTS = Counter()
for _, text, source in ROWS:
    TOKEN_COUNTS[source] += len(text.split())


def collect_mixture_plan(spark, config: MixtureConfig) -> dict:
    return {
        row.origin.source: row
        for row in plan_mixture(documents(spark, ROWS, SCHEMA), config).collect()
    }


def test_weights_are_temperature_scaled_token_shares_with_target_entropy(spark):
    plan = collect_mixture_plan(spark, MixtureConfig(entropy_share=0.9, max_epochs=100))
    scaled_counts = np.array(
        [TOKEN_COUNTS[source] ** row.exponent for source, row in plan.items()]
    )
    weights = np.array([row.weight for row in plan.values()])
    np.testing.assert_allclose(weights, scaled_counts / scaled_counts.sum())
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9 * math.log(4))


def test_max_epochs_caps_upsampling(spark):
    plan = collect_mixture_plan(spark, MixtureConfig(entropy_share=1.0, max_epochs=3))
    assert max(row.budget / row.tokens for row in plan.values()) == pytest.approx(
        3, abs=0.002
    )


@pytest.mark.parametrize("budget_share", [0.3, 1.5])
def test_each_source_fills_budget_in_epoch_order_regardless_of_partitioning(
    spark, budget_share
):
    config = MixtureConfig(max_epochs=4, budget_share=budget_share, block_docs=16)
    mixed_df = mix_sources(documents(spark, ROWS, SCHEMA), config)
    samples = mixed_df.collect()
    for source, plan in collect_mixture_plan(spark, config).items():
        source_samples = sorted(
            (sample for sample in samples if sample.source == source),
            key=lambda sample: sample.position,
        )
        assert (
            0
            <= sum(len(sample.text.split()) for sample in source_samples) - plan.budget
            < MAX_WORDS
        )
        sample_counts = Counter(sample.doc_id for sample in source_samples)
        assert {
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        } <= {plan.full_epochs, plan.full_epochs + 1}
        assert [sample.epoch for sample in source_samples] == sorted(
            sample.epoch for sample in source_samples
        )
        assert 0 <= source_samples[0].position and source_samples[-1].position <= 1
    repartitioned_df = mix_sources(
        documents(spark, ROWS[::-1], SCHEMA).repartition(7), config
    )
    assert collect_sorted_rows(
        repartitioned_df.drop("source_weight")
    ) == collect_sorted_rows(mixed_df.drop("source_weight"))


def test_blocks_stay_intact_and_are_reshuffled_each_epoch(spark):
    samples_pdf = mix_sources(
        documents(spark, ROWS[:320], SCHEMA),
        MixtureConfig(budget_share=2, block_docs=16),
    ).toPandas()
    first_epoch, second_epoch = (
        list(epoch_pdf.groupby("position")["doc_id"].agg(frozenset))
        for _, epoch_pdf in samples_pdf.groupby("epoch")
    )
    assert (
        len(first_epoch) == 20
        and set(first_epoch) == set(second_epoch)
        and first_epoch != second_epoch
    )


def test_edge_case_rows_are_sampled_unless_source_has_no_tokens(spark):
    rows = [(*row, "odd") for row in edge_case_rows()]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (1, " ", "blank"), (2, None, "blank")], SCHEMA)
    )
    assert Counter(
        sample[:3]
        for sample in check_and_drop_conflicting_columns(mix_sources(docs_df))
    ) == Counter(rows)


def test_accepts_token_count_column(spark):
    docs_df = documents(
        spark, [(7, "a", "x"), (-3, "b", "x"), (None, "c", "x")], SCHEMA
    )
    assert plan_mixture(docs_df, tokens=col("doc_id")).first().tokens == 7


def test_empty_input_returns_no_samples(spark):
    assert mix_sources(documents(spark, [], SCHEMA)).isEmpty()


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget_share=3, max_epochs=2)
