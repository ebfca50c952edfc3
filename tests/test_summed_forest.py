"""Tests for random forests trained from aggregates: MLlib parity and job integration. All data is synthetic."""

from threading import Barrier

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from ratecast.jobs import forest_training
from ratecast.models import pooled_forest, summed_forest
from ratecast.models.mllib import ForestSpec
from ratecast.models.pooled_forest import ForestCandidate, PooledForest
from ratecast.operators.series import build_yearly_series
from ratecast.settings import OBSERVATION_KEYS, SERIES, ForestSettings

FEATURES = ("a", "b", "c", "constant")
NUM_COUNTIES = 20_000


@pytest.fixture(scope="module")
def examples(spark):
    """Return training examples, half of which share one cell (combination of feature bins)."""
    rng = np.random.default_rng(1)
    a, b, c = rng.integers(-10, 10, (3, 4000)) * (np.arange(4000) % 2)
    label = np.rint((np.sin(a) + b * c / 30 + rng.normal(size=4000)) * 2**20) / 2**20
    columns = {"id": range(4000), "a": a, "b": b, "c": c, "constant": 1, "label": label}
    return spark.createDataFrame(pd.DataFrame(columns))


@pytest.fixture
def many_rows(spark, monkeypatch):
    """Return series that rise by 4% or fall by 5% a year, with too many examples to train with MLlib."""
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("Stored a count per example and tree."),
    )
    key_exprs = "id AS locationid", "'Stroke' AS topic", "'Overall' AS stratification1"
    county_years_df = spark.range(NUM_COUNTIES).selectExpr(
        *key_exprs, "explode(sequence(2010, 2020)) AS year"
    )
    return county_years_df.withColumn("data_value", true_rate_expr())


def true_rate_expr():
    return expr(
        "(100 + locationid % 97) * pow(IF(locationid % 2 = 1, 1.04D, 0.95D), year - 2020)"
    )


def train_forests(examples, specs: list[ForestSpec]) -> list:
    bin_edges = summed_forest.compute_bin_edges(examples, specs[0].features)
    return summed_forest.grow_forests(examples, ["id"], bin_edges, specs)


def get_model_debug_lines(model) -> list[str]:
    return model.toDebugString.splitlines()[1:]


def test_tree_from_aggregates_matches_mllib_on_same_bootstrap_sample(spark, examples):
    spec = ForestSpec(FEATURES, ForestSettings(trees=1, depth=5), 0.01)
    (forest,) = train_forests(examples, [spec])

    examples_pdf = examples.withColumn(
        "hash", xxhash64(lit(spec.forest.seed), "id")
    ).toPandas()
    sample_pdf = examples_pdf.loc[
        examples_pdf.index.repeat(
            summed_forest.sample_bootstrap_counts(examples_pdf["hash"].to_numpy(), 1)[0]
        )
    ]
    encoded_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(spark.createDataFrame(sample_pdf))
    mllib_tree = DecisionTreeRegressor(
        maxDepth=5, minInstancesPerNode=40, predictionCol="expected"
    ).fit(encoded_df)

    comparison_pdf = (
        mllib_tree.transform(forest.transform(encoded_df))
        .select("prediction", "expected")
        .toPandas()
    )
    assert forest.totalNumNodes == mllib_tree.numNodes > 20
    np.testing.assert_allclose(comparison_pdf["prediction"], comparison_pdf["expected"])
    np.testing.assert_allclose(
        forest.featureImportances.toArray(), mllib_tree.featureImportances.toArray()
    )


def test_bootstrap_counts_are_independent_across_trees_with_mean_one():
    counts = summed_forest.sample_bootstrap_counts(np.arange(50_000), 10)
    assert counts.shape == (10, 50_000)
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose((counts == 0).mean(axis=1), np.exp(-1), atol=0.01)
    np.testing.assert_allclose(np.cov(counts), np.eye(10), atol=0.03)


def test_batched_training_matches_individual_training_regardless_of_partitioning(
    examples,
):
    small_spec, large_spec = (
        ForestSpec(FEATURES[:2], ForestSettings(*size), 0.01)
        for size in ((3, 2), (9, 3))
    )
    wide_spec = ForestSpec(FEATURES, ForestSettings(2, 1), 0.01)
    batched_models = train_forests(examples, [wide_spec, large_spec, small_spec])
    (individual_model,) = train_forests(examples.repartition(3), [small_spec])
    assert get_model_debug_lines(batched_models[-1]) == get_model_debug_lines(
        individual_model
    )
    assert [(model.numFeatures, len(model.trees)) for model in batched_models] == [
        (4, 2),
        (2, 9),
        (2, 3),
    ]


def test_sparse_cell_aggregates_do_not_exceed_input_size(examples):
    bin_edges = summed_forest.compute_bin_edges(examples, FEATURES)
    aggregates = summed_forest.aggregate_by_cell(
        examples, ["id"], bin_edges, trees=200, seed=42
    ).toArrow()
    assert sum(aggregates["examples"].to_pylist()) == 4000
    assert aggregates.nbytes <= examples.toArrow().nbytes


@pytest.mark.parametrize(
    "kept", ["true", "id % 2 = 0", "id % 2 = 1"], ids=["mixed", "crowded", "thin"]
)
def test_each_leaf_predicts_mean_label_of_its_bootstrap_samples(examples, kept):
    filtered_df = examples.where(kept).withColumn("hash", xxhash64(lit(42), "id"))
    (forest,) = train_forests(
        filtered_df,
        [ForestSpec(FEATURES, ForestSettings(trees=5, depth=3, seed=42), 0.01)],
    )
    encoded_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(filtered_df)
    for tree_index, tree in enumerate(forest.trees):
        predictions_pdf = (
            tree.transform(encoded_df).select("hash", "label", "prediction").toPandas()
        )
        bootstrap_counts = summed_forest.sample_bootstrap_counts(
            predictions_pdf["hash"].to_numpy(), 5
        )[tree_index]
        leaf_means = (
            predictions_pdf.loc[predictions_pdf.index.repeat(bootstrap_counts)]
            .groupby("prediction")["label"]
            .mean()
        )
        np.testing.assert_allclose(leaf_means, leaf_means.index)


def test_bin_edges_from_value_counts_match_raw_rows(examples):
    rounded_df = examples.select(F.round("label", 1).alias("label"))
    weighted_edges = summed_forest.compute_bin_edges(
        rounded_df.groupBy("label").count(), ["label"], col("count")
    )
    np.testing.assert_equal(
        weighted_edges, summed_forest.compute_bin_edges(rounded_df, ["label"])
    )


def test_stratum_codes_match_mllib_string_indexer(spark):
    strata = ["Women", "Men", "Overall", "Overall", "", None, "\uff21", "\U0001d400"]
    rows = [
        (n, "Stroke", stratum, 2012, 1 + n % 2, 0.0, 0.0, 0.0, 0.0)
        for n, stratum in enumerate(strata)
    ]
    training_df = spark.createDataFrame(
        rows, [*OBSERVATION_KEYS, *pooled_forest.FEATURE_SETS["past"], "label"]
    )
    indexer = StringIndexer(
        inputCol="stratification1", outputCol="expected", handleInvalid="keep"
    ).fit(training_df)
    encoder = pooled_forest.train(
        training_df, ForestCandidate(forest=ForestSettings(1, 1))
    ).encoder
    comparison_pdf = (
        indexer.transform(encoder.transform(training_df))
        .select("stratum_code", "expected")
        .toPandas()
    )
    assert (
        comparison_pdf["stratum_code"].tolist() == comparison_pdf["expected"].tolist()
    )


def test_tuning_on_large_dataset_trains_from_aggregates(spark, many_rows, tmp_path):
    candidates = (
        ForestCandidate("past", ForestSettings(2, 1)),
        ForestCandidate("past", ForestSettings(10, 3)),
    )
    weak, strong = (
        forest_training.run_tuning(many_rows, str(tmp_path), candidates)
        .orderBy("trees")
        .collect()
    )
    assert weak.points == strong.points == 2 * NUM_COUNTIES
    assert strong.chosen and strong.mae < weak.mae
    assert PooledForest.load(str(tmp_path)).model.getNumTrees == 10
    assert (
        spark.read.parquet(str(tmp_path / "forest_outlook")).count() == 2 * NUM_COUNTIES
    )


def test_holdout_predictions_on_large_dataset_match_saved_model(many_rows, tmp_path):
    noisy_df = many_rows.withColumn(
        "data_value", true_rate_expr() + F.hash("locationid", "year") / 2**31
    )
    scored_df = forest_training.run_holdout(
        noisy_df, str(tmp_path), ForestCandidate(forest=ForestSettings(10, 3))
    )

    forest = PooledForest.load(str(tmp_path))
    holdout_df = pooled_forest.examples(build_yearly_series(noisy_df, SERIES), [2018])
    expected_df = forest.model.transform(forest.encoder.transform(holdout_df)).select(
        *OBSERVATION_KEYS, "baseline", "scale", "prediction"
    )
    merged_pdf = scored_df.toPandas().merge(expected_df.toPandas())
    change = (
        np.sign(merged_pdf["prediction"])
        * np.expm1(merged_pdf["prediction"].abs())
        * pooled_forest.SMALL_CHANGE
    )
    assert len(merged_pdf) == 2 * NUM_COUNTIES
    np.testing.assert_allclose(
        merged_pdf["pred"],
        merged_pdf["baseline"] + change * merged_pdf["scale"],
        rtol=1e-12,
    )
    assert (merged_pdf["pred"] - merged_pdf["actual"]).abs().mean() < (
        merged_pdf["baseline"] - merged_pdf["actual"]
    ).abs().mean()


def test_saved_forest_and_encoder_load_concurrently(many_rows, tmp_path, monkeypatch):
    training_df = pooled_forest.build_training_examples(
        build_yearly_series(many_rows, SERIES), 2020
    )
    forest = pooled_forest.train(
        training_df, ForestCandidate(forest=ForestSettings(trees=3, depth=1, seed=7))
    )
    forest.save(str(tmp_path))
    barrier = Barrier(2, timeout=20)

    def wrap_with_barrier(load_fn):
        def wait_and_load(path):
            barrier.wait()
            return load_fn(path)

        return wait_and_load

    monkeypatch.setattr(PipelineModel, "load", wrap_with_barrier(PipelineModel.load))
    monkeypatch.setattr(
        pooled_forest, "load_forest", wrap_with_barrier(pooled_forest.load_forest)
    )
    model = PooledForest.load(str(tmp_path)).model
    assert get_model_debug_lines(model) == get_model_debug_lines(forest.model)
    assert (len(model.trees), model.getMaxDepth(), model.getSeed()) == (3, 1, 7)


def test_outlook_on_large_dataset_extrapolates_rising_and_falling_trends(
    many_rows, tmp_path
):
    outlook_df = forest_training.run_outlook(
        many_rows, str(tmp_path), ForestCandidate("past", ForestSettings(10, 3))
    )
    result_pdf = outlook_df.withColumn("truth", true_rate_expr()).toPandas()
    assert result_pdf.groupby("year")["locationid"].nunique().to_dict() == {
        2021: NUM_COUNTIES,
        2022: NUM_COUNTIES,
    }
    assert len(result_pdf) == 2 * NUM_COUNTIES
    assert (result_pdf["pred"] / result_pdf["truth"] - 1).abs().mean() < 0.04
