"""A single random forest pooled across all county series, evaluated and tuned on held-out later years.

Rate levels vary by a factor of 100 across series, more than a depth-limited tree can resolve. The
forest therefore predicts only the change from a series' recent baseline. It is trained on rolling-origin
forecasts: each series' training years are predicted, two at a time, from the preceding years.

Each example is one training row. Changes use a signed log transform, which is exactly invertible
and keeps order-of-magnitude data entry errors from dominating.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, product

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expm1,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    rint,
    signum,
    struct,
    try_divide,
    when,
)

from ratecast.functions.columns import evaluate_once
from ratecast.models.mllib import ForestSpec, load_forest, random_forest
from ratecast.models.summed_forest import (
    CELL_COLUMN,
    compute_bin_edges,
    build_cell_encoder,
    grow_forests,
)
from ratecast.operators.forecasts import explode_years
from ratecast.operators.lookups import lookup
from ratecast.session import run_concurrently
from ratecast.settings import (
    CAUSE_STRATUM_KEYS,
    OBSERVATION_KEYS,
    DEFAULT_FOREST_SETTINGS,
    OBSERVED_YEARS,
    SERIES,
    ForestSettings,
    YearRange,
)
from ratecast.sources.workspace import checkpoint, checkpoint_deterministically

YEARS_AHEAD = 2
# Feature lookback window, in points. Capped so that long histories resemble the shorter ones seen in training.
RECENT_POINTS = 5
# The signed log transform is nearly linear for relative changes below this value and logarithmic above it.
SMALL_CHANGE = 0.02
# Limit each training pass to the nodes that fit in the CPU cache, which is several times faster.
NODE_MEMORY_MB = 2
# MLlib stores a count per example and tree and scans them repeatedly. Above this, training from aggregates is faster.
MOST_MLLIB_EXAMPLES = 100_000
MODEL_FOLDER = "forest_model"
ENCODER_FOLDER = "forest_features"

_CHANGES = ("last_change", "mean_change", "spread")
_CODES = ("topic_code", "stratum_code")
_PAST = ("years_ahead", *_CHANGES)
FEATURE_SETS = {"past": _PAST, "past_and_group": (*_PAST, *_CODES)}


@dataclass(frozen=True)
class ForestCandidate:
    """Hyperparameters to evaluate: feature set name, forest size and minimum fraction of examples per leaf."""

    features: str = "past_and_group"
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS
    least_leaf_share: float = 0.001


CANDIDATES = tuple(
    ForestCandidate(features, ForestSettings(trees, depth))
    for features, depth, trees in product(
        FEATURE_SETS,
        (4, DEFAULT_FOREST_SETTINGS.depth),
        (20, DEFAULT_FOREST_SETTINGS.trees),
    )
)


@dataclass(frozen=True)
class PooledForest:
    """A trained forest and the ``encoder`` pipeline that builds its feature vectors from ``examples`` output."""

    encoder: PipelineModel
    model: RandomForestRegressionModel

    def save(self, folder: str) -> None:
        """Save the encoder and model to ``folder``, overwriting any existing forest."""
        components = {ENCODER_FOLDER: self.encoder, MODEL_FOLDER: self.model}
        save_tasks = [
            partial(component.write().overwrite().save, f"{folder}/{name}")
            for name, component in components.items()
        ]
        run_concurrently(SparkSession.active(), save_tasks)

    @classmethod
    def load(cls, folder: str) -> "PooledForest":
        """Load a saved forest from ``folder``."""
        loaders = {ENCODER_FOLDER: PipelineModel.load, MODEL_FOLDER: load_forest}
        load_tasks = [
            partial(loader, f"{folder}/{name}") for name, loader in loaders.items()
        ]
        return cls(*run_concurrently(SparkSession.active(), load_tasks))

    def predict(self, examples_df: DataFrame, name: str) -> DataFrame:
        """Add the predicted rate to the output of ``examples`` as column ``name``."""
        return _predict_with_forests(examples_df, {name: self})


def _predict_with_forests(
    examples_df: DataFrame, forests: Mapping[str, PooledForest]
) -> DataFrame:
    """Add a predicted rate column per forest. Encoders may differ only in their final feature assembly stage.

    Forests trained from aggregates predict the same change for every row in a cell, so each cell is scored once.
    """
    encoded_df = PipelineModel(
        next(iter(forests.values())).encoder.stages[:-1]
    ).transform(examples_df)

    def add_predicted_changes(df: DataFrame) -> DataFrame:
        for name, forest in forests.items():
            predicted_df = forest.model.transform(
                forest.encoder.stages[-1].transform(df)
            )
            df = predicted_df.drop("features").withColumnRenamed(
                "prediction", f"change_by_{name}"
            )
        return df

    change_cols = {name: col(f"change_by_{name}") for name in forests}
    if CELL_COLUMN in encoded_df.columns:
        feature_names = {
            name
            for forest in forests.values()
            for name in forest.encoder.stages[-1].getInputCols()
        }
        cells_df = encoded_df.groupBy(CELL_COLUMN).agg(
            *(F.min(name).alias(name) for name in sorted(feature_names))
        )
        cell_changes_df = add_predicted_changes(
            cells_df.sortWithinPartitions(CELL_COLUMN)
        ).select(CELL_COLUMN, *change_cols.values())
        changes_df = lookup(
            encoded_df, checkpoint(cell_changes_df), [CELL_COLUMN], "left"
        )
    else:
        changes_df = add_predicted_changes(encoded_df)
    rate_cols = (
        (
            col("baseline")
            + signum(change) * expm1(F.abs(change)) * SMALL_CHANGE * col("scale")
        ).alias(name)
        for name, change in change_cols.items()
    )
    return changes_df.select(*examples_df.columns, *rate_cols)


def _scaled_log_change(rate: Column, start: Column) -> Column:
    """Return the signed log of the change from ``start`` to ``rate``, relative to the series' ``scale``."""
    relative_change = rate / col("scale") - start / col("scale")
    log_change = signum(relative_change) * (
        log(F.abs(relative_change) + SMALL_CHANGE) - log(lit(SMALL_CHANGE))
    )
    # Round off floating-point noise: the last digits of a mean depend on summation order and must not affect splits.
    return rint(log_change * 2**20) / 2**20


def examples(
    series: DataFrame, origins: Iterable[int], years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Build one row per series, origin and forecast ``year``, with features from points up to the origin only.

    ``actual`` is the observed rate for that year, if any. ``baseline`` is the median of the last three
    points, so it is robust to a single data entry error; changes are measured relative to it.
    """
    # Avoid higher-order array functions, which would disable whole-stage codegen for all of these steps.
    rates_by_year = {year: get("rates", index) for index, year in enumerate(years)}
    non_null_rates = concat(
        *(
            when(rate.isNotNull(), array(rate)).otherwise(array())
            for rate in rates_by_year.values()
        )
    )
    null_count = sum(rate.isNull().cast("int") for rate in rates_by_year.values())
    known_count = sum(
        (rate.isNotNull() & (col("origin") >= year)).cast("int")
        for year, rate in rates_by_year.items()
    )
    lag_exprs = {
        f"recent_point{lag}": get("points", col("known") - lag)
        for lag in range(1, RECENT_POINTS + 1)
    }
    lag_cols = [col(name) for name in lag_exprs]
    lag1, lag2, lag3 = lag_cols[:3]
    recent_median = greatest(least(lag1, lag2), least(greatest(lag1, lag2), lag3))
    recent_mean = try_divide(
        sum(coalesce(rate, lit(0.0)) for rate in lag_cols),
        least("known", lit(len(lag_cols))),
    )
    # Keep the features as plain columns so that Spark can prune them from queries that don't read them.
    feature_cols = (
        _scaled_log_change(lag1, col("baseline")).alias("last_change"),
        _scaled_log_change(recent_mean, col("baseline")).alias("mean_change"),
        _scaled_log_change(greatest(*lag_cols), least(*lag_cols)).alias("spread"),
    )
    return (
        series.select(
            "*",
            evaluate_once(
                when(null_count == 0, col("rates"))
                .otherwise(non_null_rates)
                .alias("points")
            ),
        )
        .withColumn("origin", explode_years(origins))
        .withColumn("known", known_count)
        .filter("known > 0")
        .withColumns(lag_exprs)
        .withColumn("baseline", when(col("known") >= 3, recent_median).otherwise(lag1))
        .withColumn("scale", greatest(F.abs("baseline"), lit(1.0)))
        .select("*", *feature_cols)
        .withColumn("years_ahead", explode_years(range(1, YEARS_AHEAD + 1)))
        .withColumn("year", col("origin") + col("years_ahead"))
        .withColumn("actual", get("rates", col("year") - years.first))
        .drop("rates", "points", "known", *lag_exprs)
    )


def build_training_examples(
    series: DataFrame, last_year: int, years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Build one labelled row per training example from the points up to ``last_year``."""
    return (
        examples(
            series, range(last_year - YEARS_AHEAD, years.first - 1, -YEARS_AHEAD), years
        )
        .filter("actual IS NOT NULL")
        .select(
            *SERIES,
            "year",
            *_PAST,
            _scaled_log_change(col("actual"), col("baseline")).alias("label"),
        )
    )


def _with_deterministic_layout(training_df: DataFrame) -> DataFrame:
    """Checkpoint the examples with deterministic partitioning and order, making MLlib's sampling reproducible."""
    # Sort similar examples together so that consecutive rows take the same paths through the trees.
    sort_cols = [
        "topic",
        "stratification1",
        "years_ahead",
        rint("mean_change"),
        rint("last_change"),
        "spread",
    ]
    checkpointed_df, row_count = checkpoint_deterministically(
        training_df, OBSERVATION_KEYS, sort_cols
    )
    if row_count:
        return checkpointed_df
    # No series has an observed change yet. Train on one all-zero example so that the forest predicts no change.
    zero_exprs = [f"0D AS {name}" for name in (*_PAST, "label")]
    return training_df.sparkSession.range(1).selectExpr(
        "'' AS topic", "'' AS stratification1", *zero_exprs
    )


def _count_by_group(training_df: DataFrame) -> DataFrame:
    """Return the ``count`` of examples by cause, stratum and ``years_ahead``."""
    return checkpoint(training_df.groupBy(*CAUSE_STRATUM_KEYS, "years_ahead").count())


def _fit_group_indexer(group_counts_df: DataFrame) -> PipelineModel:
    """Index causes and strata by descending frequency, with one extra index for all unseen values.

    The indices are exposed as plain numeric features because MLlib rejects a categorical feature with
    more categories than examples.
    """

    def build_indexer(input_col: str, output_col: str) -> StringIndexerModel:
        label_counts_df = (
            group_counts_df.dropna(subset=input_col)
            .groupBy(input_col)
            .agg(F.sum("count").alias("count"))
        )
        labels = [
            label
            for label, _ in label_counts_df.orderBy(desc("count"), input_col).collect()
        ]
        return StringIndexerModel.from_labels(labels, input_col, output_col, "keep")

    indexers = map(build_indexer, CAUSE_STRATUM_KEYS, ("topic_no", "stratum_no"))
    to_numeric_sql = "SELECT *, topic_no + 0 AS topic_code, stratum_no + 0 AS stratum_code FROM __THIS__"
    return PipelineModel([*indexers, SQLTransformer(statement=to_numeric_sql)])


def _build_encoder(stages: Sequence[Transformer], spec: ForestSpec) -> PipelineModel:
    return PipelineModel(
        [*stages, VectorAssembler(inputCols=list(spec.features), outputCol="features")]
    )


def _train_with_mllib(
    training_df: DataFrame, specs: Sequence[ForestSpec]
) -> list[PooledForest]:
    checkpointed_df = _with_deterministic_layout(training_df)
    indexer = _fit_group_indexer(_count_by_group(checkpointed_df))
    indexed_df = indexer.transform(checkpointed_df)

    def fit(spec: ForestSpec) -> PooledForest:
        encoder = _build_encoder(indexer.stages, spec)
        regressor = random_forest(spec.forest).setMinWeightFractionPerNode(
            spec.least_leaf_share
        )
        return PooledForest(
            encoder,
            regressor.setMaxMemoryInMB(NODE_MEMORY_MB).fit(
                encoder.stages[-1].transform(indexed_df)
            ),
        )

    return run_concurrently(
        training_df.sparkSession, [partial(fit, spec) for spec in specs], 4
    )


def _train_from_aggregates(
    training_df: DataFrame, group_counts_df: DataFrame, specs: Sequence[ForestSpec]
) -> list[PooledForest]:
    indexer = _fit_group_indexer(group_counts_df)
    all_edges = compute_bin_edges(training_df, _CHANGES) | compute_bin_edges(
        indexer.transform(group_counts_df), ("years_ahead", *_CODES), col("count")
    )
    edges = {name: all_edges[name] for spec in specs for name in spec.features}
    stages = [*indexer.stages, *build_cell_encoder(edges).stages]
    models = grow_forests(
        indexer.transform(training_df), OBSERVATION_KEYS, edges, specs
    )
    return [
        PooledForest(_build_encoder(stages, spec), model)
        for spec, model in zip(specs, models)
    ]


def train_all(
    training_df: DataFrame, candidates: Sequence[ForestCandidate]
) -> list[PooledForest]:
    """Fit each candidate on the full output of ``build_training_examples``.

    Small datasets are trained with MLlib, larger ones from per-cell aggregates.
    """
    specs = [
        ForestSpec(FEATURE_SETS[c.features], c.forest, c.least_leaf_share)
        for c in candidates
    ]
    group_counts_df = _count_by_group(training_df)
    use_mllib = (
        group_counts_df.agg(F.sum("count")).first()[0] or 0
    ) <= MOST_MLLIB_EXAMPLES
    return (
        _train_with_mllib(training_df, specs)
        if use_mllib
        else _train_from_aggregates(training_df, group_counts_df, specs)
    )


def train(
    training_df: DataFrame, candidate: ForestCandidate = ForestCandidate()
) -> PooledForest:
    """Fit a single forest on the output of ``build_training_examples``."""
    return train_all(training_df, [candidate])[0]


def score(later: DataFrame, forests: Mapping[str, PooledForest]) -> DataFrame:
    """Score the output of ``examples``, returning ``actual`` and one prediction column per forest name."""
    for _, forest_group in groupby(
        forests.items(), lambda item: item[1].encoder.stages[:-1]
    ):
        later = _predict_with_forests(later, dict(forest_group))
    return later.select(*SERIES, "year", "actual", *forests)


def accuracy_metrics(prediction_col: str) -> list[Column]:
    """Return aggregate expressions for a prediction column: ``points`` (row count), ``mae``, ``rmse`` and ``r2``."""
    mse_sql = f"avg(pow(actual - {prediction_col}, 2))"
    return [
        expr("count(*) AS points"),
        expr(f"avg(abs(actual - {prediction_col})) AS mae"),
        expr(f"sqrt({mse_sql}) AS rmse"),
        expr(f"1 - try_divide({mse_sql}, var_pop(actual)) AS r2"),
    ]


def evaluate_candidates(
    series: DataFrame,
    last_year: int,
    candidates: Sequence[ForestCandidate] = CANDIDATES,
    years: YearRange = OBSERVED_YEARS,
) -> list[dict]:
    """Train each candidate on data up to ``last_year``, then evaluate them all in one pass over the holdout years."""
    trained_forests = train_all(
        build_training_examples(series, last_year, years), candidates
    )
    forests = {f"pred{index}": forest for index, forest in enumerate(trained_forests)}
    scored_df = score(
        examples(series, [last_year], years).filter("actual IS NOT NULL"), forests
    )
    metrics = scored_df.agg(
        *(struct(*accuracy_metrics(name)).alias(name) for name in forests)
    ).first()
    return [metrics[name].asDict() for name in forests]
