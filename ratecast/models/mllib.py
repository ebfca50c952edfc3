"""MLlib estimators shared by the models."""

import json
import time
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.regression import (
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from ratecast.settings import DEFAULT_FOREST_SETTINGS, ForestSettings
from ratecast.sources.workspace import scratch_folder

# A node in MLlib's saved model format. Variance is left as NaN: predictions and feature importances don't use it.
_SAVED_NODE_EXPR = """named_struct(
    'id', int(id), 'prediction', total / draws,
    'impurity', double('NaN'), 'impurityStats', array(draws, total, double('NaN')), 'rawCount', bigint(draws),
    'gain', coalesce(gain, -1), 'leftChild', int(coalesce(left_id, -1)), 'rightChild', int(coalesce(left_id + 1, -1)),
    'split', named_struct(
        'featureIndex', int(coalesce(feature, -1)),
        'leftCategoriesOrThreshold', array_compact(array(threshold)),
        'numCategories', -1))"""


@dataclass(frozen=True)
class ForestSpec:
    """A forest's feature columns, hyperparameters and minimum fraction of training examples per leaf."""

    features: tuple[str, ...]
    forest: ForestSettings
    least_leaf_share: float


class _LazyForestModel(RandomForestRegressionModel):
    """Random forest model that wraps its trees lazily, on access.

    PySpark wraps every tree while discovering a model's params, at about 70 JVM calls per tree.
    It skips plain properties, so ``trees`` is redefined as one.
    """

    @property
    def trees(self):
        return super().trees


class _LazyForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return _LazyForestModel(java_model)


def random_forest(
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> RandomForestRegressor:
    """Return a random forest regressor with the given tree count, maximum depth and seed."""
    return _LazyForestRegressor(
        numTrees=settings.trees, maxDepth=settings.depth, seed=settings.seed
    )


def load_forest(folder: str) -> RandomForestRegressionModel:
    """Load a saved random forest model whose trees are wrapped lazily."""
    model = _LazyForestModel(RandomForestRegressionModel.read()._jread.load(folder))
    model._transfer_params_from_java()
    return model


def forest_of_nodes(
    spark: SparkSession, nodes: pa.Table, plan: ForestSpec
) -> RandomForestRegressionModel:
    """Build an MLlib model from externally trained trees by writing and loading its saved model format.

    Each node has its ``tree``, an ``id`` numbered from the root, its sample count ``draws`` and its label sum
    ``total``. An internal node also has a ``gain``, and routes rows whose ``feature`` is at most ``threshold``
    to ``left_id`` and all others to ``left_id + 1``.
    """

    def build_metadata(class_name: str, **params) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
                "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
                "paramMap": {
                    "impurity": "variance",
                    "maxDepth": plan.forest.depth,
                    "seed": plan.forest.seed,
                    "minWeightFractionPerNode": float(plan.least_leaf_share),
                    **params,
                },
                "defaultParamMap": {},
                "numFeatures": len(plan.features),
                **params,
            }
        )

    forest_metadata = lit(
        build_metadata("RandomForestRegressionModel", numTrees=plan.forest.trees)
    )
    tree_metadata_df = spark.range(plan.forest.trees, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata("DecisionTreeRegressionModel")).alias("metadata"),
        lit(1.0).alias("weights"),
    )
    nodes_df = spark.createDataFrame(nodes).selectExpr(
        "int(tree) AS treeID", f"{_SAVED_NODE_EXPR} AS nodeData"
    )
    with scratch_folder(spark, "forest") as folder:
        spark.range(1, numPartitions=1).select(forest_metadata).write.text(
            f"{folder}/metadata"
        )
        tree_metadata_df.write.parquet(f"{folder}/treesMetadata")
        nodes_df.coalesce(1).write.parquet(f"{folder}/data")
        return load_forest(folder)


def build_ols_regressor() -> LinearRegression:
    """Return an unregularized linear regressor that uses the exact normal equation solver."""
    return LinearRegression(solver="normal")
