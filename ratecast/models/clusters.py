"""K-means clustering of series by trend shape, independent of their level."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    forall,
    log,
    sqrt,
    transform,
    zip_with,
)

from ratecast.functions.arrays import array_mean, array_sum, aggregate_elementwise
from ratecast.functions.columns import evaluate_once
from ratecast.session import run_concurrently
from ratecast.settings import ZERO_TOLERANCE, OBSERVED_YEARS, YearRange
from ratecast.sources.workspace import checkpoint_deterministically


def compute_trend_shapes(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``shape`` (mean-centred log rates) of each series that is positive in every year.

    Rates are first divided by the earliest rate so that all constant series get exactly the same shape.
    """
    rates = col("rates")
    return (
        series.filter(forall(rates, lambda rate: rate > ZERO_TOLERANCE))
        .withColumn("logs", transform(rates, lambda rate: log(rate / rates[0])))
        .select("*", evaluate_once(array_mean(col("logs")).alias("level")))
        .select(
            *keys,
            transform("logs", lambda log_rate: log_rate - col("level")).alias("shape"),
        )
    )


def cluster_trends(
    series: DataFrame,
    keys: Sequence[str],
    num_clusters: int = 5,
    years: YearRange = OBSERVED_YEARS,
    seeds: Sequence[int] = (42, 43, 44),
) -> DataFrame:
    """Return each complete series' ``cluster_id`` and its ``distance`` from the cluster centroid.

    ``series`` comes from ``build_yearly_series``. Fewer than ``num_clusters`` clusters are returned
    only if there are fewer distinct shapes.
    """
    checkpointed_df, row_count = checkpoint_deterministically(
        compute_trend_shapes(series, keys), keys
    )
    if not row_count:
        return checkpointed_df.selectExpr(*keys, "0 AS cluster_id", "0D AS distance")
    features_df = checkpointed_df.withColumn("features", array_to_vector("shape"))
    # MLlib's block solver fails when initialized with fewer than k centroids.
    kmeans = KMeans(
        k=num_clusters, maxIter=50, tol=1e-3, solver="row", predictionCol="cluster_id"
    )
    model = _fit_best_kmeans(kmeans, features_df, seeds)
    if len(model.clusterCenters()) < num_clusters:
        # With very few distinct shapes, the default two initialization steps can miss some of them.
        model = _fit_best_kmeans(
            kmeans.setInitSteps(2 * num_clusters), features_df, seeds
        )
    clustered_df = model.transform(features_df)

    shape = col("shape")
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        aggregate_elementwise(avg, shape, len(years)).alias("mean_shape")
    )
    distance = sqrt(
        array_sum(
            zip_with(shape, "mean_shape", lambda value, mean: (value - mean) ** 2)
        )
    )
    return clustered_df.join(broadcast(centroids_df), "cluster_id").select(
        *keys, "cluster_id", distance.alias("distance")
    )


def _fit_best_kmeans(
    kmeans: KMeans, features_df: DataFrame, seeds: Sequence[int]
) -> KMeansModel:
    """Fit one model per seed and return the one with the lowest training cost.

    Restarts are needed because k-means tends to waste centroids on a few series with data entry errors.
    Costs are compared to nine significant digits so that summation order can't change the result.
    """
    fit_tasks = [
        partial(kmeans.copy({kmeans.seed: seed}).fit, features_df) for seed in seeds
    ]
    models = run_concurrently(features_df.sparkSession, fit_tasks)
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))
