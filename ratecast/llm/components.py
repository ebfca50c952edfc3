"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratecast.operators.lookups import salted_join
from ratecast.sources.workspace import MaterializeFn


def find_connected_components(
    edges: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Map each ``node`` to the minimum node of its component as ``root``, omitting the roots themselves.

    Input edges must point from a ``node`` to a smaller ``root``. Even a path graph converges in a
    logarithmic number of iterations. The edge count never grows, no adjacency list is collected in a
    single task, and each step is materialized.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(materialize(_large_star_step(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    is_unconverged = expr("count(*) > 1 AND min(neighbour) < centre AS tangled")
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(is_unconverged)
        .filter("tangled")
        .count()
        == 0
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(expr("least(centre, min(neighbour)) AS least"))
    )
    joined = salted_join(edges, min_nodes.withColumnRenamed("centre", "root"), ["root"])
    return joined.selectExpr("node", "least AS root")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_join(edges, min_nodes, ["node"])
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()
