"""Connected components using alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically. Each step is a per-node minimum followed by a join, so the neighbours of a
high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup_skewed
from reeltally.operators.reuse import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by the smallest reachable node.

    ``input_edges`` has two columns of the same orderable type. Isolated nodes and the smallest node
    of each component are omitted, since they are their own component id.
    """
    oriented_edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_skewed(edges, parents, "low", "left", scatter_by="high")
    return joined.selectExpr("high", "nvl(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_skewed(edges, _min_neighbours(edges), "high", scatter_by="low")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_status.filter("tangled").isEmpty()
