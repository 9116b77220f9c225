"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripstrata.errors import ConvergenceError
from tripstrata.llm.skew import aggregate_for_skew_join
from tripstrata.llm.workspace import Workspace

MAX_ITERATIONS = 100


def connected_components(workspace: Workspace, input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``, given an edge list of two integer columns.

    The smallest node itself is omitted from the result. Every step is an aggregation and a join, so no task collects a
    node's neighbours, and the number of steps is logarithmic in the length of the longest path.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = workspace.store(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS component"
        ).distinct()
    )
    for _ in range(MAX_ITERATIONS):
        if _is_star_forest(edges):
            return edges
        previous_edges = edges
        edges = workspace.store(_small_star(_large_star(edges)))
        workspace.release(previous_edges)
    raise ConvergenceError(f"the components did not settle in {MAX_ITERATIONS} steps")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, component, 0) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS busy"))
        .filter("busy")
        .count()
        == 0
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", lowest=F.min("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, or to the node itself if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "component")
    return edges.join(min_neighbours, "component", "left").selectExpr(
        "node", "coalesce(lowest, component) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.selectExpr(
        "IF(component = lowest, node, component) AS node", "lowest AS component"
    ).distinct()
