"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.llm.shuffles import ShuffleStages, with_group_aggregate
from dwellmark.sources.workspace import materialize


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to its `root`, the smallest node in its component.

    The edge count never grows, and the number of steps is logarithmic in the component size. High-degree nodes are
    spread across tasks to avoid skew. Each iteration is materialized, so losing an executor costs at most one iteration.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    with ShuffleStages(input_edges.sparkSession) as stages:
        edges = stages.table(oriented_edges.where("node != other").distinct())
        while not _is_star_forest(edges):
            edges = stages.table(_small_star(_large_star(edges)))
        return materialize(edges.withColumnRenamed("other", "root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, "node", "least_other", F.min, "other", spread_by="other"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "other > node"
    )
    return larger_neighbours.select("other", F.least("node", "least_other")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired_edges = _with_min_neighbour(edges).selectExpr(
        "if(other = least_other, node, other)", "least_other"
    )
    return rewired_edges.toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least_other"))
    )
    return node_stats.where("degree > 1 AND least_other < node").isEmpty()
