"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink
geometrically, so long chains converge in few iterations, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.operators.groups import with_group_aggregates
from pledgeline.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `component`, identified by its smallest node. That root node is omitted."""
    edges = materialize(
        df.filter(f"{src_col} <> {dst_col}")
        .selectExpr(
            f"greatest({src_col}, {dst_col}) AS node",
            f"least({src_col}, {dst_col}) AS neighbour",
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("neighbour", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], smallest="min(neighbour)"
    )
    return with_min.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(node, smallest) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(edges, ["node"], smallest="min(neighbour)")
    return with_min.selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    not_converged = F.expr("min(neighbour) < node AND count(*) > 1 AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )
