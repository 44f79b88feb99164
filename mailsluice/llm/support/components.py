"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from mailsluice.llm.support.frames import Workspace, with_totals


def find_connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest id in its component. Roots themselves are omitted.

    ``pairs`` is an edge list with two id columns. The number of iterations is logarithmic in the
    component size, and the neighbours of a high-degree node are never shuffled to a single task.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    edges = workspace.save(edges.filter("node != root"))
    while not _are_stars(edges):
        edges = workspace.save(_small_star(workspace.save(_large_star(edges))))
    return edges


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _are_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _both_ways(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter("least < centre AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_with_min = with_totals(
        _both_ways(edges), ["centre"], "neighbour", least=(F.min, "neighbour")
    )
    return edges_with_min.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(least, centre) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_totals(edges, ["node"], "root", least=(F.min, "root"))
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
