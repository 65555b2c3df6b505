"""Graph reachability using iterative joins. The iteration count is logarithmic in the depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tillbook.operators.sizing import repartition_for_skew_join
from tillbook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node id in its ``component``.

    ``edges`` has two columns of node ids; nodes that only have self-loops are excluded. This is
    the alternating large-star and small-star algorithm of Kiveris et al. (2014), which turns every
    component into a star centred on its smallest node. Neighbourhoods are only aggregated and
    joined, never collected, and a hub's edges are split across tasks, so node degree is unbounded.
    """
    oriented = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "high", "low"
    )
    current_edges = materialize(oriented.filter("high > low").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    members = current_edges.toDF("node", "component")
    return members.union(current_edges.select("low", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_ids = repartition_for_skew_join(
        edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    )
    return edges.join(min_ids, "low", "left").selectExpr(
        "high", "ifnull(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_ids = repartition_for_skew_join(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    return (
        edges.join(min_ids, "high")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure: each ``node`` with every ``ancestor``, including itself.

    ``parents`` has two columns: a unique node and its parent. A null or unknown parent ends the
    path, and a cycle is traversed once. Each iteration doubles the depth covered (pointer jumping):
    a node inherits the known ancestors of its most distant known ancestor.
    """
    tree = parents.toDF("node", "parent")
    valid_edges = tree.join(tree.selectExpr("node AS parent"), "parent", "left_semi")
    closure = materialize(
        tree.selectExpr("node", "node AS ancestor", "0L AS distance").union(
            valid_edges.filter("parent != node").selectExpr("node", "parent", "1L")
        )
    )
    depth = 1
    while not (frontier := closure.filter(col("distance") == depth)).isEmpty():
        extended = (
            frontier.selectExpr("node AS start", "ancestor AS node")
            .join(closure, "node")
            .selectExpr("start", "ancestor", f"distance + {depth}")
        )
        min_distance = F.min("distance").alias("distance")
        closure = materialize(
            closure.union(extended).groupBy("node", "ancestor").agg(min_distance)
        )
        depth *= 2
    return closure.drop("distance")
