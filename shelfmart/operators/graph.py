"""Connected components by star contraction.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with the longest path, and the edge count never increases. A node's
neighbours are always aggregated to their minimum, never collected into an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.keyed import join_skewed
from shelfmart.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_skewed(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    edges_with_min = join_skewed(edges, min_neighbours, "high")
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node is either a star centre or a leaf with a single edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1").alias("open")
    )
    return nodes.filter("open").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns `node` and `root`, the minimum node of its component. Root nodes have no row.
    """
    node_pairs = links.toDF("one", "other").filter("one != other")
    oriented_edges = node_pairs.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = materialize(oriented_edges.distinct())
    while not _are_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def group_linked_nodes(memberships: DataFrame, node: str, link: str) -> DataFrame:
    """Group nodes that are connected, directly or transitively, by shared `link` values.

    Returns `node` and `root`, the minimum node of its group. Root nodes have no row.
    `memberships` is read twice, so materialize it first if it is expensive to compute.
    """
    node_links = memberships.select(node, link).dropna()
    link_groups = node_links.groupBy(link).agg(
        F.min(node).alias("low"), F.count("*").alias("size")
    )
    edges = join_skewed(node_links, link_groups.filter("size > 1"), link, "inner")
    return connected_components(edges.select(node, "low")).withColumnRenamed(
        "node", node
    )
