"""Tiling and connected-component helpers shared by text and embedding deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.keyed import join_skewed


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate rows so that every left-right pair in a group shares exactly one `tile`.

    Each row needs `node`, `is_left`, and its group's `left_blocks` and `right_blocks`. Each side is
    hash-partitioned into that many blocks, and a tile pairs one block from each side. This splits
    a skewed group into many tasks of bounded size.
    """
    return df.withColumn(
        "tile",
        F.expr("""explode(IF(is_left,
            transform(sequence(0, right_blocks - 1),
                other -> pmod(xxhash64(node), left_blocks) * right_blocks + other),
            transform(sequence(0, left_blocks - 1),
                other -> other * right_blocks + pmod(xxhash64(node), right_blocks))
        ))"""),
    ).drop("left_blocks", "right_blocks")


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each `node`, defaulting to the node itself if it is not in `roots`."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `component_id`, the component's minimum `id`, and `leader`, a node with that id."""
    nodes_with_roots = with_roots(nodes, roots)
    leader = F.min(F.struct(F.isnull("id"), "id", "node"))
    leaders = nodes_with_roots.groupBy("root").agg(
        leader["id"].alias("component_id"), leader["node"].alias("leader")
    )
    return join_skewed(nodes_with_roots, leaders, "root", "inner").drop("root")
