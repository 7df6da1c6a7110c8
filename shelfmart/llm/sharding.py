"""Size-balanced sharding that co-locates groups, using Karmarkar-Karp differencing.

No task processes more than a few thousand groups. Groups are hashed into leaf buckets, and each
leaf is partitioned into one bundle per shard. The bundles become the items of the next level, until
few enough remain for a single task. Each level also passes two leaves to that task unbundled, so
their smaller items can even out the imbalance left by the large bundles.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.columns import join_results, digest
from shelfmart.llm.prefix_sums import with_prefix_sums
from shelfmart.sources.scratch import materialize

_UNTIED_LEAVES = 2

# A subset's members as a binary tree: None (empty), a weight index, or a pair of subtrees.
_Members = None | int | tuple


def _merge_members(left: _Members, right: _Members) -> _Members:
    if left is None or right is None:
        return right if left is None else left
    return left, right


def partition_by_differencing(weights: Sequence[int], num_parts: int) -> np.ndarray:
    """Assign each weight to one of `num_parts` parts, numbered by descending total weight.

    Each weight starts as its own partial partition. The two with the largest spread are merged
    repeatedly, pairing the heaviest subset of one with the lightest of the other.
    """
    empty_subsets = [(0, None)] * (num_parts - 1)
    heap = [
        (-weight, idx, [(weight, idx), *empty_subsets])
        for idx, weight in enumerate(weights)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, idx, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged = [
            (left_total + right_total, _merge_members(left_members, right_members))
            for (left_total, left_members), (right_total, right_members) in zip(
                left, reversed(right)
            )
        ]
        merged.sort(key=lambda subset: -subset[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], idx, merged))

    assignments = np.zeros(len(weights), np.int32)
    stack = [
        (part, members)
        for _, _, subsets in heap
        for part, (_, members) in enumerate(subsets)
    ]
    while stack:
        part, members = stack.pop()
        if isinstance(members, tuple):
            stack += [(part, subtree) for subtree in members]
        elif members is not None:
            assignments[members] = part
    return assignments


def _split_leaves(items: DataFrame, num_shards: int) -> DataFrame:
    """Partition each leaf, adding each item's `part` and `bundle` (the first key in that part)."""

    def partition_leaf(leaf: pa.Table) -> pa.Table:
        leaf = leaf.select(["key", "weight"]).sort_by("key")
        parts = partition_by_differencing(leaf["weight"].to_pylist(), num_shards)
        _, first_indices, inverse = np.unique(
            parts, return_index=True, return_inverse=True
        )
        bundle_keys = leaf["key"].take(first_indices[inverse])
        return leaf.append_column("part", [parts]).append_column("bundle", bundle_keys)

    schema_ddl = "key binary, weight long, part int, bundle binary"
    return materialize(items.groupBy("leaf").applyInArrow(partition_leaf, schema_ddl))


def _assign_keys_to_shards(
    items: DataFrame, num_shards: int, leaf_size: int
) -> DataFrame:
    """Assign each `key` to a `shard`, balancing the total `weight` per shard."""
    unbundled, levels = items.limit(0), []
    while (num_leaves := math.ceil(items.count() / leaf_size)) > _UNTIED_LEAVES:
        bucketed = items.withColumn(
            "leaf", F.pmod(F.xxhash64("key", F.lit(len(levels))), num_leaves)
        )
        unbundled = unbundled.union(
            bucketed.filter(F.col("leaf") < _UNTIED_LEAVES).drop("leaf")
        )
        levels.append(
            _split_leaves(bucketed.filter(F.col("leaf") >= _UNTIED_LEAVES), num_shards)
        )
        items = levels[-1].groupBy("bundle").sum("weight").toDF("key", "weight")

    top_level = _split_leaves(
        items.union(unbundled).withColumn("leaf", F.lit(0)), num_shards
    )
    assignments = top_level.selectExpr("key", "part AS shard")
    for level in reversed(levels):
        members = assignments.toDF("bundle", "shard").join(level, "bundle", "left")
        assignments = members.selectExpr("coalesce(key, bundle) AS key", "shard")
    return assignments


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    order_by: Sequence[Column | str],
    leaf_size: int = 2048,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's position in its shard sorted by `order_by`.

    Rows with the same `group_key`, a binary value such as a digest, share a shard even if they
    exceed its target size. Null keys form one group, and a null `size` counts as 0. Ties between
    groups are broken by key, so results are deterministic. Duplicate rows get separate slots.
    With fewer groups than shards, the last shards stay empty; empty input returns no rows. The row
    count is preserved. Existing `shard` and `slot` columns are replaced and all others are kept.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = F.coalesce(group_key, F.lit(b""))
    row_sizes = df.select(
        key.alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size")
    )
    group_weights = materialize(
        row_sizes.groupBy("key").agg(F.sum("size").alias("weight"))
    )
    assignments = _assign_keys_to_shards(
        group_weights, num_shards, max(leaf_size, 8 * num_shards)
    )
    sharded = join_results(
        df, key, assignments, lambda assignment: {"shard": assignment["shard"]}
    )
    return with_prefix_sums(sharded, ["shard"], order_by, slot=F.lit(1))


def text_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text of any size, plus one for a separator; 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write documents to a new Parquet table partitioned by `shard`, co-locating identical texts.

    Null and empty texts are treated as identical. See `assign_shards` for other edge cases.
    """
    sharded = assign_shards(docs, num_shards, text_size(text), digest(text), [doc_id])
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
