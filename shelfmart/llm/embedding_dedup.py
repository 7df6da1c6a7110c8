"""Near-duplicate embedding detection using product quantization and exact cosine verification.

Identical vectors are deduplicated into one node. Each node is a member of one inverted list and a
query in every list it probes. A list's queries and members are compared in bounded-size tiles,
which emit link counts and a spanning forest instead of individual pairs. Large groups of near
duplicates end up in a list's core, where the triangle inequality guarantees that every pair is
linked, so their links are counted in linear time.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.numbers import coalesce_zero
from shelfmart.llm.arrays import list_array, to_matrix, struct_array
from shelfmart.llm.columns import join_results, vectorized
from shelfmart.llm.linking import replicate_to_tiles, with_component_ids
from shelfmart.llm.product_quantizer import ProductQuantizer, normalize_vectors
from shelfmart.llm.sampling import hash_sample
from shelfmart.operators.graph import connected_components
from shelfmart.session import get_shuffle_partitions
from shelfmart.sources.scratch import materialize

_ENTRY = "probes array<int>, codes array<tinyint>, error float, in_core boolean"
_FINDINGS = "node long, root long, links long"
# Approximate number of vector components per tile side, and rows per comparison batch.
_BLOCK_COMPONENTS = 2**21
_ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class Search:
    """Search settings. Vectors are linked if their cosine similarity is at least `threshold`.

    The index is trained on at most `sample_size` distinct vectors, then populated with all n of
    them. It has about sqrt(n) inverted lists, capped at one per 16 sampled vectors, so increase
    `sample_size` for large tables. Queries probe enough lists to reach the target `recall` for
    neighbours exactly at the threshold. Actual recall is higher, because either vector in a pair
    can find the other.
    """

    threshold: float = 0.9
    recall: float = 0.97
    sample_size: int = 32_768


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _build_index(
    nodes: DataFrame, count: int, search: Search
) -> tuple[ProductQuantizer, DataFrame]:
    sample = hash_sample(
        nodes.select("vector"), "vector", search.sample_size, count
    ).toArrow()
    quantizer = ProductQuantizer.fit(
        to_matrix(sample["vector"]), math.isqrt(count), search.threshold, search.recall
    )

    def encode(vectors: pa.Array) -> pa.Array:
        entry = quantizer.encode(normalize_vectors(to_matrix(vectors)))
        list_fields = {name: list_array(entry[name]) for name in ("probes", "codes")}
        return struct_array(**entry | list_fields)

    entries = nodes.withColumn("entry", vectorized(encode, _ENTRY, 2**18)("vector"))
    return quantizer, materialize(entries.select("node", "copies", "vector", "entry.*"))


def _find_core_links(entries: DataFrame) -> DataFrame:
    """Return the root and link count of each node within its inverted list's core."""
    core = entries.filter("in_core").selectExpr(
        "node", "copies", "probes[0] AS list_no"
    )
    totals = core.groupBy("list_no").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    joined = core.join(F.broadcast(totals), "list_no")
    return joined.selectExpr("node", "root", "`all` - copies AS links")


def _build_tiles(entries: DataFrame, dimensions: int) -> DataFrame:
    """Assign queries (left) and members (right) to tiles, excluding pairs within the same core.

    Where `for_core` is true, a list's core is compared with its non-core members. Where it is
    false, the list's remaining queries are compared with all of its members.
    """
    roles = F.expr("""inline(concat(
        transform(probes,
            (list_no, rank) -> struct(list_no, in_core AND rank = 0 for_core, true is_left)),
        transform(IF(in_core, array(false), array(false, true)),
            for_core -> struct(probes[0] list_no, for_core, false is_left))
    ))""")
    exploded = entries.select("*", roles)
    group_keys = ["list_no", "for_core"]
    block_size = max(_BLOCK_COMPONENTS // max(dimensions, 64), 1)
    block_counts = exploded.groupBy(group_keys).agg(
        F.ceil(F.count_if("is_left") / block_size).alias("left_blocks"),
        F.ceil(F.count_if(~F.col("is_left")) / block_size).alias("right_blocks"),
    )
    active_groups = block_counts.filter("left_blocks > 0 AND right_blocks > 0")
    return replicate_to_tiles(exploded.join(F.broadcast(active_groups), group_keys))


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge linked components in place using union-find with full path compression."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _search_tile(tile: pa.Table, quantizer: ProductQuantizer) -> pa.Table:
    nodes, copies, errors, is_left = (
        tile[name].to_numpy() for name in ("node", "copies", "error", "is_left")
    )
    unit_vectors = normalize_vectors(to_matrix(tile["vector"]))
    codes = to_matrix(tile["codes"])
    probes = to_matrix(tile["probes"])
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    def split_batches(rows: np.ndarray, size: int) -> list[np.ndarray]:
        return [rows[start : start + size] for start in range(0, len(rows), size)]

    for queries in split_batches(np.flatnonzero(is_left), _ROWS_AT_ONCE):
        tables = quantizer.distance_tables(
            tile["list_no"][0].as_py(), unit_vectors[queries]
        )
        for members in split_batches(np.flatnonzero(~is_left), 4 * _ROWS_AT_ONCE):
            is_candidate = quantizer.shortlist(tables, codes[members], errors[members])
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            cosines = (
                unit_vectors[members[row_mask]] @ unit_vectors[queries[col_mask]].T
            )
            is_linked = is_candidate[row_mask][:, col_mask] & (
                cosines >= quantizer.threshold
            )
            row_indices, col_indices = np.nonzero(is_linked)
            member = members[row_mask][row_indices]
            query = queries[col_mask][col_indices]
            # Count a pair found in both directions only once, when the lower node is the query.
            found_twice = (probes[member] == probes[query, :1]).any(axis=1)
            should_count = ~found_twice | (nodes[query] < nodes[member])
            member = member[should_count]
            query = query[should_count]
            np.add.at(links, member, copies[query])
            np.add.at(links, query, copies[member])
            _union_components(roots, member, query)
    return pa.table({"node": nodes, "root": nodes[roots], "links": links}).filter(
        links > 0
    )


def _find_vector_links(
    nodes: DataFrame, dimensions: int, count: int, search: Search
) -> DataFrame:
    """Return `node`-to-`root` edges with partial `links` counts for vectors of the given length."""
    quantizer, entries = _build_index(
        nodes.filter(F.size("vector") == dimensions), count, search
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, quantizer)

    tile_keys = ("list_no", "for_core", "tile")
    # Use a fixed partition count, because tiles cost far more CPU time than their size suggests.
    tiles = _build_tiles(entries, dimensions).repartition(
        get_shuffle_partitions(nodes.sparkSession), *tile_keys
    )
    return (
        tiles.groupBy(*tile_keys)
        .applyInArrow(search_tile, _FINDINGS)
        .union(_find_core_links(entries))
    )


def find_near_duplicate_vectors(
    df: DataFrame,
    search: Search = Search(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, adding `n_links`, `component_id` and `kept` columns.

    `n_links` is the number of other rows directly linked to the row. `component_id` is the minimum
    id in its connected component, and `kept` is true if that is the row's own id. Links require a
    double-precision cosine similarity at or above the threshold. Existing columns with these names
    are replaced; all other columns and the row count are preserved, including for empty input.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors may have any length and are compared only with vectors of the same length. Duplicate
    rows link to each other and get the same result. Rows with a null id are linked as usual, but
    are kept only if every id in their component is null.
    """
    key = F.when(_is_valid_vector(F.col(vector)), F.col(vector))
    distinct = (
        df.select(key.alias("vector"), F.col(vec_id).alias("id"))
        .dropna(subset="vector")
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    edges = nodes.filter("copies > 1").selectExpr(
        "node", "node AS root", "copies - 1 AS links"
    )
    for dimensions, count in nodes.groupBy(F.size("vector")).count().collect():
        edges = edges.union(_find_vector_links(nodes, dimensions, count, search))
    edges = materialize(edges)

    roots = connected_components(edges.select("node", "root"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("n_links"))
    results = with_component_ids(nodes, roots).join(link_counts, "node", "left")

    def build_outputs(result: Column) -> dict[str, Column]:
        component_id = F.when(result.isNull(), F.col(vec_id)).otherwise(
            result["component_id"]
        )
        is_kept = component_id.eqNullSafe(F.col(vec_id))
        return {
            "n_links": coalesce_zero(result["n_links"]),
            "component_id": component_id,
            "kept": is_kept,
        }

    return join_results(
        df, key, results.select("vector", "n_links", "component_id"), build_outputs
    )
