"""Near-duplicate text detection using MinHash LSH, odd-sketch filtering and exact verification.

Identical texts are deduplicated into one node. To avoid enumerating all pairs in a bucket, each
member is first compared with a single pivot, which connects most near duplicates in linear time.
If a bucket still spans multiple components, members outside the largest are then compared with all
other members, in bounded-size tiles that emit only spanning links. Candidate pairs are skipped only
if already connected, so the components match those of an all-pairs comparison within each bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import to_matrix
from shelfmart.llm.columns import (
    WORD_PATTERN,
    join_results,
    digest,
    vectorized,
    sanitize_text,
)
from shelfmart.llm.linking import replicate_to_tiles, with_component_ids, with_roots
from shelfmart.llm.odd_sketch import (
    SIGNATURE_SCHEMA,
    MinHash,
    ShingleSets,
    hamming_distances,
)
from shelfmart.operators.graph import connected_components
from shelfmart.operators.keyed import first_per_key, join_skewed
from shelfmart.session import get_shuffle_partitions
from shelfmart.sources.scratch import materialize

# Approximate number of shingles per tile side, counting each text as at least 256.
_BLOCK_SHINGLES = 2**19
_WEIGHT = "greatest(n_shingles, 256)"
# Split large buckets across tasks even if they fit in one. The left side is replicated to each.
_TEXTS_PER_TASK = 256
_SHARING_TASKS = 8
# Bytes of text per signature batch, sized so the permuted shingles fit in the CPU cache.
_SIGNED_AT_ONCE = 2**19
_TILE = ("bucket", "tile")


def _text_key(doc_id: str, text: str) -> Column:
    """Return a content hash key. Texts without words are keyed by id so they stay unlinked."""
    fallback_key = F.concat(F.lit(b"-"), digest(F.col(doc_id).cast("string")))
    return F.when(F.col(text).rlike(WORD_PATTERN), digest(text)).otherwise(fallback_key)


def _build_nodes(texts: DataFrame, method: MinHash) -> DataFrame:
    """Build one numbered node per key, with its minimum `id` and its signature."""
    signature_udf = vectorized(method.sign, SIGNATURE_SCHEMA, _SIGNED_AT_ONCE)
    signatures = texts.select("key", "id", signature_udf("text").alias("signature"))
    distinct = first_per_key(signatures, ["key"], [F.asc_nulls_last("id")])
    return distinct.selectExpr(
        "monotonically_increasing_id() AS node", "key", "id", "signature.*"
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the bucket's `pivot` for LSH buckets with multiple nodes."""
    entries = nodes.filter("n_shingles > 0").select(
        F.explode("bands").alias("bucket"), "node"
    )
    buckets = entries.groupBy("bucket").agg(
        F.expr("min(node) pivot"), F.expr("count(*) size")
    )
    return join_skewed(
        entries, buckets.filter("size > 1").drop("size"), "bucket", "inner"
    )


def _get_candidates(
    texts: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the sketch and text of every node that shares a bucket with another node."""
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    joined = texts.select("key", "text").join(candidate_nodes.hint("rebalance"), "key")
    return joined.select("node", "n_shingles", "sketch", "text").dropDuplicates(
        ["node"]
    )


def _links_to_pivots(
    members: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = candidates.select("node", column)
        return pairs.join(values, "node").join(
            values.toDF("pivot", f"pivot_{column}"), "pivot"
        )

    def verify_pairs(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays([texts, pivot_texts]).dictionary_encode()
        shingles = ShingleSets(encoded.dictionary, method.shingle_words)
        indices, pivots = encoded.indices.to_numpy().reshape(2, -1)
        similar = np.zeros(len(texts), bool)
        for pivot in np.unique(pivots):
            similar[pivots == pivot] = shingles.are_similar(
                pivot, indices[pivots == pivot], method.percent
            )
        return pa.array(similar)

    distance = F.expr("""aggregate(
        zip_with(sketch, pivot_sketch, (ours, theirs) -> bit_count(ours ^ theirs)),
        0, (total, bits) -> total + bits)""")
    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    close_pairs = (
        join_pair_values(pairs, "sketch")
        .filter(distance <= method.max_distance)
        .select(*pairs.columns)
    )
    is_similar = vectorized(verify_pairs, "boolean")("text", "pivot_text")
    return (
        join_pair_values(close_pairs, "text").filter(is_similar).select(*pairs.columns)
    )


def _find_unresolved_buckets(members_with_roots: DataFrame) -> DataFrame:
    """Return buckets spanning multiple components, with the `largest` one and the block counts."""
    component_sizes = members_with_roots.groupBy("bucket", "root").agg(
        F.sum(F.expr(_WEIGHT)).alias("weight"), F.count("*").alias("texts")
    )
    blocks_for_size = F.ceil(F.sum("weight") / _BLOCK_SHINGLES)
    blocks_for_parallelism = F.least(
        F.ceil(F.sum("texts") / _TEXTS_PER_TASK), F.lit(_SHARING_TASKS)
    )
    return (
        component_sizes.groupBy("bucket")
        .agg(
            F.max_by("root", "weight").alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / _BLOCK_SHINGLES).alias(
                "left_blocks"
            ),
            F.greatest(blocks_for_size, blocks_for_parallelism).alias("right_blocks"),
        )
        .filter("left_blocks > 0")
    )


def _compute_tile_distances(
    tile: pa.Table, method: MinHash
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and their pairwise Hamming distances.

    Pairs already in the same component get an out-of-range distance so that they are skipped.
    """
    is_left = tile["is_left"].to_numpy()
    roots = tile["root"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    sketches = to_matrix(tile["sketch"])
    distances = hamming_distances(sketches[left], sketches[right])
    distances[roots[left, None] == roots[right]] = method.sketch_bits + 1
    return left, right, distances


def _spanning_links(tile: pa.Table, method: MinHash, max_distance: int) -> pa.Table:
    """Find spanning links between a tile's components, checking the nearest candidates first."""
    left, right, distances = _compute_tile_distances(tile, method)
    shingles = ShingleSets(tile["text"].combine_chunks(), method.shingle_words)
    roots, links = tile["root"].to_numpy().copy(), []
    for row, row_distances in zip(left, distances):
        candidates = np.flatnonzero(row_distances <= max_distance)
        pending = right[candidates[np.argsort(row_distances[candidates])]]
        batch_size = 4
        while len(pending := pending[roots[pending] != roots[row]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            matched_roots = np.unique(
                roots[batch[shingles.are_similar(row, batch, method.percent)]]
            )
            links += [(roots[row], root) for root in matched_roots]
            roots[np.isin(roots, matched_roots)] = roots[row]
            batch_size *= 8
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "root"])


def _links_in_tiles(
    tiles: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Find links in each tile, joining in texts only for rows that pass the sketch filter."""
    max_distance = method.max_distance

    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        left, right, distances = _compute_tile_distances(tile, method)
        is_close = distances <= max_distance
        return tile.take(
            np.concatenate([left[is_close.any(axis=1)], right[is_close.any(axis=0)]])
        )

    def find_links(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, method, max_distance)

    with_sketches = tiles.select(*_TILE, "is_left", "root", "node").join(
        candidates.select("node", "sketch"), "node"
    )
    # Use a fixed partition count: the many small tiles cost far more time than their size suggests.
    partitioned = with_sketches.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE
    )
    filtered = partitioned.groupBy(*_TILE).applyInArrow(
        filter_by_sketch, with_sketches.schema
    )
    with_texts = filtered.join(candidates.select("node", "text"), "node")
    return with_texts.groupBy(*_TILE).applyInArrow(find_links, "node long, root long")


def _components(docs: DataFrame, method: MinHash, doc_id: str, text: str) -> DataFrame:
    """Return each text key's `n_shingles`, `component_id` and component leader flag (`leads`)."""
    texts = docs.select(
        _text_key(doc_id, text).alias("key"),
        F.col(doc_id).alias("id"),
        sanitize_text(text).alias("text"),
    )
    nodes = materialize(_build_nodes(texts, method))
    members = materialize(_bucket_members(nodes))
    candidates = materialize(_get_candidates(texts, nodes, members))
    roots = connected_components(_links_to_pivots(members, candidates, method))

    members_with_roots = members.join(
        with_roots(candidates.select("node", "n_shingles"), roots), "node"
    )
    buckets = materialize(_find_unresolved_buckets(members_with_roots))
    if not buckets.isEmpty():
        sides = F.expr("explode(IF(root = largest, array(false), array(false, true)))")
        tiles = replicate_to_tiles(
            members_with_roots.join(buckets, "bucket").withColumn("is_left", sides)
        )
        roots = connected_components(
            roots.union(_links_in_tiles(tiles, candidates, method))
        )
    components = with_component_ids(
        nodes.select("node", "key", "id", "n_shingles"), roots
    )
    return components.selectExpr(
        "key", "n_shingles", "component_id", "node = leader AS leads"
    )


def find_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate texts, adding `n_shingles`, `component_id` and `kept` columns.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if that
    is the row's own id. Existing columns with these names are replaced; all other columns and the
    row count are preserved, including for empty input.

    A text shorter than the shingle size forms one shingle. Null texts and texts without words have
    no shingles and are never linked. Texts are compared in full regardless of length, and the
    similarity threshold is inclusive. Duplicate rows get the same result. Rows with a null id are
    linked as usual, but are kept only if every id in their component is null.
    """

    def build_outputs(result: Column) -> dict[str, Column]:
        is_kept = result["component_id"].eqNullSafe(F.col(doc_id))
        return {name: result[name] for name in ("n_shingles", "component_id")} | {
            "kept": is_kept
        }

    components = _components(docs, method, doc_id, text)
    return join_results(docs, _text_key(doc_id, text), components, build_outputs)


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: the one with the minimum id.

    Ties, including duplicate rows, are broken arbitrarily. The columns are unchanged.
    """
    leaders = materialize(
        _components(docs, method, doc_id, text).filter("leads").select("key")
    )
    keyed_docs = docs.select(
        _text_key(doc_id, text).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = first_per_key(
        keyed_docs, ["key"], [F.asc_nulls_last(F.col("row")[doc_id])]
    )
    return deduplicated.join(leaders, "key", "left_semi").select("row.*")
