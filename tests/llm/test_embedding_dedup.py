import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfmart.llm import embedding_dedup, queries
from shelfmart.llm.embedding_dedup import Search, find_near_duplicate_vectors
from shelfmart.llm.product_quantizer import ProductQuantizer, normalize_vectors
from tests.llm.support import index_by_id, connected_components, sample_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(vectors: np.ndarray, cosines, rng) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to `vectors`."""
    normalized = normalize_vectors(vectors)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - normalized * (orthogonal * normalized).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * normalized + np.sqrt(1 - cosines**2) * orthogonal


def brute_force(vectors: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
    normalized = normalize_vectors(vectors)
    adjacency = np.triu(normalized @ normalized.T >= 0.9, 1)
    roots = connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return adjacency.sum(axis=0) + adjacency.sum(axis=1), roots


def search(spark, vectors: np.ndarray, **options) -> dict:
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    return index_by_id(
        find_near_duplicate_vectors(spark.createDataFrame(table), Search(**options))
    )


def test_sample_corpus_matches_brute_force(spark, corpus):
    rows = sample_rows(corpus, "embeddings")
    degrees, roots = brute_force(np.array([row["embedding"] for row in rows]))
    result = sorted(map(tuple, queries.embedding_duplicates(spark, corpus).collect()))
    assert result == [
        (n, degrees[n], roots[n], roots[n] == n) for n in range(len(rows))
    ]


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(3000, 64))
    neighbors = rotate_vectors(base[:1000], np.repeat([0.9005, 0.8995], 500), rng) * 7
    vectors = np.vstack([base, neighbors]).astype(np.float32)
    degrees, _ = brute_force(vectors)
    result = search(spark, vectors, sample_size=2000)
    assert all(result[n].n_links <= degrees[n] for n in range(len(vectors)))
    assert sum(row.n_links for row in result.values()) >= 0.97 * degrees.sum() == 970


def test_dense_clusters_chains_and_duplicates_across_small_blocks(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_COMPONENTS", 64 * 150)
    rng = np.random.default_rng(2)
    center = rng.normal(size=(1, 30))
    cluster = rotate_vectors(center.repeat(500, axis=0), rng.uniform(0.93, 1, 500), rng)
    angles = np.arange(12) * 0.4
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 28))
    )
    vectors = np.vstack(
        [rng.normal(size=(800, 30)), cluster, chain, cluster[:20].repeat(5, axis=0)]
    )
    vectors = rng.permutation(vectors)
    degrees, roots = brute_force(vectors)
    result = search(spark, vectors, recall=1.0)
    assert [result[n].n_links for n in roots] == degrees.tolist()
    assert {n: row.component_id for n, row in result.items()} == roots


def test_shortlist_is_selective_with_full_recall():
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    query_vectors = rotate_vectors(vectors[:300], 0.9, rng)
    quantizer = ProductQuantizer.fit(vectors[1000:], 1, 0.9, 0.97)
    encoded = quantizer.encode(vectors)
    tables = quantizer.distance_tables(0, query_vectors)
    candidate_mask = quantizer.shortlist(tables, encoded["codes"], encoded["error"])
    assert candidate_mask.diagonal().all() and candidate_mask.mean() < 0.002


def test_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [3.0, 4.0]),
        (30, [1.0] * 3000),
        (31, [2.0] * 3000),
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"vector": F.lit(1), "kept": F.lit(1)}
    )
    result = (
        find_near_duplicate_vectors(df, Search(threshold=0.6))
        .orderBy("vec_id")
        .collect()
    )
    assert [
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in result
    ] == [
        (None, 3, 20, False),
        *[(n, 0, n, True) for n in range(len(invalid_vectors))],
        (20, 3, 20, True),
        *[(21, 3, 20, False)] * 2,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).count()
        == 0
    )
