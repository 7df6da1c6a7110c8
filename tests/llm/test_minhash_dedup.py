import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfmart.llm import minhash_dedup, queries
from shelfmart.llm.arrays import to_matrix
from shelfmart.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates
from shelfmart.llm.odd_sketch import MinHash, hamming_distances
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    sample_rows,
    shingles_of,
    text_components,
)


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def assert_matches_all_pairs(result: dict, texts: dict, shingle_size: int) -> None:
    assert {
        n: (row.n_shingles, row.component_id, row.kept) for n, row in result.items()
    } == {
        n: (len(shingles_of(texts[n], shingle_size)), root, root == n)
        for n, root in text_components(texts, shingle_size).items()
    }


def test_sketches_estimate_high_similarities_accurately():
    minhash = MinHash(shingle_words=1)
    for n_shared in (1000, 950, 800, 500):
        word_lists = [[f"w{pair}-{n}" for n in range(1000)] for pair in range(100)]
        texts = [
            " ".join(words[:size]) for size in (1000, n_shared) for words in word_lists
        ]
        sketches = to_matrix(minhash.sign(pa.array(texts)).field("sketch"))
        distances = hamming_distances(sketches[:100], sketches[100:]).diagonal()
        errors = minhash.similarity(distances) - n_shared / 1000
        assert abs(errors.mean()) < 0.015 and errors.std() <= 0.06 * np.sqrt(
            1 - n_shared / 1000
        )
        assert ((distances <= minhash.max_distance) == (n_shared >= 800)).all()


def test_sample_corpus_matches_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in sample_rows(corpus, "documents")}
    assert_matches_all_pairs(
        index_by_id(queries.minhash_duplicates(spark, corpus)), texts, 4
    )


def test_edge_cases_threshold_boundary_chains_and_long_texts(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 200_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one\tTWO",
        "É",
        "é",
        # One pair shares 80 of 100 shingles (at the threshold), the other 79 (just below it).
        *(" ".join(generate_text(3, 103).split()[:size]) for size in (103, 83)),
        *(" ".join(generate_text(4, 103).split()[:size]) for size in (103, 82)),
        *(" ".join(words[start : start + 100]) for start in range(290, -1, -10)),
        long_text,
        mutate_text(long_text, 500, 1),
        long_text[: len(long_text) // 2] + " " + generate_text(5, 100_000),
    ]
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(shingle_words=4)
    )
    assert_matches_all_pairs(
        index_by_id(result.drop("text")), dict(enumerate(texts)), 4
    )


def test_dense_cluster_near_threshold_across_small_blocks(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(minhash_dedup, "_BLOCK_SHINGLES", 256 * 40)
    base = generate_text(1, 150)
    texts = [mutate_text(base, 2 + seed % 3, seed) for seed in range(200)]
    texts += [mutate_text(texts[seed], 3, 1000 + seed) for seed in range(100)]
    result = index_by_id(find_near_duplicates(documents(spark, enumerate(texts))))
    assert_matches_all_pairs(result, dict(enumerate(texts)), 5)
    assert 20 < sum(row.kept for row in result.values()) < 200


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (5, text + " more"),
        (None, text.upper()),
        (None, other_text),
    ]
    rows += [(6, None), (7, None), (7, None)]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["key", "row", "kept"], F.lit("mine"))
    )
    result = find_near_duplicates(docs).orderBy("doc_id", "component_id").collect()
    assert [(row.doc_id, row.component_id, row.kept) for row in result] == [
        (None, None, True),
        (None, 5, False),
        *[(doc_id, doc_id, True) for doc_id in (5, 5, 5, 6, 7, 7)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        5,
        6,
        7,
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
