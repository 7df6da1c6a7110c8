import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.byte_network import WINDOW_WIDTH, ByteNetwork, chunk_texts
from shelfmart.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    training_sample,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    sample_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def windows(data: bytes) -> set[bytes]:
    return {data[i : i + WINDOW_WIDTH] for i in range(len(data) - WINDOW_WIDTH + 1)}


def test_chunks_cover_every_window_of_source_text():
    texts = [
        generate_text(size, 300)[:size] for size in (260, 261, 515, 516, 517, 1500)
    ]
    chunks, counts = chunk_texts(pa.array(texts))
    assert counts.tolist() == [1, 2, 2, 2, 3, 6]
    for text, text_chunks in zip(texts, np.split(chunks, np.cumsum(counts)[:-1])):
        assert set().union(
            *(windows(chunk.tobytes()) for chunk in text_chunks)
        ) == windows(text.encode())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(filters=4, hidden=3)
    network.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in network.weights.items()
    }
    texts = pa.array(["", generate_text(1, 20), generate_text(2, 200)])
    labels = np.array([0.0, 1.0, 0.0])

    def compute_perturbed_loss(name: str, step: np.ndarray) -> float:
        network.weights[name] += step
        scores = network.predict(texts)
        network.weights[name] -= step
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(texts, labels).items():
        step = rng.normal(0, 1e-4, gradient.shape)
        loss_delta = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=0.01)


def test_held_out_accuracy(spark, data_root):
    corpus = f"{data_root}/sf0.1"
    result = index_by_id(queries.quality_scores(spark, corpus))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        row for row in sample_rows(corpus, "labels") if result[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        ids = [row["doc_id"] for row in held_out if row["quality"] == label]
        correct = [result[doc_id].predicted == label for doc_id in ids]
        assert sum(correct) >= 0.95 * len(correct) > 50


def test_scores_long_texts_without_truncation_and_handles_edge_cases(spark):
    # This synthetic spam suffix is the only signal of a low-quality text.
    spam = " $$$ WIN $$$"
    docs = documents(
        spark, [(n, generate_text(n, 30 + 3 * n) + spam * (n % 2)) for n in range(120)]
    )
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(120)], LABELS_SCHEMA)
    model = fit_quality_model(docs, labels, steps=150)
    long_text = generate_text(500, 300_000)
    rows = [
        (0, long_text),
        (1, long_text + spam),
        *[(None, text) for text in EDGE_CASE_TEXTS],
    ]
    docs_with_conflict = documents(spark, rows).withColumn("score", F.lit("mine"))
    result = score_quality(docs_with_conflict, model).collect()
    assert [row.predicted for row in result[:2]] == [1, 0]
    assert result[2].score == result[3].score and all(
        0 <= row.score <= 1 for row in result
    )
    assert (
        score_quality(documents(spark, rows[2:3]), model, result[2].score)
        .first()
        .predicted
        == 1
    )


def test_training_sample_is_bounded_and_skips_unusable_rows(spark):
    texts = [
        *((n, "x" * 100) for n in range(60)),
        (0, "x" * 100),
        (60, "x" * 9000),
        (None, "x"),
    ]
    docs = spark.createDataFrame(texts, "id long, text string")
    label_rows = [
        *((n, 1) for n in range(50)),
        (0, 0),
        (50, None),
        (51, 7),
        (60, 1),
        (99, 1),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, "id long, label int")
    full_sample = training_sample(docs, labels, 100, 8000).collect()
    assert sorted(row[:2] for row in full_sample) == [
        (0, 0.5),
        *((n, 1) for n in range(1, 50)),
    ]
    assert training_sample(docs, labels, 100, 1000).count() == 10
    assert training_sample(docs, labels, 5, 10**6).count() == 5


def test_single_class_no_labels_and_empty_input(spark):
    docs = documents(spark, [(1, "a"), (2, "b")])
    for label_rows, expected_score in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = fit_quality_model(
            docs, spark.createDataFrame(label_rows, LABELS_SCHEMA)
        )
        assert [row.score for row in score_quality(docs, model).collect()] == [
            expected_score
        ] * 2
    assert score_quality(documents(spark, []), model).count() == 0
