from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shelfmart.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    text_components,
    tokenizer_file,
    words_of,
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "kept",
    "score",
    "predicted",
    "clean_text",
    "document",
    "row",
    "key",
    "epoch",
    "taken",
]


def test_each_stage_produces_expected_output(spark, data_root):
    corpus = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus))
        results.append(docs.collect())
    filtered, classified, deduplicated, mixed, encoded = results

    assert 150 < len(filtered) < 200 and all(
        len(words_of(row.text)) >= 25 for row in filtered
    )
    labels = {row["doc_id"]: row["quality"] for row in sample_rows(corpus, "labels")}
    outcomes = [
        (row in classified, labels[row.doc_id])
        for row in filtered
        if row.doc_id in labels
    ]
    assert set(outcomes) == {(False, 0), (True, 1)}

    roots = text_components({row.doc_id: row.text for row in classified}, 5)
    assert (
        sorted(row.doc_id for row in deduplicated)
        == sorted(set(roots.values()))
        != sorted(roots)
    )

    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in (deduplicated, mixed)
    )
    assert (
        abs(words_after - words_before) <= 10
        and max(Counter(row.doc_id for row in mixed).values()) == 3
    )
    assert all(row.n_chars == len(row.text) for row in mixed)

    reference_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )
    expected = sorted(
        (row.doc_id, [1, *reference_tokenizer.encode(row.text), 2]) for row in mixed
    )
    for rows in (encoded, corpus_pipeline.run(spark, corpus).collect()):
        assert sorted((row.doc_id, row.ids) for row in rows) == expected


def test_removes_boilerplate(spark, data_root):
    docs = documents(
        spark, [(n, f"Menu\n{generate_text(n, 60)}", "a") for n in range(25)]
    )
    cleaned = corpus_pipeline.remove_boilerplate(spark, docs, f"{data_root}/sf0.001")
    expected = documents(spark, [(n, generate_text(n, 60), "a") for n in range(25)])
    assert sorted(cleaned.collect()) == expected.collect()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_root, name, stage):
    corpus = f"{data_root}/sf0.001"
    high_quality_ids = {
        row["doc_id"] for row in sample_rows(corpus, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in sample_rows(corpus, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    long_text = "\n".join(dict.fromkeys(texts))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (None, texts[0]),
        *[(51, texts[1])] * 2,
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    result = stage(spark, docs, corpus).collect()
    assert {50, 51, None} <= {row.doc_id for row in result}
    assert {row[column] for row in result for column in CONFLICTING_COLUMNS} == {"mine"}
    assert stage(spark, documents(spark, []), corpus).count() == 0
