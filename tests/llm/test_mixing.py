from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.mixing import mix_documents, plan_mix
from tests.llm.support import (
    index_by_id,
    documents,
    generate_text,
    sample_rows,
    words_of,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes: Counter) -> dict:
    """Allocate by 5:2:1 weights, capping each source at 3x its size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        remaining, total_weight = sizes.total() - sum(targets.values()), sum(
            uncapped_weights.values()
        )
        shares = {
            source: remaining * weight / total_weight
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(rows) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size or 0
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        epochs = sampled_sizes[row.source] // max(row.source_size, 1)
        assert (
            epochs * (row.size or 0)
            <= row.taken
            <= min(epochs + 1, 3) * (row.size or 0)
        )
    truncated_counts = Counter(
        row.source for row in rows if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values()) == 1


def test_sample_corpus_meets_targets(spark, corpus):
    result = index_by_id(queries.source_mix(spark, corpus))
    sizes = {
        row["doc_id"]: len(words_of(row["text"]))
        for row in sample_rows(corpus, "documents")
    }
    assert {doc_id: row.size for doc_id, row in result.items()} == sizes
    assert_meets_targets(result.values())


def test_plan_redistributes_capped_excess_and_is_deterministic(spark, many_partitions):
    counts = {"Z": 3, "a": 900, "é": 25, "\uffff": 150, "😀": 60, None: 200, "": 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, source, n * 7 % 90) for n, source in enumerate(sources)] + [
        (-1, "void", None)
    ]
    df = spark.createDataFrame(rows, DOC_SIZES_SCHEMA).withColumn(
        "taken", F.lit("mine")
    )
    baseline, repartitioned, reseeded = (
        sorted(plan_mix(input_df, F.col("size"), (5, 2, 1), seed=seed).collect())
        for input_df, seed in ((df, 0), (df.repartition(3), 0), (df, 1))
    )
    assert_meets_targets(baseline)
    assert baseline == repartitioned != reseeded and len(baseline) == len(rows)


def test_mix_matches_word_budget_exactly(spark):
    rows = [
        (n, f" {generate_text(n, 5)}\n\t{generate_text(-n, 5)} ", "small")
        for n in range(10)
    ]
    rows += [
        (20, generate_text(20, 99_700), "long"),
        (21, generate_text(21, 200), "unweighted"),
    ]
    rows += [(22, None, "small"), (23, " ", None)]
    conflicting_columns = dict.fromkeys(["size", "row", "epoch"], F.lit("mine"))
    docs = documents(spark, rows).withColumns(conflicting_columns)
    mixed = mix_documents(docs, {"small": 253, "long": 99_747, None: 1}).collect()
    texts = {doc_id: text for doc_id, text, _ in rows}
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source, row.epoch] += len(words_of(row.text))
        assert (
            texts[row.doc_id].startswith(row.text)
            and row["size"] == row["row"] == "mine"
        )
    assert word_counts == {
        ("small", 0): 100,
        ("small", 1): 100,
        ("small", 2): 53,
        ("long", 0): 99_700,
        ("long", 1): 47,
    }


def test_tied_rows_are_truncated_equally(spark):
    df = spark.createDataFrame([(None, "a", 10)] * 4, DOC_SIZES_SCHEMA)
    plan = plan_mix(df, F.col("size"), [1], share=1.35)
    assert [row.taken for row in plan.collect()] == [13] * 4


def test_empty_input_and_invalid_weights(spark):
    assert mix_documents(documents(spark, []), (5, 2, 1)).count() == 0
    with pytest.raises(ValueError, match="weights"):
        mix_documents(documents(spark, []), {"a": -1})
