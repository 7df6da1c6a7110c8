from collections import Counter

from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    sample_rows,
    words_of,
)

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
STRICT_LIMITS = QualityThresholds(max_docs=3, min_docs=100)


def reference_statistics(text: str | None) -> list:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    ]


def test_sample_matches_reference_statistics_and_keeps_clean_documents(spark, corpus):
    actual = index_by_id(queries.line_frequency_rules(spark, corpus))
    rows = sample_rows(corpus, "documents")
    assert len(actual) == len(rows)
    for row in rows:
        assert [
            actual[row["doc_id"]][name] for name in STATISTICS
        ] == reference_statistics(row["text"])
    assert all(row.kept != row.base_failed for row in actual.values())


def test_handles_edge_case_long_and_borderline_texts(spark):
    repeated_text = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 49),
        generate_text(2, 50),
        f"{repeated_text} {generate_text(3, 30)} {repeated_text}",
        f"{repeated_text} {generate_text(3, 29)} {repeated_text}",
        "\n".join(generate_text(n % 20_000, 8) for n in range(30_000)),
        "w" * 2_000_000,
    ]
    actual = index_by_id(apply_quality_rules(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert [actual[doc_id][name] for name in STATISTICS] == reference_statistics(
            text
        )
        assert actual[doc_id].clean_text == text
    assert [actual[len(EDGE_CASE_TEXTS) + n].kept for n in range(4)] == [
        False,
        True,
        True,
        False,
    ]


def test_removes_lines_above_frequency_threshold_per_host(spark):
    menus = ["Home | Page 1", "HOME page 22", " home,  page 3 ", "Home Page 4\r"]
    rows = [
        (n, f"{menus[n]}\n{generate_text(n, 60)}\n---\n{menus[n]}", "a")
        for n in range(4)
    ]
    rows += [
        (10 + n, f"{menus[n]}\n{generate_text(n, 60)}\n{menus[n]}", "b")
        for n in range(3)
    ]
    rows += [(20 + n, f"{generate_text(n, 60)}\n{menus[n]}", None) for n in range(4)]
    actual = index_by_id(apply_quality_rules(documents(spark, rows), STRICT_LIMITS))
    for n in range(3):
        assert (actual[n].clean_text, actual[n].n_removed_lines) == (
            f"{generate_text(n, 60)}\n---",
            2,
        )
        assert actual[10 + n].clean_text == actual[10 + n].text
        assert actual[20 + n].clean_text == generate_text(n, 60)
    assert all(row.kept for row in actual.values())


def test_removes_line_present_on_most_pages_of_small_host(spark):
    rows = [(n, generate_text(n, 60) + "\nfooter" * (n < 5), "small") for n in range(9)]
    rows += [
        (10 + n, generate_text(n, 60) + "\nfooter" * (n < 5), "half") for n in range(10)
    ]
    actual = index_by_id(apply_quality_rules(documents(spark, rows)))
    assert {doc_id for doc_id, row in actual.items() if row.n_removed_lines} == set(
        range(5)
    )


def test_rejects_document_when_over_half_its_letters_are_removed(spark):
    boilerplate = generate_text(0, 60)
    letter_count = len(boilerplate.replace(" ", ""))
    rows = [
        (n, f"{boilerplate}\n{'z' * (letter_count - 2 + n)}", "a") for n in range(4)
    ]
    actual = index_by_id(apply_quality_rules(documents(spark, rows), STRICT_LIMITS))
    assert [actual[n].kept for n in range(4)] == [False, False, True, True]
    assert not any(row.base_failed for row in actual.values())


def test_counts_duplicates_once_and_preserves_extra_columns(spark):
    rows = [(doc_id, generate_text(0, 60), "a") for doc_id in (1, 1, 2, 3, 4, None)]
    conflicting_cols = dict.fromkeys(
        ["kept", "_key", "_lines", "page", "a.b"], F.lit("mine")
    )
    actual = apply_quality_rules(
        documents(spark, rows).withColumns(conflicting_cols), STRICT_LIMITS
    ).collect()
    assert [row.kept for row in actual] == [True] * 6
    assert {
        row[name] for row in actual for name in ["_key", "_lines", "page", "a.b"]
    } == {"mine"}


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
