import random
import zlib

from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.language_id import identify_languages, learn_dictionaries
from tests.llm.support import index_by_id, documents, generate_text, sample_rows

# Alphabets of two synthetic languages.
LETTERS = {"aa": "aeinst", "bb": "ουκλμπ"}


def generate_language_text(seed: int, n_words: int, alphabet: str) -> str:
    """Sample `n_words` words from a fixed vocabulary built from `alphabet`."""
    return " ".join(
        random.Random(seed).choices(generate_text(0, 1000, alphabet).split(), k=n_words)
    )


DICTIONARIES = {
    lang: generate_language_text(0, 3000, alphabet).encode()
    for lang, alphabet in LETTERS.items()
}


def test_held_out_accuracy(spark, corpus):
    result = index_by_id(queries.document_languages(spark, corpus))
    rows = sample_rows(corpus, "documents")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1]
    assert {n for n, row in result.items() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    correct = [result[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
    assert sum(correct) >= 0.98 * len(correct) and len(result) == len(rows)
    assert all(0 <= row.score <= 1 for row in result.values())


def test_uses_full_text_and_rejects_low_margins(spark):
    aa_text, bb_text = (
        generate_language_text(1, 200, alphabet) for alphabet in LETTERS.values()
    )
    mostly_bb_text = aa_text + generate_language_text(2, 200_000, LETTERS["bb"])
    texts = [None, "", "12 !? 😀", aa_text.upper(), bb_text, mostly_bb_text, "z"]
    docs = documents(spark, [*enumerate(texts), (None, aa_text), (None, aa_text)])
    result = identify_languages(
        docs.withColumn("margin", F.lit("mine")), DICTIONARIES
    ).collect()
    assert [(row.best_language, row.language, row.margin > 0) for row in result] == [
        *[("und", "und", False)] * 3,
        ("aa", "aa", True),
        *[("bb", "bb", True)] * 2,
        ("aa", "und", False),
        *[("aa", "aa", True)] * 2,
    ]


def test_short_text_accuracy(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    short_docs = docs.filter("doc_id >= 700").withColumn(
        "text", F.substring_index("text", " ", -5)
    )
    result = identify_languages(
        short_docs, learn_dictionaries(docs.filter("doc_id < 700"))
    ).collect()
    assert sum(row.best_language == row.lang for row in result) >= 0.9 * len(result)


def test_dictionaries_are_bounded_and_deterministic(spark):
    rows = [
        (n, generate_language_text(n, 150, LETTERS[lang]), None, lang)
        for n in range(60)
        for lang in LETTERS
    ]
    invalid_rows = [
        (None, None, None, "aa"),
        (1, "123", None, "cc"),
        (2, "no language", None, None),
    ]
    dictionaries = learn_dictionaries(documents(spark, rows), dictionary_bytes=4000)
    assert {lang: len(content) for lang, content in dictionaries.items()} == {
        "aa": 4000,
        "bb": 4000,
    }
    shuffled = documents(spark, rows[::-1] * 2 + invalid_rows).withColumn(
        "language", F.lit(1)
    )
    assert (
        learn_dictionaries(shuffled.repartition(5), total_bytes=12_000) == dictionaries
    )


def test_single_language_no_languages_and_empty_input(spark):
    docs = documents(
        spark,
        [
            (1, generate_language_text(1, 200, LETTERS["aa"])),
            (2, generate_language_text(1, 200, "uvwxyz")),
        ],
    )
    single_lang_result = identify_languages(docs, {"aa": DICTIONARIES["aa"]}).collect()
    assert [row.language for row in single_lang_result] == [
        "aa",
        "und",
    ] and single_lang_result[1].margin >= 0
    assert learn_dictionaries(documents(spark, [])) == {}
    no_lang_result = identify_languages(docs, {}).collect()
    assert {(row.language, row.margin) for row in no_lang_result} == {("und", 0)}
    assert identify_languages(documents(spark, []), DICTIONARIES).count() == 0
