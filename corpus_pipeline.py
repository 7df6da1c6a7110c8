"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the output of the previous one. `sf_dir` is the corpus directory containing
`documents.parquet` and `labels.parquet`. Every stage returns an empty DataFrame for empty input,
reads text without truncation, and passes extra columns through unchanged, regardless of name.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.minhash_dedup import drop_near_duplicates
from shelfmart.llm.mixing import mix_documents
from shelfmart.llm.odd_sketch import MinHash
from shelfmart.llm.piece_encoding import encode_pieces
from shelfmart.llm.quality_classifier import score_quality
from shelfmart.llm.quality_rules import apply_quality_rules
from shelfmart.llm.queries import SOURCE_WEIGHTS, piece_model, quality_model
from shelfmart.session import build_session, tune_shuffle_partitions
from shelfmart.sources.folders import Folder
from shelfmart.sources.inputs import input_path, repartition_small_input
from shelfmart.sources.scratch import materialize, short_lived_scratch


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the row in `document` so operators can't overwrite it."""
    return repartition_small_input(docs).select(
        "doc_id", "text", "source", F.struct("*").alias("document")
    )


def _replace_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Unwrap the documents with the new text, recomputing `n_chars` where the text changed."""
    document = F.col("document")
    n_chars = F.when(text != document["text"], F.length(text)).otherwise(
        document["n_chars"]
    )
    updated_doc = document.withField("text", text).withField("n_chars", n_chars)
    return wrapped_df.select(updated_doc.alias("document")).select("document.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules and strip each source's boilerplate lines.

    Rows with null or empty text are dropped; nulls in other columns have no effect. Duplicate rows
    are kept or dropped together.
    """
    return _replace_text(
        apply_quality_rules(_wrap_documents(docs)).filter("kept"), F.col("clean_text")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.3 on a classifier trained on the corpus labels.

    Only the text is scored, with null treated as empty. Duplicate rows are kept or dropped together.
    """
    scored_df = score_quality(_wrap_documents(docs), quality_model(spark, sf_dir))
    return scored_df.filter("predicted = 1").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows collapse to one, and null ids sort last. Texts that are null or contain no words
    are not treated as duplicates of each other.
    """
    return drop_near_duplicates(
        repartition_small_input(docs), MinHash(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, with source weights cycling through 5, 2, 1.

    Emits one row each time a document is sampled, up to three times. One document per source may be
    truncated. Null is treated as its own source, texts with no words are dropped, and duplicate
    rows count separately.
    """
    return _replace_text(
        mix_documents(_wrap_documents(docs), SOURCE_WEIGHTS, max_epochs=3),
        F.col("text"),
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, replacing `text` with `ids` and `n_tokens`.

    Existing columns with those names are overwritten. Null or empty text yields only BOS and EOS.
    """
    return encode_pieces(repartition_small_input(docs), piece_model()).drop("text")


STAGES = [
    ("quality_rules", remove_boilerplate),
    ("quality_classifier", keep_good_quality),
    ("minhash_dedup", keep_one_of_each_group),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the encoded corpus to a new Parquet folder and clean up intermediate files."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    tune_shuffle_partitions(
        spark, Folder(spark, input_path(args.corpus, "documents")).size()
    )
    with short_lived_scratch(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
