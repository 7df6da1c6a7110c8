"""Predefined queries, each applying one operator to a full table in a corpus directory.

The directory contains `documents`, `labels`, `pages` and `embeddings`, each as `<name>.parquet`.
Tokenizer files are read from the directory set in the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm import language_id, token_store, warc
from shelfmart.llm.byte_network import ByteNetwork
from shelfmart.llm.columns import digest, word_count
from shelfmart.llm.embedding_dedup import Search, find_near_duplicate_vectors
from shelfmart.llm.minhash_dedup import find_near_duplicates
from shelfmart.llm.mixing import plan_mix
from shelfmart.llm.odd_sketch import MinHash
from shelfmart.llm.piece_encoding import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from shelfmart.llm.quality_classifier import fit_quality_model, score_quality
from shelfmart.llm.quality_rules import apply_quality_rules
from shelfmart.llm.sharding import assign_shards, text_size
from shelfmart.sources.inputs import input_path, repartition_small_input
from shelfmart.sources.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(sf_dir, name))


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> PieceModel:
    """Load the SentencePiece model with a 32,000-piece vocabulary."""
    return load_piece_model(_tokenizer_file("piece_bpe_32k.model"))


def quality_model(spark: SparkSession, sf_dir: str) -> ByteNetwork:
    """Fit the quality classifier on the corpus labels, holding out one of five folds."""
    labels = _read_table(spark, sf_dir, "labels").filter(_fold_id(5) != 0)
    return fit_quality_model(_read_table(spark, sf_dir, "documents"), labels)


def line_frequency_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, boilerplate line count and quality filter result."""
    return apply_quality_rules(
        repartition_small_input(_read_table(spark, sf_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "depleted",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read them back through its index."""
    path = scratch_path(spark, "warc")
    warc.write_archive(
        repartition_small_input(_read_table(spark, sf_dir, "pages")),
        path,
        min_revisit_bytes=0,
    )
    records = warc.read_records(warc.read_index(spark, path), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_store_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back a token store, returning each document's token range and checksum."""
    path = scratch_path(spark, "tokens")
    documents = _read_table(spark, sf_dir, "documents")
    token_store.write_tokens(
        documents, path, _tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    tokens = token_store.read_tokens(
        token_store.read_block_index(spark, path), path, packed=True
    )
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component at cosine similarity >= 0.9."""
    vectors = _read_table(spark, sf_dir, "embeddings")
    components = find_near_duplicate_vectors(vectors, Search(threshold=0.9))
    return components.select("vec_id", "n_links", "component_id", "kept")


def minhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at 80% similarity of four-word shingles."""
    documents = repartition_small_input(_read_table(spark, sf_dir, "documents"))
    components = find_near_duplicates(documents, MinHash(shingle_words=4, percent=80))
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training.

    `score` is the margin over the runner-up; `rejected` flags margins too small to be reliable.
    """
    documents = _read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _fold_id(3) == 1
    )
    dictionaries = language_id.learn_dictionaries(documents.filter("NOT held_out"))
    return language_id.identify_languages(
        repartition_small_input(documents), dictionaries
    ).selectExpr(
        "doc_id",
        "held_out",
        "best_language AS lang_pred",
        "margin AS score",
        "language != best_language AS rejected",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    doc_metadata = _read_table(spark, sf_dir, "documents").select(
        "doc_id",
        text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        digest("text").alias("digest"),
    )
    sharded = assign_shards(
        materialize(doc_metadata), 8, F.col("size"), F.col("digest"), ["doc_id"]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    model = piece_model()
    encoded = encode_pieces(
        repartition_small_input(_read_table(spark, sf_dir, "documents")),
        model,
        packed=True,
    )
    return decode_pieces(encoded, model).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix capped at 3 epochs."""
    documents = repartition_small_input(_read_table(spark, sf_dir, "documents"))
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = plan_mix(
        doc_sizes, F.col("size"), SOURCE_WEIGHTS, share=1.0, max_epochs=3
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    documents = repartition_small_input(_read_table(spark, sf_dir, "documents"))
    scored = score_quality(documents, quality_model(spark, sf_dir), threshold=0.3)
    return scored.select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), "score", "predicted"
    )
