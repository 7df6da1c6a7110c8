"""Language identification by finding the dictionary that compresses a text best."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import struct_array
from shelfmart.llm.columns import unique_column_name, vectorized, sanitize_text
from shelfmart.llm.sampling import sampling_hash, is_sample_candidate
from shelfmart.operators.keyed import top_n_per_group
from shelfmart.sources.scratch import materialize

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 512
_COMPRESSION_LEVEL = 4
# Without compressible padding, Zstandard leaves very short inputs uncompressed with any dictionary.
_FILLER = bytes(32)
# Drop ASCII digits and punctuation and normalize whitespace, as they carry little language signal.
_DROPPED_BYTES = bytes(
    byte for byte in range(128) if not (chr(byte).isalpha() or chr(byte).isspace())
)
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    lowered = pc.utf8_lower(texts).cast(pa.large_binary())
    return [
        b" " + text.translate(_WHITESPACE_TABLE, _DROPPED_BYTES) + b" "
        for text in lowered.to_pylist()
    ]


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def learn_dictionaries(
    docs: DataFrame,
    dictionary_bytes: int = 2**17,
    total_bytes: int = 2**25,
    text: str = "text",
    language: str = "lang",
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each language from hash-sampled document excerpts.

    Each dictionary is capped at `dictionary_bytes` or an equal share of `total_bytes`, whichever
    is smaller. Rows with a null language or no letters are skipped, and empty input produces no
    dictionaries. Duplicate texts count once. Other columns are ignored.
    """
    selected = docs.select(
        F.col(language).alias("language"), sanitize_text(text).alias("text")
    )
    labelled = selected.filter("language IS NOT NULL")
    counts = materialize(labelled.groupBy("language").count())
    max_bytes = min(dictionary_bytes, total_bytes // max(counts.count(), 1))
    # Normalization may remove a fifth of an excerpt's bytes.
    n_excerpts = 1 + int(max_bytes / (0.8 * _EXCERPT_CHARACTERS))

    text_hash = sampling_hash("text")
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1))
    )
    excerpt = F.substring("text", start.cast("int"), _EXCERPT_CHARACTERS)
    excerpts = (
        labelled.filter(_has_letter(F.col("text")))
        .select("language", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .join(counts, "language")
        # Oversample 4x, which is enough even if 75% of documents are duplicates or have no letters.
        .filter(is_sample_candidate(F.col("draw"), 4 * n_excerpts, F.col("count")))
    )
    sampled = top_n_per_group(excerpts.distinct(), ["language"], ["draw"], n_excerpts)
    contents = sampled.groupBy("language").agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(draw, excerpt))).excerpt, ' ') content"
        )
    )
    table = contents.toArrow().sort_by("language")
    normalized = _normalize_texts(table["content"].combine_chunks())
    return {
        name: content[:max_bytes]
        for name, content in zip(table["language"].to_pylist(), normalized)
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, dict_size=len(content), min_match=4
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(
    compressor: zstandard.ZstdCompressor, text: bytes, chunk_size: int = 2**13
) -> int:
    """Return the total compressed size of the text's chunks.

    Chunking keeps matches within a long text from outweighing matches against the dictionary.
    """
    chunks = (
        text[start : start + chunk_size] + _FILLER
        for start in range(0, len(text), chunk_size)
    )
    return sum(map(len, map(compressor.compress, chunks)))


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    text: str = "text",
) -> DataFrame:
    """Identify each text's language, adding `best_language`, `margin` and `language` columns.

    `best_language` is the language whose dictionary compresses the full text best. `margin` is
    the size reduction relative to the runner-up, from 0 to 1. `language` is `best_language` if the
    margin is at least `min_margin`, and `und` otherwise. Ties have margin 0 and resolve to the
    first language in sort order. A single dictionary is compared against an empty one.

    If the text is null, empty or has no letters, or there are no dictionaries, both language
    columns are `und` and the margin is 0. Results depend only on the text, so duplicate rows get
    the same result. Existing columns with these three names are replaced; all other columns and
    the row count are preserved.
    """
    languages = sorted(dictionaries) or [UNDETERMINED]
    contents = [dictionaries.get(name, b"") for name in languages] + [b""] * (
        len(languages) == 1
    )

    def classify(texts: pa.Array) -> pa.Array:
        normalized = _normalize_texts(texts)
        sizes = np.array(
            [
                [_compressed_size(compressor, doc) for doc in normalized]
                for compressor in map(_build_compressor, contents)
            ]
        )
        best = sizes[: len(languages)].argmin(axis=0)
        runner_up = np.partition(sizes, 1, axis=0)[1]
        margin = 1 - sizes[best, np.arange(len(normalized))] / runner_up
        return struct_array(best=pa.array(languages).take(best), margin=margin)

    result_col = unique_column_name(docs, "found")
    has_letter = _has_letter(sanitize_text(text))
    best = F.when(has_letter, F.col(result_col)["best"]).otherwise(UNDETERMINED)
    margin = F.when(has_letter, F.col(result_col)["margin"]).otherwise(0.0)
    language = F.when(margin >= min_margin, best).otherwise(UNDETERMINED)
    prediction = vectorized(classify, "best string, margin double", 2**22)(
        sanitize_text(text)
    )
    return (
        docs.withColumn(result_col, prediction)
        .withColumns({"best_language": best, "margin": margin, "language": language})
        .drop(result_col)
    )
