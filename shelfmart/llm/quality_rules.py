"""Rule-based quality filtering using text statistics and per-host boilerplate line detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import expand_ranges, row_sums, struct_array
from shelfmart.llm.columns import (
    WORD_PATTERN,
    join_results,
    digest,
    unique_column_name,
    vectorized,
    sanitize_text,
)
from shelfmart.llm.words import HASH_MULTIPLIER, Words
from shelfmart.operators.keyed import join_skewed
from shelfmart.sources.scratch import materialize

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3
_WORD_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document-level and line-level quality rules.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated n-grams. A line is boilerplate if it appears in
    more than `max_docs` of a host's documents, or in at least `min_docs` that make up more than
    `max_host_percent` of them. A document is `depleted` if more than `max_removed_percent` of its
    letters are in boilerplate lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_docs: int = 20
    min_docs: int = 5
    max_host_percent: int = 50
    max_removed_percent: int = 50


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    hashes, counts = words.windows(_REPEAT_WINDOW)
    keys = hashes + np.repeat(
        np.arange(len(counts), dtype=np.uint64) * HASH_MULTIPLIER, counts
    )
    order = np.argsort(keys)
    dup_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    ngram_starts = expand_ranges(words.offsets[:-1], counts)[
        order[np.concatenate([dup_idx, dup_idx + 1])]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for shift in range(_REPEAT_WINDOW):
        is_repeated[ngram_starts + shift] = True
    return row_sums(is_repeated, words.offsets)


def _word_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    continuation_bytes = words.count_bytes((words.data & 0xC0) == 0x80)
    return struct_array(
        n_words=words.counts,
        word_chars=row_sums(words.lengths, words.offsets) - continuation_bytes,
        n_symbols=words.count_bytes(_IS_SYMBOL.take(words.data)),
        n_repeat_words=_count_repeated_words(words),
    )


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add five count columns computed over the full text; all are 0 for null or empty text.

    The columns are `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`),
    `n_repeat_words` (words in repeated trigrams) and `n_dup_lines` (lines that contain a word and
    duplicate an earlier line). Existing columns with these names are overwritten.
    """
    stats_col = unique_column_name(docs, "counts")
    lines_col = unique_column_name(docs, "lines")
    stats_udf = vectorized(
        _word_statistics, ", ".join(f"{name} long" for name in _WORD_STATISTICS)
    )
    nonblank_lines = F.filter(
        F.split(sanitize_text(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return (
        docs.withColumns(
            {stats_col: stats_udf(sanitize_text(text)), lines_col: nonblank_lines}
        )
        .withColumns({name: F.col(stats_col)[name] for name in _WORD_STATISTICS})
        .withColumn(
            "n_dup_lines",
            (F.size(lines_col) - F.size(F.array_distinct(lines_col))).cast("long"),
        )
        .drop(stats_col, lines_col)
    )


def _normalize_lines(text: Column) -> Column:
    """Split text into lowercase alphanumeric lines, replacing each run of digits with 0."""
    letters_and_digits = F.regexp_replace(
        F.lower(text), r"[^a-z\n\p{L}\p{M}\p{N}]+", ""
    )
    return F.split(F.regexp_replace(letters_and_digits, r"\p{N}+", "0"), "\n")


def _hash_lines(docs: DataFrame, page_key: Column, text: str, host: str) -> DataFrame:
    """Return one row per distinct (host, text), with each normalized line's hash and length."""
    pages = docs.select(
        page_key.alias("page"),
        F.xxhash64(host).alias("host"),
        _normalize_lines(sanitize_text(text)).alias("normal"),
    )
    lines = F.expr(
        "transform(normal, line -> struct(xxhash64(line) hash, length(line) letters))"
    )
    return pages.select("page", "host", lines.alias("lines")).dropDuplicates(["page"])


def _find_boilerplate(pages: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the `host` and `hash` of lines whose document frequency exceeds the thresholds."""
    hashes = F.expr("array_distinct(filter(lines, line -> line.letters > 0).hash)")
    frequencies = (
        pages.select("host", F.explode(hashes).alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("docs"))
        .filter(F.col("docs") >= min(thresholds.min_docs, thresholds.max_docs + 1))
    )
    host_counts = pages.groupBy("host").agg(F.count("*").alias("host_docs"))
    exceeds_share = 100 * F.col("docs") > thresholds.max_host_percent * F.col(
        "host_docs"
    )
    candidates = join_skewed(frequencies, host_counts, "host", "inner")
    return candidates.filter(
        (F.col("docs") > thresholds.max_docs) | exceeds_share
    ).select("host", "hash")


def _find_lines_to_remove(pages: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and `depleted` flag for each page with boilerplate."""
    total_letters = F.expr(
        "aggregate(lines, 0L, (total, line) -> total + line.letters)"
    )
    lines = (
        pages.withColumn("all_letters", total_letters)
        .select(
            "page",
            "host",
            "all_letters",
            F.posexplode("lines").alias("line_no", "line"),
        )
        .select("page", "host", "all_letters", "line_no", "line.*")
    )
    is_depleted = 100 * F.sum("letters") > thresholds.max_removed_percent * F.max(
        "all_letters"
    )
    return (
        lines.join(
            materialize(_find_boilerplate(pages, thresholds)),
            ["host", "hash"],
            "left_semi",
        )
        .groupBy("page")
        .agg(F.collect_list("line_no").alias("line_nos"), is_depleted.alias("depleted"))
    )


def _remove_lines(text: str, line_nos: Column) -> Column:
    """Remove the lines at `line_nos`, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Pass the lines as a lambda argument so the text is split once rather than once per line.
    cleaned = F.transform(
        F.array(F.split(sanitize_text(text), "\n")), join_remaining_lines
    )[0]
    return F.when(line_nos.isNull(), F.col(text)).otherwise(cleaned)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Evaluate the quality rules for each document and remove per-host boilerplate lines.

    Adds the `with_text_statistics` columns, `base_failed`, `n_removed_lines`, `clean_text`,
    `depleted` and `kept`. Existing columns with these names are overwritten; all others are
    preserved. Line frequencies cover all documents, including failed ones, and matching ignores
    case, whitespace, punctuation and numeric values. Lines without letters or digits are never
    removed.

    Returns one row per input row, so empty input gives empty output. Null or empty text fails the
    base rules. Documents with a null host are grouped as one host. Duplicate rows and exact copies
    count as one document and get the same result, so deduplication can later keep one of them.
    Maximum thresholds are inclusive. Texts are never truncated.
    """
    page_key = F.concat(F.unhex(F.hex(F.xxhash64(host))), digest(text))
    removals = _find_lines_to_remove(
        materialize(_hash_lines(docs, page_key, text, host)), thresholds
    )
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        is_depleted = F.coalesce(removal["depleted"], F.lit(False))
        return {
            "base_failed": base_failed,
            "n_removed_lines": F.coalesce(
                F.array_size(removal["line_nos"]), F.lit(0)
            ).cast("long"),
            "clean_text": _remove_lines(text, removal["line_nos"]),
            "depleted": is_depleted,
            "kept": ~base_failed & ~is_depleted,
        }

    return join_results(
        with_text_statistics(docs, text), page_key, removals, build_output_columns
    )
