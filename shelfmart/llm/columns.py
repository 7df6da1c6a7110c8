"""Column expressions and join helpers shared by the operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.arrays import row_weights, slice_by_weight
from shelfmart.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def sanitize_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def digest(text: Column | str) -> Column:
    """Hash text to a compact 16-byte shuffle key, treating null as an empty string."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_outputs: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns to `df` by left-joining `results`, whose first column is a unique join key.

    `build_outputs` receives the matching result as a struct, or null if there is no match. Existing
    columns with the output names are replaced. The results are materialized first, so Spark
    broadcasts them only if they are small and can otherwise split skewed keys across tasks.
    """
    left_key, right_key, result_col = (
        unique_column_name(df, name) for name in ("key", "result_key", "result")
    )
    materialized = materialize(results)
    lookup = materialized.select(
        materialized[0].alias(right_key), F.struct("*").alias(result_col)
    )
    joined = df.withColumn(left_key, key).join(
        lookup, F.col(left_key).eqNullSafe(F.col(right_key)), "left"
    )
    return joined.withColumns(build_outputs(F.col(result_col))).drop(
        left_key, right_key, result_col
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def vectorized(
    func: Callable[..., pa.Array], result_type: str, slice_bytes: int = 2**20
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that calls it on slices of about `slice_bytes`.

    Rows are never split: an oversized row gets its own slice.
    """
    limit_arrow_batches(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_weight(sum(map(row_weights, columns)), slice_bytes)
        return pa.concat_arrays(
            [func(*(col[row_slice] for col in columns)) for row_slice in slices]
        )

    # Mark as nondeterministic so the optimizer does not repeat this expensive UDF in every filter
    # that references it.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()
