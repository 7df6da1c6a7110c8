"""Skew-tolerant joins, deduplication and ranking by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.session import get_shuffle_partitions

# Bloom filter sizing, in 64-bit words. These values give a false positive rate of about 3%.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MAX_WORDS = 2**20


def join_skewed(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a skewed DataFrame to an aggregate that has at most one match for each row.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate on the join key would reuse its partitioning, sending all rows of a hot
    key to one task, so `lookup_df` is rebalanced first.
    """
    return skewed_df.join(lookup_df.hint("rebalance"), on, how)


def split_by_bloom_filter(
    df: DataFrame, key: Column | str, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for single-column `lookup_keys`.

    Broadcasting a size-capped Bloom filter avoids shuffling `df` and reduces the rows shuffled by
    a subsequent exact join. The false positive rate increases beyond eight million keys.
    """
    num_words = min(lookup_keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = F.expr(
        f"shiftrightunsigned(key_hash, {6 * _BITS_PER_KEY}) % {num_words}"
    )
    bit_positions = [
        f"int(shiftright(key_hash, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    ]
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    [(_, key_type)] = df.select(key).dtypes
    bloom_filter = (
        lookup_keys.select(
            F.xxhash64(lookup_keys[0].try_cast(key_type)).alias("key_hash")
        )
        .groupBy(word_index.alias("word_no"))
        .agg(F.bit_or(bitmask).alias("marked_bits"))
    )
    hashed_df = df.withColumn("key_hash", F.xxhash64(key))
    joined_df = hashed_df.join(
        F.broadcast(bloom_filter), word_index == F.col("word_no"), "left"
    )
    might_match = F.col("marked_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank_no`. The window runs after the limit."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("rank_no"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `rank_no`.

    Spark applies the limit in every task before the shuffle, so large groups aren't fully shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order`. Each task shuffles at most one row per key."""
    return top_n_per_group(df, key, order, 1).drop("rank_no")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by `order`. Each task shuffles at most one row per key."""
    return first_per_key(df, key, [F.desc(col_name) for col_name in order])


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys with more rows than the average shuffle partition (fewer keys than partitions)."""
    key_counts = df.groupBy(key).count()
    avg_partition_rows = key_counts.select(
        F.sum("count") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    return key_counts.filter(F.col("count") > avg_partition_rows).select(key)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), parts)


def union_with_label(label_column: str, /, **parts: DataFrame) -> DataFrame:
    """Union the DataFrames, prepending `label_column` with the name of each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in parts.items()
    )
