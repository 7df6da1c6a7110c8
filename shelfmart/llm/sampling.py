"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampling_hash(key: Column | str) -> Column:
    """Hash the key to a deterministic pseudorandom integer in [0, 2 ** 63)."""
    return F.shiftrightunsigned(F.xxhash64(key), 1)


def is_sample_candidate(
    key_hash: Column, sample_size: float, row_count: Column | int
) -> Column:
    """Return a predicate matching slightly more than the lowest `sample_size` of `row_count` hashes.

    Prefiltering with it keeps the data sent to the final top-k from growing with the task count.
    """
    return key_hash <= (sample_size + 100) * 2.0**63 / row_count


def hash_sample(
    df: DataFrame, key: Column | str, sample_size: int, row_count: int
) -> DataFrame:
    """Return the `sample_size` rows, out of `row_count`, with the lowest key hashes."""
    key_hash = sampling_hash(key)
    candidates = df.filter(
        is_sample_candidate(key_hash, 1.2 * sample_size, max(row_count, 1))
    )
    return candidates.orderBy(key_hash).limit(sample_size)
