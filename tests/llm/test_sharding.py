import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.columns import digest
from shelfmart.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    text_size,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    sample_rows,
)


def partition_totals(weights: list[int], num_parts: int) -> list[int]:
    return np.bincount(
        partition_by_differencing(weights, num_parts), weights, num_parts
    ).tolist()


def validate_and_get_shard_sizes(rows, group_key) -> list[int]:
    """Assert that no group spans shards and slots are contiguous; return sorted shard sizes."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_group = {}
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        assert shard_by_group.setdefault(group_key(row), row.shard) == row.shard
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(sizes.values())


def test_differencing_matches_hand_computed_totals():
    # Greedily assigning the largest weight to the lightest partition would give 17 and 13.
    assert partition_totals([4, 5, 6, 7, 8], 2) == [16, 14]
    assert partition_totals([4, 5, 6, 7, 8], 3) == [11, 11, 8]
    assert partition_totals([3, 3], 4) == [3, 3, 0, 0] and partition_totals(
        [1, 2], 1
    ) == [3]
    assert partition_by_differencing([], 8).tolist() == []


def test_sample_shards_are_balanced(spark, corpus):
    texts = {
        row["doc_id"]: row["text"].encode() for row in sample_rows(corpus, "documents")
    }
    actual = index_by_id(queries.balanced_shards(spark, corpus))
    metadata = {
        n: (r.size, r.text_crc32, r.law, r.grown_shard) for n, r in actual.items()
    }
    assert metadata == {
        n: (len(text) + 1, zlib.crc32(text), "bytes", None) for n, text in texts.items()
    }
    sizes = validate_and_get_shard_sizes(actual.values(), lambda row: texts[row.doc_id])
    assert len(sizes) == 8 and sizes[-1] - sizes[0] <= 20


def test_multilevel_sharding_balances_skewed_groups_deterministically(
    spark, many_partitions
):
    rng = random.Random(0)
    rows = [(n, f"g{n}", rng.randint(1, 5000)) for n in range(6000)]
    rows += [(6000 + n, "large", 1000) for n in range(1200)]
    rows += [(8000 + n, "too large", 2500) for n in range(3600)]
    input_df = spark.createDataFrame(rows, "n long, name string, size long")
    runs = [
        sorted(
            assign_shards(df, 8, F.col("size"), digest("name"), ["n"], 100).collect()
        )
        for df in (input_df, input_df.repartition(5))
    ]
    *others, largest = validate_and_get_shard_sizes(runs[0], lambda row: row.name)
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    assert largest == 3600 * 2500 and len(others) == 7 and others[-1] - others[0] <= 100


def test_writes_edge_case_rows_and_handles_empty_input(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 300_000)]),
        (None, "one"),
        (4, "one"),
    ]
    df = documents(spark, rows).withColumns(
        {"shard": F.lit("mine"), "_key": F.lit("mine")}
    )
    write_shards(df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    actual = written_df.withColumn("size", text_size("text")).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert len(validate_and_get_shard_sizes(actual, lambda row: row.text or "")) == 3
    assert {row["_key"] for row in actual} == {"mine"}
    assert assign_shards(
        df.limit(0), 8, text_size("text"), digest("text"), ["doc_id"]
    ).isEmpty()
