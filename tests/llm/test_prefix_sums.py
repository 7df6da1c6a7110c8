from collections import Counter

from pyspark.sql import functions as F

from shelfmart.llm.prefix_sums import with_prefix_sums
from shelfmart.llm.sampling import hash_sample


def test_prefix_sums_span_partitions_for_skewed_and_null_keys(spark, many_partitions):
    rows = [
        ([None, "hot", "hot", f"g{n % 7}"][n % 4], n, n % 11, "mine")
        for n in range(600)
    ]
    df = spark.createDataFrame(rows, "name string, n int, value int, _slice string")
    result = with_prefix_sums(df, ["name"], ["n"], before="value", rank=F.lit(1))
    totals, counts = Counter(), Counter()
    for row in result.orderBy("n").collect():
        assert (row.before, row["rank"]) == (totals[row.name], counts[row.name])
        assert row["_slice"] == "mine"
        totals[row.name] += row.value
        counts[row.name] += 1
    assert counts.total() == 600


def test_hash_sample_has_exact_size_regardless_of_partitioning(spark):
    samples = [
        hash_sample(spark.range(0, 9000, 1, n), "id", 50, 9000).collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert hash_sample(spark.range(20), "id", 50, 20).count() == 20
