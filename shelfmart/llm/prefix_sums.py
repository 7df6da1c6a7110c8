"""Distributed prefix sums that do not require a group to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.columns import unique_column_name
from shelfmart.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column | str
) -> DataFrame:
    """Add the exclusive prefix sum of each value within its group. Null keys form their own group.

    Rows are range-partitioned into roughly equal partitions and materialized, because the range
    boundaries are sampled. Each partition computes local prefix sums and adds the total of the
    preceding partitions as an offset. Ties in `order_by` are broken arbitrarily.
    """
    partition_col = unique_column_name(df, "slice")
    offset_col = unique_column_name(df, "carried")
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    join_key = F.struct(partition_col, *group_by)
    frame = (Window.unboundedPreceding, -1)
    prior_partitions = (
        Window.partitionBy(*group_by).orderBy(partition_col).rowsBetween(*frame)
    )
    prior_rows = (
        Window.partitionBy(partition_col, *group_by)
        .orderBy(*order_by)
        .rowsBetween(*frame)
    )

    totals = partitioned.groupBy(partition_col, *group_by).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    sums = [F.sum(name).over(prior_partitions).alias(name) for name in values]
    has_prior_partition = F.count("*").over(prior_partitions) > 0
    # Only a partition's first group can start in an earlier one, so at most one row per partition.
    offsets = totals.select(
        F.when(has_prior_partition, F.struct(join_key.alias("part"), *sums)).alias(
            offset_col
        )
    ).dropna()

    joined = partitioned.join(
        F.broadcast(offsets), join_key == F.col(offset_col)["part"], "left"
    )
    prefix_sums = {
        name: F.zeroifnull(F.col(offset_col)[name])
        + F.zeroifnull(F.sum(value).over(prior_rows))
        for name, value in values.items()
    }
    return joined.withColumns(prefix_sums).drop(partition_col, offset_col)
