"""Row numbers and running aggregates that never sort a table, or a hot key, in a single task.

Data too large for one task is range-partitioned by its sort order into slices of similar size.
Each slice is processed independently, then combined with one row summarizing the preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.operators.keyed import find_hot_keys
from shelfmart.sources.scratch import materialize

SLICE_COLUMN = "slice_no"
# Sentinel slice number for keys that fit in one task.
_UNSLICED = -1

SortOrder = Sequence[Column | str]
# An aggregate function (F.sum, F.min or F.max) and its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column | str]

_MERGE_FUNCTIONS = {
    F.sum: lambda prefix, local: F.zeroifnull(prefix) + F.zeroifnull(local),
    F.min: F.least,
    F.max: F.greatest,
}


def _partition_into_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    return df.repartitionByRange(*order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def slice_hot_keys(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition hot keys into slices in preparation for `with_running_aggregates`.

    The slices are materialized because their boundaries come from sampling. Other rows are not
    repartitioned, so without hot keys a running aggregate reduces to a single ordinary window.
    """
    hot_keys = F.broadcast(materialize(find_hot_keys(df, key)))
    unsliced = df.withColumn(SLICE_COLUMN, F.lit(_UNSLICED))
    if hot_keys.isEmpty():
        return unsliced
    slices = materialize(
        _partition_into_slices(df.join(hot_keys, key, "left_semi"), [key, *order])
    )
    return unsliced.join(hot_keys, key, "left_anti").unionByName(slices)


def with_running_aggregates(
    sliced: DataFrame,
    key: str,
    order: SortOrder,
    inclusive: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key.

    With `inclusive`, the current row and its ties are included. Over an empty frame, a sum is 0 and
    a minimum or maximum is null.
    """
    prefix_window = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order)
    if not inclusive:
        slice_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)

    slice_exprs = [
        agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()
    ]
    prefix_exprs = [
        agg_func(name).over(prefix_window).alias(name)
        for name, (agg_func, _) in aggregates.items()
    ]
    prefix_aggregates = (
        sliced.filter(F.col(SLICE_COLUMN) != _UNSLICED)
        .groupBy(key, SLICE_COLUMN)
        .agg(*slice_exprs)
        .withColumns(
            {
                "carried": F.struct(*prefix_exprs),
                "before": F.count("*").over(prefix_window),
            }
        )
        .filter("before > 0")
        .select(key, SLICE_COLUMN, "carried")
    )
    running_exprs = {
        name: _MERGE_FUNCTIONS[agg_func](
            F.col(f"carried.{name}"), agg_func(value).over(slice_window)
        )
        for name, (agg_func, value) in aggregates.items()
    }
    # At most one broadcast row per slice: only its first key can continue from an earlier slice.
    joined = sliced.join(F.broadcast(prefix_aggregates), [key, SLICE_COLUMN], "left")
    return joined.withColumns(running_exprs).drop("carried")


def with_running_totals(
    df: DataFrame, order: SortOrder, **values: Column | str
) -> DataFrame:
    """Add the cumulative sum of each value in `order`, including the current row and its ties."""
    sliced = materialize(
        _partition_into_slices(df.withColumn("whole_table", F.lit(0)), order)
    )
    sums = {name: (F.sum, value) for name, value in values.items()}
    return with_running_aggregates(
        sliced, "whole_table", order, inclusive=True, **sums
    ).drop("whole_table")


def get_max_id(existing: DataFrame, id_column: str) -> Column:
    """Return the maximum existing id, floored at 0, as a scalar subquery."""
    return existing.select(F.greatest(F.max(id_column), F.lit(0))).scalar()


def with_row_number(
    df: DataFrame, order: Sequence[str], output_column: str
) -> DataFrame:
    """Prepend `output_column`, which numbers the rows from 1 in `order`.

    If `order` is unique, the numbering is deterministic regardless of partitioning or task retries.
    """
    sorted_df = _partition_into_slices(df, order).sortWithinPartitions(*order)
    indexed = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    # One row per slice. Ids are consecutive within a slice, so an offset gives global row numbers.
    slice_stats = indexed.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    last_row_number = F.sum("size").over(Window.orderBy(SLICE_COLUMN))
    offsets = slice_stats.select(
        SLICE_COLUMN, (last_row_number - F.col("last")).alias("shift")
    )
    return indexed.join(F.broadcast(offsets), SLICE_COLUMN).select(
        F.expr("place + shift").alias(output_column), *df.drop(output_column).columns
    )


def assign_surrogate_keys(
    new_rows: DataFrame, existing: DataFrame, order: Sequence[str], id_column: str
) -> DataFrame:
    """Assign consecutive ids to the new rows in `order`, starting after the maximum existing id."""
    numbered = with_row_number(new_rows, order, id_column)
    return numbered.withColumn(
        id_column, F.col(id_column) + get_max_id(existing, id_column)
    )


def split_into_ranges(df: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split rows into ascending ranges of `column` with similar numbers of distinct values."""
    fractions = [index / num_ranges for index in range(1, num_ranges + 1)]
    quantiles = (
        df.select(column)
        .distinct()
        .agg(F.percentile_approx(column, fractions))
        .first()[0]
    )
    upper_bounds = sorted(set(quantiles or []))
    value = F.col(column)
    lower_filters = [value > bound for bound in upper_bounds]
    return [
        df.filter(lower_filter & (value <= bound))
        for lower_filter, bound in zip([F.lit(True), *lower_filters], upper_bounds)
    ]
