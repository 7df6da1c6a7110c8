"""Replay stored tables as streams for jobs that require ordered input."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.session import concurrent_file_writers
from shelfmart.sources.folders import Folder
from shelfmart.sources.inputs import (
    input_path,
    micro_batch_bytes,
    read_input,
    stream_input,
)
from shelfmart.sources.scratch import scratch_path

# Each task may write one file per batch. Above this many batches, range-partition the rows first.
_MAX_UNSORTED_BATCHES = 32
# Small row groups let all cores read a batch in parallel even when it has few files.
_ROW_GROUP_BYTES = 32 * 2**20


def _can_stream_files_in_order(df: DataFrame, order: str, batch_bytes: int) -> bool:
    """Return whether every file fits in a batch and modification times strictly follow `order`."""
    file_stats = df.groupBy(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    # The unpartitioned window processes only one row per file.
    window = Window.orderBy("file_modification_time")
    modified_at = F.col("file_modification_time")
    is_tied = modified_at == F.lag(modified_at).over(window)
    overlaps = is_tied | (F.col("first") < F.lag("last").over(window))
    flagged_files = file_stats.withColumn(
        "unfit", overlaps | (F.col("file_size") > batch_bytes)
    )
    return flagged_files.filter("unfit").isEmpty()


def _write_batch_partitions(df: DataFrame, order: str, batches: int) -> Folder:
    """Write a scratch copy with one `batch_no` partition per quantile range of `order`.

    Row order within a batch doesn't matter, so each task can assign batches without a shuffle.
    """
    spark = df.sparkSession
    quantiles = [i / batches for i in range(1, batches)]
    bounds = df.agg(F.percentile_approx(order, quantiles, 1000 * batches).alias("cuts"))
    if batches > _MAX_UNSORTED_BATCHES:
        df = df.repartitionByRange(
            batches * spark.sparkContext.defaultParallelism, order
        )
    batch_no = F.zeroifnull(
        F.array_size(F.filter("cuts", lambda bound: bound < F.col(order)))
    )
    batched_df = df.crossJoin(F.broadcast(bounds)).select(
        *df.columns, batch_no.alias("batch_no")
    )
    writer = batched_df.write.partitionBy("batch_no").option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    replay_dir = Folder(spark, scratch_path(spark, "replay"))
    with concurrent_file_writers(spark):
        writer.parquet(replay_dir.path)
    return replay_dir


def _stream_from_copy(df: DataFrame, order: str, batches: int) -> DataFrame:
    """Stream a copy of `df` so that each micro-batch covers one contiguous range of `order`.

    Spark reads a fixed number of files per trigger, oldest first. Modification times are therefore
    set in batch order, and batches with fewer files are padded with empty ones.
    """
    replay_dir = _write_batch_partitions(df, order, batches)
    batch_files = {
        batch_no: replay_dir.glob(f"batch_no={batch_no}/part-*")
        for batch_no in range(batches)
    }
    max_files = max(1, *map(len, batch_files.values()))
    for batch_no, files in batch_files.items():
        padding = [
            f"batch_no={batch_no}/empty-{n}"
            for n in range(len(files), max_files)
            if files
        ]
        for empty_file in padding:
            replay_dir.make_marker(empty_file, "")
        for file in files + padding:
            replay_dir.set_modified(file, 1000 * (batch_no + 1))
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(replay_dir.path, recursiveFileLookup=True)


def replay_in_order(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    order: str,
    columns: Sequence[str] = ("*",),
) -> list[DataFrame]:
    """Stream input tables by ascending `order`, each in a similar number of bounded micro-batches.

    Spark reads files by modification time. A multi-batch table whose files aren't ordered that way
    is first copied to the scratch folder, partitioned by batch. Only `columns` are copied.
    """
    sizes = {name: Folder(spark, input_path(folder, name)).size() for name in names}
    batches = math.ceil(max(sizes.values()) / micro_batch_bytes(spark)) or 1

    def replay_table(name: str) -> DataFrame:
        df = read_input(spark, folder, name)
        batch_bytes = sizes[name] // batches + 1
        if batches == 1 or _can_stream_files_in_order(df, order, batch_bytes):
            return stream_input(spark, folder, name, batch_bytes=batch_bytes).select(
                *columns
            )
        return _stream_from_copy(df.select(*columns), order, batches)

    return [replay_table(name) for name in names]
