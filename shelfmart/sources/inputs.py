"""Readers for input tables, each a `<name>.parquet` file or directory under a common root."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.schemas import INPUT_TABLES, to_ddl
from shelfmart.sources.folders import Folder

BATCH_BYTES_SETTING = "spark.shelfmart.stream.batchBytes"


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the input table exists in `data_dir`."""
    return bool(Folder(spark, data_dir).glob(f"{table}.parquet"))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
        input_path(data_dir, table)
    )


def repartition_small_input(
    df: DataFrame, static_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before parsing.

    Pages and feeds compress so well that a single file split can take minutes to parse. An input
    with more partitions than cores is returned without a shuffle. A streaming DataFrame has no
    partition count, so pass a batch read of the same files as `static_df`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if static_df is None else static_df).rdd.getNumPartitions()
    return df.repartition(parallelism) if num_partitions <= parallelism else df


def read_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table that is expensive to parse, repartitioning if needed to use all cores."""
    return repartition_small_input(read_input(spark, data_dir, table))


def file_id() -> Column:
    """Return a source file ID that increases with the file's modification time in seconds.

    The ID depends only on the modification time and path, so it is stable across reruns.
    """
    return F.expr("""
        shiftleft(unix_seconds(_metadata.file_modification_time), 31)
        + pmod(xxhash64(_metadata.file_path), 2147483648)
    """)


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, defaulting to 64 MB per core."""
    default = 64 * 2**20 * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream an input table's files, oldest first, in micro-batches of bounded size."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", batch_bytes or micro_batch_bytes(spark)
        )
    # The braces make the path a glob pattern, which can match a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")
