"""Scratch storage for intermediate results, under the shared `spark.checkpoint.dir` folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfmart.session import runs_in_one_process
from shelfmart.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmart-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/shelfmart-{sc.applicationId}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the application's scratch folder, accessible to all executors."""
    return f"{_temp_folder.get() or _application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch output to a temporary folder that is deleted on exit."""
    with Folder(spark, _application_folder(spark)).temporary_subfolder() as path:
        token = _temp_folder.set(path)
        try:
            yield
        finally:
            _temp_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to scratch storage and reading it back.

    The files survive executor loss and truncate the lineage. They also give Spark accurate size
    statistics, so a join broadcasts the result only if it is under the broadcast threshold.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
