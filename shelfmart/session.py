"""Spark session configuration and concurrent execution of independent steps."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import copy_context
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use concurrent writers to avoid a sort when a task writes only a few output partitions.
    _MAX_FILE_WRITERS_SETTING: "4",
    # A load reuses more generated code than fits in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Shuffled listings are about four times the size of their Parquet files.
_STORED_BYTES_PER_PARTITION = 64 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_settings_lock = RLock()


def build_session(
    app_name: str = "shelfmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; the submitter sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit.

    Holds a lock throughout so that other threads don't save the overrides as values to restore.
    """
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def concurrent_file_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent file writers so tasks with few output partitions skip sorting.

    Does nothing if the session already configures this setting.
    """
    if spark.conf.get(_MAX_FILE_WRITERS_SETTING, None):
        return nullcontext()
    return changed_settings(
        spark, {_MAX_FILE_WRITERS_SETTING: SETTINGS[_MAX_FILE_WRITERS_SETTING]}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale up the initial shuffle partition count for the input size, unless already configured.

    Adaptive query execution coalesces small partitions, but doesn't add any.
    """
    num_partitions = min(
        input_bytes // _STORED_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
    )
    if num_partitions > get_shuffle_partitions(spark) and not spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, num_partitions)


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to improve cluster utilization."""
    inherit_job_tags = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_tags(step)) for step in steps
        ]
        return [future.result() for future in futures]
