"""Fixtures for measuring a job's shuffle volume."""

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

import pytest


@pytest.fixture
def noise() -> Callable[[int], str]:
    """Generate random text of a given length that shuffle compression cannot shrink."""
    rng = random.Random(1)
    return lambda length: rng.randbytes(length // 2).hex()


@pytest.fixture
def shuffled(spark, configure) -> Callable[[Callable], tuple]:
    """Run a job with auto-broadcast joins disabled and return its result and shuffle bytes."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in local_dirs:
            for file in local_dir.glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    def poll_shuffle_files(job_done: Event) -> dict[Path, int]:
        # Spark may delete the shuffle files of a completed stage at any time.
        sizes = {}
        while not job_done.wait(0.02):
            sizes |= get_shuffle_file_sizes()
        return sizes | get_shuffle_file_sizes()

    def measure_shuffle(job: Callable) -> tuple:
        baseline = get_shuffle_file_sizes()
        job_done = Event()
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(poll_shuffle_files, job_done)
            try:
                result = job()
            finally:
                job_done.set()
        return result, sum(
            size for file, size in future.result().items() if file not in baseline
        )

    return measure_shuffle
