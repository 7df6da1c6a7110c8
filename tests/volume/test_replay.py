"""Replay splits a table into ordered micro-batches without shuffling it."""

import os

import pyarrow.parquet as pq
import pytest

from shelfmart.schemas import STAGING
from shelfmart.sources.inputs import BATCH_BYTES_SETTING
from shelfmart.streaming import replay
from shelfmart.streaming.batches import Progress, start_stream
from tests.support import arrow_table, staged_rows, values


@pytest.fixture
def replayed(spark, tmp_path, configure, noise):
    """Return a callable that replays 600 rows and collects each batch's ingest_seq values.

    The source files have unevenly overlapping ingest_seq ranges.
    """
    rows = staged_rows(*[{"title": noise(2000)} for _ in range(600)])
    path = tmp_path / "staging_books.parquet"
    path.mkdir()
    for n, file_rows in enumerate(
        [rows[300:], rows[:300:2], rows[1:100:2], rows[101:300:2]]
    ):
        pq.write_table(arrow_table(STAGING, file_rows), path / f"{n}.parquet")
        os.utime(path / f"{n}.parquet", (1, 1))
    configure(
        {
            BATCH_BYTES_SETTING: sum(file.stat().st_size for file in path.iterdir())
            // 3
            + 1
        }
    )

    def run_replay() -> list[list[int]]:
        batches = []
        stream_config = Progress(str(tmp_path / "progress"))
        [stream] = replay.replay_in_order(
            spark, str(tmp_path), ["staging_books"], "ingest_seq"
        )
        start_stream(
            stream,
            lambda batch, _: batches.append(values(batch, "ingest_seq")),
            stream_config,
        ).awaitTermination()
        return batches

    return run_replay


def test_small_batch_count_avoids_shuffle(replayed, shuffled):
    batches, shuffle_bytes = shuffled(replayed)
    assert len(batches) == 3 and sum(batches, []) == list(range(1, 601))
    assert shuffle_bytes < 2000 * 600 / 10


def test_large_batch_count_preserves_order(replayed, monkeypatch):
    monkeypatch.setattr(replay, "_MAX_UNSORTED_BATCHES", 2)
    batches = replayed()
    assert len(batches) == 3 and sum(batches, []) == list(range(1, 601))
