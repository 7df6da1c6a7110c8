"""The price drop stream copies only the columns it uses."""

from pathlib import Path

from shelfmart.plans import streams, streams_sql
from shelfmart.sources.inputs import BATCH_BYTES_SETTING
from shelfmart.streaming import replay
from tests.support import assert_same_rows, run_sql, staged_rows, write_inputs


def test_replay_prunes_title_column(spark, tmp_path, configure, monkeypatch, noise):
    rows = [
        {
            "title": noise(2000),
            "discount_price": 90 - n % 2 * 30,
            "time_collect": f"{n}-01-01",
        }
        for n in range(2000, 2300)
    ]
    input_dir = write_inputs(tmp_path / "inputs", {"staging_books": staged_rows(*rows)})
    size = Path(input_dir, "staging_books.parquet").stat().st_size
    copy_dir = tmp_path / "copy"
    configure({BATCH_BYTES_SETTING: size // 2 + 1})
    monkeypatch.setattr(replay, "scratch_path", lambda *_: str(copy_dir))
    expected = run_sql(input_dir, streams_sql.STREAM_PRICE_DROPS)
    assert len(expected) == 150
    assert_same_rows(streams.stream_price_drops(spark, input_dir), expected)
    assert 0 < sum(file.stat().st_size for file in copy_dir.rglob("part-*")) < size / 10
