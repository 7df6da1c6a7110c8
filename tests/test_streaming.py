"""Tests that streaming output is unaffected by micro-batch boundaries, failures and replays."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfmart.jobs.crawl import PAGE_QUARANTINE
from shelfmart.plans import streams, streams_sql
from shelfmart.schemas import INPUT_TABLES, LISTING
from shelfmart.sources.inputs import BATCH_BYTES_SETTING, read_input, stream_input
from shelfmart.streaming import batches, landing, link_fetches, price_drops, totals
from shelfmart.streaming.batches import Progress
from tests import awkward
from tests.support import (
    arrow_table,
    assert_same_rows,
    input_rows,
    run_sql,
    values,
    write_inputs,
)

PARTS = 3


class Feed:
    """Writes an input table's rows to a streaming file source in order, one file at a time."""

    def __init__(
        self, spark, whole: str, source_dir: Path, name: str, order: str | None
    ):
        self.name = name
        self.folder = source_dir / f"{name}.parquet"
        self.rows = input_rows(whole, name)
        if order:
            self.rows.sort(key=lambda row: row[order])
        self.folder.mkdir()
        self.stream = stream_input(spark, str(source_dir), name, files_per_batch=1)

    def deliver(self, *parts: int) -> None:
        for part in parts:
            start, end = (
                len(self.rows) * boundary // PARTS for boundary in (part, part + 1)
            )
            path = self.folder / f"{part}.parquet"
            pq.write_table(
                arrow_table(INPUT_TABLES[self.name], self.rows[start:end]), path
            )
            os.utime(path, (1_700_000_000 + part,) * 2)


@pytest.fixture(scope="module")
def whole(tmp_path_factory) -> str:
    tables = awkward.generate_tables(seed=3)
    # Event time only roughly follows arrival order, so every part has both on-time and late rows.
    for row in tables["staging_books"]:
        if row["time_collect"]:
            row["time_collect"] = (
                f"{2000 + row['ingest_seq'] // 200}{row['time_collect'][4:]}"
            )
        if row["ingest_seq"] % 50 == 0:
            row["url"] = f"https://s.example/rare{row['ingest_seq'] // 1000}.html"
    return write_inputs(tmp_path_factory.mktemp("whole"), tables)


@pytest.fixture
def progress(tmp_path) -> Progress:
    return Progress(str(tmp_path / "progress"))


@pytest.fixture
def run_in_parts(spark, whole, tmp_path, warehouse, progress, stop_before):
    """Run a stream over three files. The second batch fails once and is then replayed twice."""

    def run_stream(job, name: str, order: str | None, last_table: str) -> None:
        feed = Feed(spark, whole, tmp_path, name, order)
        feed.deliver(0)
        job(feed.stream, warehouse, progress).awaitTermination()
        feed.deliver(1)
        with stop_before(last_table):
            job(feed.stream, warehouse, progress).awaitTermination()
        job(feed.stream, warehouse, progress).awaitTermination()
        # Simulate a crash between the last write and the checkpoint commit.
        for commit_file in ("1", ".1.crc"):
            Path(progress.location, "commits", commit_file).unlink()
        feed.deliver(2)
        job(feed.stream, warehouse, progress).awaitTermination()

    return run_stream


def test_new_listings(spark, whole, warehouse, run_in_parts):
    warehouse.catalog.replace(read_input(spark, whole, "catalog_books"))
    run_in_parts(
        landing.stream_new_listings, "staging_books", "ingest_seq", "catalog_books"
    )
    inserted_df = warehouse.catalog.read().filter("ingest_seq IS NOT NULL")
    expected = run_sql(whole, streams_sql.STREAM_NEW_LISTINGS)
    assert_same_rows(inserted_df.select("ingest_seq", "id_book", *LISTING), expected)


def test_pages_to_staging(spark, whole, warehouse, run_in_parts):
    run_in_parts(
        landing.stream_pages_to_staging, "product_pages", "url", PAGE_QUARANTINE
    )
    staging = warehouse.staging.read()
    expected = streams.stream_pages_to_staging(spark, whole)
    assert_same_rows(staging.select(*expected.columns), expected)
    assert len(set(values(staging, "ingest_seq"))) == staging.count()
    quarantined = warehouse.table(PAGE_QUARANTINE).read()
    landed_ids = values(staging, "fetch_id") + values(quarantined, "fetch_id")
    assert sorted(landed_ids) == values(
        read_input(spark, whole, "product_pages"), "fetch_id"
    )


def test_category_sales(whole, warehouse, run_in_parts):
    run_in_parts(
        totals.stream_category_sales, "staging_books", "batch_id", "category_sales"
    )
    expected = run_sql(whole, streams_sql.STREAM_CATEGORY_SALES)
    assert_same_rows(totals.category_sales(warehouse).read(), expected)


@pytest.mark.parametrize("on_cluster", [False, True])
def test_crawl_health(
    whole, warehouse, progress, run_in_parts, monkeypatch, on_cluster
):
    monkeypatch.setattr(batches, "runs_in_one_process", lambda spark: not on_cluster)
    run_in_parts(totals.stream_crawl_health, "crawl_attempts", None, "crawl_health")
    expected = run_sql(whole, streams_sql.STREAM_CRAWL_HEALTH)
    assert_same_rows(totals.crawl_health(warehouse).read(), expected)
    assert (
        "RocksDBStateStore" in Path(progress.location, "offsets/0").read_text()
    ) == on_cluster


@pytest.mark.parametrize("compact_after", [1, 30])
def test_price_drops(whole, warehouse, run_in_parts, monkeypatch, compact_after):
    monkeypatch.setattr(price_drops, "BATCHES_BEFORE_COMPACTION", compact_after)
    run_in_parts(
        price_drops.stream_price_drops, "staging_books", "ingest_seq", "last_prices"
    )
    expected = run_sql(whole, streams_sql.STREAM_PRICE_DROPS)
    assert len(expected) > 20
    assert_same_rows(price_drops.price_alerts(warehouse).read(), expected)


@pytest.mark.parametrize(
    "schedule, watermark_moves",
    [
        pytest.param([([0, 1, 2], []), ([], [0, 1, 2])], False, id="lists first"),
        pytest.param([([], [0, 1, 2]), ([0, 1, 2], [])], False, id="fetches first"),
        pytest.param([([0], [0, 1]), ([1, 2], [2])], True, id="interleaved"),
    ],
)
def test_link_fetches(
    spark, whole, tmp_path, warehouse, progress, stop_before, schedule, watermark_moves
):
    lists = Feed(spark, whole, tmp_path, "list_pages", "fetched_at")
    fetches = Feed(spark, whole, tmp_path, "product_pages", "fetched_at")
    stream_args = (lists.stream, fetches.stream, warehouse, progress)
    for list_parts, fetch_parts in schedule:
        lists.deliver(*list_parts)
        fetches.deliver(*fetch_parts)
        with stop_before("link_fetches"):
            link_fetches.stream_link_fetches(*stream_args).awaitTermination()
        link_fetches.stream_link_fetches(*stream_args).awaitTermination()

    output_table = link_fetches.link_fetches(warehouse)
    # Unmatched links are emitted before the final flush only if both streams get data in one run.
    assert (
        output_table.read().filter("fetch_id IS NULL").count() > 0
    ) == watermark_moves
    for _ in range(2):
        link_fetches.flush_pending_links(
            read_input(spark, whole, "list_pages"), warehouse
        )
    expected = streams.stream_link_fetches(spark, whole)
    assert_same_rows(output_table.read().select(*expected.columns), expected)


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_new_listings", "staging_books"),
        ("stream_price_drops", "staging_books"),
        ("stream_link_fetches", "product_pages"),
    ],
)
def test_large_unsorted_table_is_replayed_in_multiple_batches(
    spark, whole, warehouse, progress, configure, monkeypatch, name, table
):
    expected = getattr(streams, name)(spark, whole)
    monkeypatch.setattr(streams, "_new_target", lambda _: (warehouse, progress))
    configure(
        {BATCH_BYTES_SETTING: Path(whole, f"{table}.parquet").stat().st_size // 3 + 1}
    )
    assert_same_rows(
        getattr(streams, name)(spark, whole).drop("id_book"), expected.drop("id_book")
    )
    assert Path(progress.location, "commits/2").exists()


def test_reports_fetch_dropped_by_watermark(
    spark, whole, tmp_path, warehouse, progress
):
    lists = Feed(spark, whole, tmp_path, "list_pages", "fetched_at")
    fetches = Feed(spark, whole, tmp_path, "product_pages", "fetched_at")
    fetches.rows.append(fetches.rows.pop(0))
    for feed in (lists, fetches):
        feed.deliver(0, 1, 2)
    query = link_fetches.stream_link_fetches(
        lists.stream, fetches.stream, warehouse, progress
    )
    assert batches.await_termination(query) == 1


def test_matches_links_with_extreme_timestamps(spark, tmp_path):
    timestamps = ["0001-01-01 00:00:00", "1970-01-01 00:00:00", "9999-12-31 23:59:59"]
    page = {"url": "https://s.example/a", "html": "<p class=item-inner><a href=/a></a>"}
    pages = [
        {
            "list_id": n,
            "fetch_id": n,
            "run_id": n,
            "page_no": 1,
            "fetched_at": timestamp,
            **page,
        }
        for n, timestamp in enumerate(timestamps)
    ]
    input_dir = write_inputs(tmp_path, {"list_pages": pages, "product_pages": pages})
    matched = streams.stream_link_fetches(spark, input_dir)
    assert values(matched, "list_id", "fetch_id", "lag_seconds") == [
        (n, n, 0) for n in range(3)
    ]


def test_starting_stream_preserves_session_config(spark, whole, configure):
    configure({"spark.sql.shuffle.partitions": "500"})
    conf_before = spark.conf.getAll
    streams.stream_category_sales(spark, whole)
    assert spark.conf.getAll == conf_before
