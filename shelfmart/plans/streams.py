"""Queries that run a streaming job over the available input files and return its output."""

from pyspark.sql import DataFrame, SparkSession

from shelfmart.jobs.audits import require_count
from shelfmart.schemas import LISTING
from shelfmart.sources.inputs import read_input, repartition_small_input, stream_input
from shelfmart.streaming import landing, link_fetches, price_drops, totals
from shelfmart.streaming.batches import Progress, await_termination
from shelfmart.streaming.replay import replay_in_order
from shelfmart.warehouse import Warehouse


def _new_target(spark: SparkSession) -> tuple[Warehouse, Progress]:
    warehouse = Warehouse.in_scratch(spark)
    return warehouse, Progress(f"{warehouse.root}/progress")


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listings into the catalog and return the newly inserted books."""
    warehouse, config = _new_target(spark)
    warehouse.starting_from(data_dir)
    [listings] = replay_in_order(spark, data_dir, ["staging_books"], "ingest_seq")
    landing.stream_new_listings(listings, warehouse, config).awaitTermination()
    new_books = warehouse.catalog.read().filter("ingest_seq IS NOT NULL")
    return new_books.select("ingest_seq", "id_book", *LISTING)


def stream_pages_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from the product page stream and return the staging table."""
    warehouse, config = _new_target(spark)
    pages = stream_input(spark, data_dir, "product_pages")
    landing.stream_pages_to_staging(pages, warehouse, config).awaitTermination()
    return warehouse.staging.read().select("fetch_id", "run_id", *LISTING)


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the listing stream into monthly sales per category."""
    warehouse, config = _new_target(spark)
    listings = stream_input(spark, data_dir, "staging_books")
    totals.stream_category_sales(listings, warehouse, config).awaitTermination()
    return totals.category_sales(warehouse).read()


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the crawl log stream into hourly attempt, failure and latency metrics."""
    warehouse, config = _new_target(spark)
    attempts = stream_input(spark, data_dir, "crawl_attempts")
    totals.stream_crawl_health(attempts, warehouse, config).awaitTermination()
    return totals.crawl_health(warehouse).read()


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for books whose price fell by at least 20% since the previous listing."""
    warehouse, config = _new_target(spark)
    columns = price_drops.LISTING_COLUMNS
    [listings] = replay_in_order(
        spark, data_dir, ["staging_books"], "ingest_seq", columns
    )
    price_drops.stream_price_drops(listings, warehouse, config).awaitTermination()
    return price_drops.price_alerts(warehouse).read()


def stream_link_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link to its fetches within the next hour, keeping unmatched links."""
    warehouse, config = _new_target(spark)
    list_pages = read_input(spark, data_dir, "list_pages")
    list_stream, fetch_stream = replay_in_order(
        spark, data_dir, ["list_pages", "product_pages"], "fetched_at"
    )
    query = link_fetches.stream_link_fetches(
        repartition_small_input(list_stream, list_pages),
        fetch_stream,
        warehouse,
        config,
    )
    require_count(await_termination(query), 0, "rows behind the watermark")
    link_fetches.flush_pending_links(list_pages, warehouse)
    outcomes = link_fetches.link_fetches(warehouse).read()
    return outcomes.select(
        "list_id", "link_no", "fetch_id", "run_id", "url", "lag_seconds"
    )
