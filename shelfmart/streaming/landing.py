"""Streaming ingestion of listings and product pages."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmart.extraction.fields import pages_to_listings
from shelfmart.extraction.layouts import PRODUCT_LAYOUT, ProductLayout
from shelfmart.jobs.crawl import PAGE_QUARANTINE, REJECTED_PAGE_COLUMNS, split_by_status
from shelfmart.jobs.feeds import assign_next_batch_ids
from shelfmart.operators.merging import find_new_staged_books
from shelfmart.sources.inputs import repartition_small_input
from shelfmart.sources.scratch import materialize
from shelfmart.streaming.batches import Progress, start_stream
from shelfmart.warehouse import Warehouse


def stream_new_listings(
    listings: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Insert the first listing for each URL that is not yet in the catalog.

    Listings are deduplicated against the catalog itself. Unlike watermarked state, it never evicts
    a URL, and it makes batch replays idempotent.
    """

    def insert_new_books(batch_df: DataFrame, _batch_label: str) -> None:
        warehouse.catalog.append(
            find_new_staged_books(warehouse.catalog.read(), batch_df, clock())
        )

    return start_stream(listings, insert_new_books, progress)


def stream_pages_to_staging(
    product_pages: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    layout: ProductLayout = PRODUCT_LAYOUT,
) -> StreamingQuery:
    """Write each page exactly once: its listing to staging, or its reject reason to quarantine."""

    def ingest_batch(batch_df: DataFrame, batch_label: str) -> None:
        accepted, rejected = split_by_status(
            materialize(pages_to_listings(repartition_small_input(batch_df), layout))
        )
        warehouse.staging.append_once(
            assign_next_batch_ids(accepted, warehouse, ["fetch_id"]), batch_label
        )
        warehouse.table(PAGE_QUARANTINE, REJECTED_PAGE_COLUMNS).append_once(
            rejected, batch_label
        )

    return start_stream(product_pages, ingest_batch, progress)
