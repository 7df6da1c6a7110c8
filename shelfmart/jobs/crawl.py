"""Crawl jobs that process previously fetched pages."""

import zlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.extraction.fields import (
    ACCEPTED,
    extract_legacy_listings,
    pages_to_listings,
)
from shelfmart.extraction.layouts import (
    PRODUCT_LAYOUT,
    SHOP_LAYOUT,
    ProductLayout,
    ShopLayout,
)
from shelfmart.extraction.links import parse_list_pages
from shelfmart.jobs import Report
from shelfmart.jobs.catalog import repair_catalog
from shelfmart.jobs.exports import export_catalog
from shelfmart.jobs.feeds import add_to_snapshot, assign_next_batch_ids
from shelfmart.operators import crawl
from shelfmart.operators.crawl import LINK_KEY
from shelfmart.operators.crawl_log import crawl_run_metrics
from shelfmart.operators.imputation import Pools
from shelfmart.operators.merging import new_books
from shelfmart.schemas import LISTING
from shelfmart.session import run_concurrently
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.warehouse import Warehouse

PAGE_QUARANTINE = "quarantine/product_pages"
LINK_QUARANTINE = "quarantine/links"
RUNS_REPORT = "reports/listings_per_run"
INSERTED_REPORT = "reports/inserted_books"
CRAWL_LOG = "logs/crawl_runs"

REJECTED_PAGE_COLUMNS = {
    "fetch_id": "bigint",
    "run_id": "bigint",
    "status": "string",
    "url": "string",
    "time_collect": "timestamp_ntz",
}
REJECTED_LINK_COLUMNS = {**REJECTED_PAGE_COLUMNS, "page_no": "int", "link_no": "int"}
_RUN_COLUMNS = {"run_id": "bigint", "listings_collected": "bigint"}


def split_by_status(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and rejected DataFrames."""
    return df.filter(F.col("status") == ACCEPTED), df.filter(
        F.col("status") != ACCEPTED
    )


def extracted_pages(warehouse: Warehouse) -> Table:
    """Return the extraction results table, with one row per product page.

    Listings are in the `status=accepted` partition; other rows are partitioned by rejection reason.
    """
    columns = {"fetch_id": "bigint", "run_id": "bigint", "status": "string", **LISTING}
    return warehouse.table(
        "extracted_pages", columns, partition_by=["status"], gather_partitions=False
    )


def extract_listings(
    product_pages: DataFrame,
    warehouse: Warehouse,
    layout: ProductLayout = PRODUCT_LAYOUT,
) -> Report:
    """Store extracted listings and quarantine rejected pages in a single write."""
    written_df = extracted_pages(warehouse).replace(
        pages_to_listings(product_pages, layout)
    )
    is_accepted = F.col("status") == ACCEPTED
    counts = written_df.agg(F.count_if(is_accepted), F.count_if(~is_accepted)).first()
    return dict(zip(("listings", "rejected_pages"), counts))


def _finished_runs_table(warehouse: Warehouse) -> Table:
    """Return the table of fully staged runs and their page and layout checksums at staging time."""
    columns = dict.fromkeys(("run_id", "pages", "layout"), "bigint")
    return warehouse.table("logs/staged_runs", columns)


def _compute_run_checksums(
    list_pages: DataFrame, product_pages: DataFrame, layout: ShopLayout
) -> DataFrame:
    page_hashes_df = list_pages.select(
        "run_id", F.xxhash64("list_id").alias("page")
    ).union(product_pages.select("run_id", F.xxhash64("fetch_id", "fetched_at")))
    layout_checksum = F.lit(zlib.crc32(repr(layout).encode())).alias("layout")
    return page_hashes_df.groupBy("run_id").agg(
        F.bit_xor("page").alias("pages"), layout_checksum
    )


def crawl_to_staging(
    list_pages: DataFrame,
    product_pages: DataFrame,
    warehouse: Warehouse,
    layout: ShopLayout = SHOP_LAYOUT,
) -> Report:
    """Join each run's links to their pages, stage the listings and add new URLs to the snapshot.

    A finished run is reprocessed only if it has new pages or the layout has changed. All writes
    are idempotent, so an interrupted job can safely be rerun.
    """
    finished_runs_table = _finished_runs_table(warehouse)
    run_counts_table = warehouse.table(RUNS_REPORT, _RUN_COLUMNS)
    runs_df = _compute_run_checksums(list_pages, product_pages, layout)
    if finished_runs_table.exists():
        runs_df = materialize(runs_df.subtract(finished_runs_table.read()))
        # The lower bound enables file skipping for earlier runs.
        is_recent = F.col("run_id") >= runs_df.agg(F.min("run_id")).first()[0]
        list_pages, product_pages = (
            pages_df.filter(is_recent).join(runs_df, "run_id", "left_semi")
            for pages_df in (list_pages, product_pages)
        )
    joined_df = crawl.join_links_to_listings(
        parse_list_pages(list_pages, layout.lists),
        pages_to_listings(product_pages, layout.products),
    )
    links_df = crawl.get_visited_links(materialize(joined_df))
    accepted_df, rejected_df = split_by_status(links_df)

    def stage_listings() -> Report:
        pending_df = accepted_df.join(warehouse.staging.read(), LINK_KEY, "left_anti")
        batch_df = assign_next_batch_ids(pending_df, warehouse, LINK_KEY)
        return {"staged_rows": warehouse.staging.append(batch_df).count()}

    def quarantine_links() -> Report:
        table = warehouse.table(LINK_QUARANTINE, REJECTED_LINK_COLUMNS)
        appended_df = table.append(
            rejected_df.join(table.read(), LINK_KEY, "left_anti")
        )
        return {"rejected_links": appended_df.count()}

    def update_snapshot() -> Report:
        return add_to_snapshot(
            accepted_df.withColumnRenamed("run_id", "snapshot_id"), warehouse
        )

    def upsert_run_counts() -> Report:
        counts_df = crawl.listings_per_run(list_pages, accepted_df)
        unchanged_df = run_counts_table.read().join(counts_df, "run_id", "left_anti")
        return {
            "runs": run_counts_table.replace(
                unchanged_df.unionByName(counts_df)
            ).count()
        }

    reports = run_concurrently(
        warehouse.spark,
        stage_listings,
        quarantine_links,
        update_snapshot,
        upsert_run_counts,
    )
    finished_runs_table.append(runs_df)
    return {metric: value for report in reports for metric, value in report.items()}


def legacy_crawl_to_catalog(
    list_pages: DataFrame,
    product_pages: DataFrame,
    warehouse: Warehouse,
    pools: Pools,
    seed: int,
    now: datetime,
    layout: ShopLayout = SHOP_LAYOUT,
) -> Report:
    """Run the legacy crawl: insert new URLs directly into the catalog, then repair and export it.

    The snapshot is written before the catalog. A rerun doesn't treat books already in the catalog
    as new, so the reverse order could permanently omit them from the snapshot.
    """
    catalog_df = warehouse.catalog.read()
    new_pages_df = crawl.filter_new_pages(product_pages, catalog_df)
    listings_df = extract_legacy_listings(new_pages_df, layout.products)
    joined_df = materialize(
        crawl.join_links_to_listings(
            parse_list_pages(list_pages, layout.lists), listings_df
        )
    )
    accepted_df, _ = split_by_status(
        crawl.get_visited_links(crawl.mark_duplicate_links(joined_df))
    )
    new_books_df = warehouse.table(INSERTED_REPORT).replace(
        new_books(catalog_df, accepted_df, LINK_KEY, now)
    )

    report = add_to_snapshot(
        new_books_df.withColumnRenamed("run_id", "snapshot_id"), warehouse
    )
    report["inserted"] = warehouse.catalog.append(new_books_df).count()
    report |= repair_catalog(warehouse, pools, seed)
    return report | export_catalog(warehouse.catalog.read(), warehouse)


def write_crawl_log(
    runs_df: DataFrame, attempts_df: DataFrame, warehouse: Warehouse
) -> Report:
    """Overwrite the crawl log (one row per run) so that late-arriving attempts are included."""
    log_df = warehouse.table(CRAWL_LOG).replace(crawl_run_metrics(runs_df, attempts_df))
    return {"runs": log_df.count()}
