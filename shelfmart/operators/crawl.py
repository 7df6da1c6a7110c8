"""Derives each crawl run's yield and stop page from its stored pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.extraction.fields import ACCEPTED
from shelfmart.extraction.links import explode_links
from shelfmart.functions.times import MONTH_KEY, month_columns
from shelfmart.operators.cleaning import default_value
from shelfmart.operators.keyed import last_per_key, join_skewed
from shelfmart.operators.ordered import slice_hot_keys, with_running_aggregates
from shelfmart.schemas import LISTING
from shelfmart.sources.scratch import materialize

LINK_KEY = ["run_id", "page_no", "link_no"]

_PAGE_ORDER = ["page_no", "list_id"]

_NON_EXTRACTED_FIELDS = (
    "category_1",
    "rating_count",
    "language",
    "url",
    "time_collect",
)


def join_links_to_listings(parsed_pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each link to the listing from the latest fetch of its URL in the same run.

    A link whose page isn't stored gets the status `page_missing`; a list page without links keeps
    one row with a null status. Pages are parsed before this join, so no HTML is shuffled.
    """
    latest = last_per_key(listings, ["run_id", "url"], ["fetch_id"])
    status = F.when(F.isnotnull("link_no"), F.coalesce("status", F.lit("page_missing")))
    links = explode_links(parsed_pages)
    return join_skewed(links, latest, ["run_id", "url"]).withColumn("status", status)


def filter_new_pages(product_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop pages whose URL is already in the catalog. Even a shuffle is cheaper than parsing them."""
    return join_skewed(
        product_pages, catalog.select("url").distinct(), "url", "left_anti"
    )


def mark_duplicate_links(joined_links: DataFrame) -> DataFrame:
    """Set the status to `repeated` for accepted links whose URL appeared earlier in the run."""
    position = F.struct("page_no", "link_no")
    first_seen = (
        joined_links.filter(F.col("status") == ACCEPTED)
        .groupBy("run_id", "url")
        .agg(F.min(position).alias("first_position"))
    )
    status = F.when(position > F.col("first_position"), "repeated").otherwise(
        F.col("status")
    )
    marked = join_skewed(joined_links, first_seen, ["run_id", "url"]).withColumn(
        "status", status
    )
    return marked.drop("first_position")


def _page_counts(joined_links: DataFrame) -> DataFrame:
    return joined_links.groupBy("run_id", "page_no", "list_id", "items_found").agg(
        F.count("link_no").alias("links_found"),
        F.count_if(F.col("status") == ACCEPTED).alias("listings_accepted"),
    )


def _filter_visited_pages(df: DataFrame, page_counts: DataFrame) -> DataFrame:
    stop_pages = materialize(
        page_counts.filter("items_found > 0 AND listings_accepted = 0")
        .groupBy("run_id")
        .agg(F.min(F.struct(*_PAGE_ORDER)).alias("stop_page"))
    )
    is_visited = F.isnull("stop_page") | (F.struct(*_PAGE_ORDER) <= F.col("stop_page"))
    return df.join(stop_pages, "run_id", "left").filter(is_visited)


def get_visited_links(joined_links: DataFrame) -> DataFrame:
    """Return links through each run's stop page: the first with items but no accepted listings."""
    links = joined_links.filter("link_no IS NOT NULL")
    return _filter_visited_pages(links, _page_counts(joined_links)).drop("stop_page")


def compute_page_yield(joined_links: DataFrame) -> DataFrame:
    """Count items, links and listings per list page through the stop page, with a running total."""
    counts = _page_counts(joined_links)
    pages = slice_hot_keys(_filter_visited_pages(counts, counts), "run_id", _PAGE_ORDER)
    return with_running_aggregates(
        pages,
        "run_id",
        _PAGE_ORDER,
        inclusive=True,
        running_total=(F.sum, "listings_accepted"),
    ).select(
        "list_id",
        "run_id",
        "page_no",
        "items_found",
        "links_found",
        "listings_accepted",
        "running_total",
        F.struct(*_PAGE_ORDER).eqNullSafe(F.col("stop_page")).alias("is_stop_page"),
    )


def listings_per_run(list_pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the listings collected by each run that has list pages, including zero counts."""
    # Rebalance first: aggregating directly on the stop-page join would prevent skew splitting.
    run_ids = listings.select("run_id").hint("rebalance")
    counts = run_ids.groupBy("run_id").agg(F.count("*").alias("listings_collected"))
    return (
        list_pages.select("run_id").distinct().join(counts, "run_id", "left").fillna(0)
    )


def find_unseen_urls(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct URLs missing from the catalog, with their link count and first-seen time."""
    return (
        links.groupBy("url")
        .agg(
            F.count("*").alias("times_listed"),
            F.min("fetched_at").alias("first_listed_at"),
        )
        .join(catalog.select("url").distinct(), "url", "left_anti")
    )


def compute_extraction_coverage(listings: DataFrame) -> DataFrame:
    """Return the monthly fraction of accepted pages from which each field was extracted.

    A missing field never causes a page to be rejected, so a drop in coverage is the only sign
    that the shop's markup has changed.
    """
    fields = [name for name in LISTING if name not in _NON_EXTRACTED_FIELDS]
    field_counts = [
        F.count_if(F.col(name) != default_value(name)).alias(name) for name in fields
    ]
    return (
        listings.filter(F.col("status") == ACCEPTED)
        .withColumns(month_columns())
        .groupBy(*MONTH_KEY)
        .agg(F.count("*").alias("pages"), *field_counts)
        .unpivot([*MONTH_KEY, "pages"], fields, "field_name", "pages_with_field")
        .withColumn("coverage", F.expr("pages_with_field / pages"))
    )
