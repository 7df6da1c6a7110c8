"""Extract product links from stored list pages."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.extraction.elements import find_elements
from shelfmart.extraction.layouts import LIST_LAYOUT, ListLayout
from shelfmart.functions.text import contains_ignore_case
from shelfmart.functions.urls import join_url, without_dot_segments


def parse_list_pages(pages: DataFrame, layout: ListLayout = LIST_LAYOUT) -> DataFrame:
    """Replace each page's `html` and `url` with `items_found` and a `links` array.

    Each link is the item's first anchor, resolved to an absolute URL. Items whose first anchor is
    missing, empty or excluded yield no link; there is no fallback to later anchors.
    """
    item_selector = replace(layout.item, inner="a", attributes=("href",), text=False)
    trimmed_hrefs = F.transform(
        "items.href", lambda href: F.regexp_replace(href, r"(?U)^\s+|\s+\z", "")
    )
    non_empty_hrefs = F.filter(trimmed_hrefs, lambda href: href != "")
    absolute_urls = F.transform(
        non_empty_hrefs, lambda href: join_url(F.col("url"), href)
    )
    links = F.transform(absolute_urls, without_dot_segments)
    if layout.excluded_word:
        links = F.filter(
            links, lambda link: ~contains_ignore_case(link, layout.excluded_word)
        )
    return (
        find_elements(pages, {"items": item_selector})
        .withColumns({"items_found": F.size("items").cast("bigint"), "links": links})
        .drop("url", "items")
    )


def explode_links(parsed_pages: DataFrame) -> DataFrame:
    """Explode `links` into a 1-based `link_no` and `url`, both null for pages without links."""
    return (
        parsed_pages.select("*", F.posexplode_outer("links").alias("link_no", "url"))
        .withColumn("link_no", F.col("link_no") + 1)
        .drop("links")
    )


def extract_product_links(
    pages: DataFrame, layout: ListLayout = LIST_LAYOUT
) -> DataFrame:
    """Return one row per product link, including duplicates, with its page's other columns."""
    links = explode_links(parse_list_pages(pages, layout))
    return links.filter("link_no IS NOT NULL").drop("items_found")
