"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.numbers import total
from shelfmart.functions.text import coalesce_empty, trim_to_null
from shelfmart.functions.times import MONTH_KEY, month_columns
from shelfmart.functions.urls import url_slug
from shelfmart.operators.cleaning import with_effective_price

SUMMARY_COLUMNS = {
    "batch_id": "bigint",
    "collect_year": "int",
    "collect_month": "int",
    "category_1": "string",
    "listings": "bigint",
    "books": "binary",
    "authors": "binary",
}

IS_SUMMARIZED = "time_collect IS NOT NULL AND category_1 IS NOT NULL"

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def distinct_summaries(listings: DataFrame) -> DataFrame:
    """Count listings and build book and author HLL sketches per batch, month and top category."""
    return (
        listings.filter(IS_SUMMARIZED)
        .withColumns(month_columns())
        .groupBy("batch_id", *MONTH_KEY, "category_1")
        .agg(
            F.count("*").alias("listings"),
            F.hll_sketch_agg(url_slug(), _REGISTER_BITS).alias("books"),
            F.hll_sketch_agg(trim_to_null("author"), _REGISTER_BITS).alias("authors"),
        )
    )


def approx_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct books and authors by month and category, by month, by year and overall."""
    return summaries.rollup(*MONTH_KEY, "category_1").agg(
        total("listings").alias("listings"),
        F.hll_sketch_estimate(F.hll_union_agg("books")).alias("approx_books"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
    )


def approx_price_quantiles(listings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate price quantiles per year and category, each within `rank_error` of its true rank."""
    quantiles = F.percentile_approx(
        "price", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        with_effective_price(listings)
        .filter("time_collect IS NOT NULL AND price > 0")
        .withColumns(month_columns())
        .groupBy("collect_year", coalesce_empty("category_2").alias("category"))
        .agg(
            F.count("*").alias("listings"),
            F.min("price").alias("min_price"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
            F.max("price").alias("max_price"),
        )
    )


def approx_heavy_hitters(listings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all books and authors in at least `min_share` of listings, and none below half that.

    A frequent-items sketch that tracks k values undercounts by at most 4 / k of the rows. k is
    chosen to keep this error under 0.25 * `min_share`, and the threshold is 0.75 * `min_share`.
    """
    max_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    items = listings.select(
        url_slug().alias("book"), trim_to_null("author").alias("author")
    )
    item_cols = items.columns
    partial_sketches = items.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        F.count("*").alias("listings"),
        *[
            F.expr(f"approx_top_k_accumulate({col}, {max_tracked}) AS {col}")
            for col in item_cols
        ],
    )
    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})"
    )
    return (
        partial_sketches.unpivot("listings", item_cols, "kind", "sketch")
        .groupBy("kind")
        .agg(
            total("listings").alias("total_listings"), frequent_items.alias("frequent")
        )
        .select(
            "kind",
            F.inline("frequent").alias("label", "approx_listings"),
            "total_listings",
        )
        .filter(F.isnotnull("label"))
        .filter(F.col("approx_listings") >= F.col("total_listings") * min_share * 0.75)
    )
