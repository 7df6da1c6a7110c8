"""Identity resolution for URLs and product keys that refer to the same book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import product_key
from shelfmart.functions.numbers import total
from shelfmart.functions.urls import url_slug
from shelfmart.operators.graph import group_linked_nodes
from shelfmart.operators.keyed import join_skewed
from shelfmart.sources.scratch import materialize


def resolve_product_identities(listings: DataFrame) -> DataFrame:
    """Group the slugs that refer to the same book.

    The catalog identifies books by URL and the warehouse by product key. A page move changes the
    URL and a reprint changes the key, so slugs that share a product key are grouped transitively.
    Products without a title or page count are too ambiguous to use for matching.
    """
    match_key = F.when(F.expr("title != '' AND page_count > 0"), product_key())
    slug_product_counts = materialize(
        listings.groupBy(url_slug().alias("slug"), match_key.alias("product"))
        .count()
        .filter("slug IS NOT NULL")
    )
    slugs = (
        slug_product_counts.groupBy("slug")
        .agg(total("count").alias("listings"))
        .join(
            group_linked_nodes(slug_product_counts, "slug", "product"), "slug", "left"
        )
        .withColumn("group_slug", F.coalesce("root", "slug"))
    )
    group_counts = slugs.groupBy("group_slug").agg(
        F.count("*").alias("group_slugs"), total("listings").alias("group_listings")
    )
    return join_skewed(slugs, group_counts, "group_slug").select(
        "slug", *group_counts.columns
    )
