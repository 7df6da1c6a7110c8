"""Catalog backfill and duplicate detection. Books are identified by their URL slug."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.text import is_blank, true_condition_names
from shelfmart.functions.urls import has_slug, url_slug
from shelfmart.operators.history import observations
from shelfmart.operators.keyed import join_skewed
from shelfmart.schemas import LISTING

# Fields that a product page sometimes omits even though the book has a value.
BACKFILLED_FIELDS = (
    "author",
    "publisher",
    "supplier",
    "category_2",
    "rating",
    "publish_year",
    "page_count",
    "weight",
    "dimensions",
)


def _has_value(field: str) -> Column:
    if LISTING[field] == "string":
        return ~is_blank(field)
    return F.coalesce(F.col(field) > 0, F.lit(False))


def _get_latest_field_values(listings: DataFrame) -> DataFrame:
    """Return a `seen` struct per `slug` with each field's latest known value (the max on ties)."""

    def get_latest_value(field: str) -> Column:
        return F.max(F.when(_has_value(field), F.struct("time_collect", field)))[
            field
        ].alias(field)

    # Values rarely change, so deduplicating first leaves few rows for the sort-based aggregation.
    variants = (
        observations(listings, *BACKFILLED_FIELDS)
        .groupBy("slug", *BACKFILLED_FIELDS)
        .agg(F.max("time_collect").alias("time_collect"))
    )
    return variants.groupBy("slug").agg(
        F.struct(*map(get_latest_value, BACKFILLED_FIELDS)).alias("seen")
    )


def backfill_catalog(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Backfill missing fields from each book's other listings and list them in `backfilled_fields`.

    Only observed values are used, so a field absent from every listing stays missing. Imputed
    values are also replaced when an observed value exists, and are removed from `imputed_fields`.
    """
    has_imputed_fields = "imputed_fields" in catalog.columns

    def should_backfill(field: str) -> Column:
        is_imputed = (
            F.array_contains("imputed_fields", field)
            if has_imputed_fields
            else F.lit(False)
        )
        return F.isnotnull(f"seen.{field}") & (~_has_value(field) | is_imputed)

    backfill_conditions = {field: should_backfill(field) for field in BACKFILLED_FIELDS}
    updates = {
        field: F.when(condition, F.col(f"seen.{field}")).otherwise(F.col(field))
        for field, condition in backfill_conditions.items()
    }
    updates["backfilled_fields"] = true_condition_names(backfill_conditions)
    if has_imputed_fields:
        updates["imputed_fields"] = F.array_except(
            "imputed_fields", updates["backfilled_fields"]
        )
    books = join_skewed(
        catalog.withColumn("slug", url_slug()),
        _get_latest_field_values(listings),
        "slug",
    )
    return books.withColumns(updates).drop("slug", "seen")


def find_catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Return books that share a URL slug, with `kept_id` identifying the record to keep.

    Loaders compare full URLs, so the same page with a different query string is stored again. The
    most recently collected record is kept, with ties broken by lowest `id_book` (first stored).
    """
    books = catalog.filter(has_slug()).select(
        "id_book", url_slug().alias("slug"), "url", "time_collect"
    )
    recency_key = F.struct("time_collect", F.bitwise_not("id_book"))
    slug_groups = books.groupBy("slug").agg(
        F.max_by("id_book", recency_key).alias("kept_id"), F.count("*").alias("copies")
    )
    duplicates = join_skewed(books, slug_groups.filter("copies > 1"), "slug", "inner")
    return duplicates.select(*books.columns, "kept_id", "copies")
