"""Merge listings by URL. URLs must match exactly, including the query string."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.times import wall_clock
from shelfmart.operators.keyed import (
    first_per_key,
    last_per_key,
    join_skewed,
    split_by_bloom_filter,
)
from shelfmart.operators.ordered import assign_surrogate_keys
from shelfmart.schemas import LISTING
from shelfmart.sources.scratch import materialize

APPENDED = "appended"


def _exclude_known_urls(deduplicated: DataFrame, existing: DataFrame) -> DataFrame:
    return deduplicated.join(existing.select("url").distinct(), "url", "left_anti")


def to_catalog_rows(
    listings: DataFrame, catalog: DataFrame, order: Sequence[str], now: datetime
) -> DataFrame:
    """Add audit timestamps and surrogate keys that continue the catalog's sequence in `order`."""
    timestamped = listings.withColumns(
        {"created_at": wall_clock(now), "updated_at": wall_clock(now)}
    )
    return assign_surrogate_keys(timestamped, catalog, order, "id_book")


def new_books(
    catalog: DataFrame, batch: DataFrame, order: Sequence[str], now: datetime
) -> DataFrame:
    """Return the first row by `order` per URL not in the catalog. Null is dropped; '' is kept."""
    deduplicated = first_per_key(batch.filter("url IS NOT NULL"), ["url"], order)
    return to_catalog_rows(
        _exclude_known_urls(deduplicated, catalog), catalog, order, now
    )


def find_new_staged_books(
    catalog: DataFrame, listings: DataFrame, now: datetime
) -> DataFrame:
    """Return the equivalent of `new_books` for staged listings, using ingestion order.

    Staging holds many rows per URL. Deduplication shuffles only URLs and sequence numbers, and a
    Bloom filter prunes the listings before they are joined back. The catalog is semi-joined against
    the staged URLs first, so Spark can broadcast a small batch's URLs and avoid shuffling the
    catalog.
    """
    staged_urls = materialize(
        listings.filter("url IS NOT NULL")
        .groupBy("url")
        .agg(F.expr("min(ingest_seq) ingest_seq"))
    )
    new_urls = _exclude_known_urls(
        staged_urls, catalog.join(staged_urls, "url", "left_semi")
    )
    books = materialize(
        to_catalog_rows(new_urls.select("ingest_seq"), catalog, ["ingest_seq"], now)
    )
    candidates, _ = split_by_bloom_filter(
        listings, "ingest_seq", books.select("ingest_seq")
    )
    return candidates.join(books, "ingest_seq")


def insert_if_absent(
    catalog: DataFrame, listings: DataFrame, now: datetime
) -> DataFrame:
    """Return the catalog plus the rows from `find_new_staged_books`. Existing rows never change."""
    new_rows = find_new_staged_books(catalog, listings, now)
    return catalog.unionByName(new_rows, allowMissingColumns=True).select(
        *catalog.columns
    )


def upsert_catalog(catalog: DataFrame, listings: DataFrame, now: datetime) -> DataFrame:
    """Upsert the latest listing per URL into the catalog and add `merge_action` to every row.

    A book is `updated` if the listing is strictly newer, `inserted` if its URL is new, and
    otherwise `kept`.
    """
    valid_listings = listings.filter("url != '' AND time_collect IS NOT NULL").select(
        "ingest_seq", *LISTING
    )
    latest = materialize(
        last_per_key(valid_listings, ["url"], ["time_collect", "ingest_seq"])
    )

    is_stale = F.expr(
        "news IS NOT NULL AND coalesce(time_collect < news.time_collect, true)"
    )
    updates = {name: F.expr(f"IF(is_stale, news.{name}, {name})") for name in LISTING}
    updates["updated_at"] = F.coalesce(
        F.when(F.col("is_stale"), wall_clock(now)), "updated_at"
    )
    updates["merge_action"] = F.expr("IF(is_stale, 'updated', 'kept')")
    updated_catalog = (
        catalog.join(
            latest.select("url", F.struct(*LISTING).alias("news")), "url", "left"
        )
        .withColumn("is_stale", is_stale)
        .withColumns(updates)
        .drop("news", "is_stale")
    )
    new_rows = to_catalog_rows(
        _exclude_known_urls(latest, catalog), catalog, ["ingest_seq"], now
    )
    inserted = new_rows.withColumn("merge_action", F.lit("inserted"))
    return updated_catalog.unionByName(inserted, allowMissingColumns=True).select(
        *updated_catalog.columns
    )


def find_snapshot_additions(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records to add to a snapshot when merging files in `snapshot_id` order.

    For each new URL, take all records from the earliest file that contains it. Unlike in the
    catalog, duplicates within a file are preserved. URLs are compared with null-safe equality.
    """
    url_key = F.struct("url")
    earliest_snapshots = (
        records.groupBy(url_key.alias("url_key"))
        .agg(F.min("snapshot_id").alias("snapshot_id"))
        .join(
            existing.select(url_key.alias("url_key")).distinct(), "url_key", "left_anti"
        )
    )
    keyed = records.withColumn("url_key", url_key)
    return join_skewed(
        keyed, earliest_snapshots, ["url_key", "snapshot_id"], "left_semi"
    ).drop("url_key")


def with_append_outcome(
    records: DataFrame, existing: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add the outcome of appending each record, in `order`, under a unique constraint on URL.

    The `outcome` is `duplicate_stored`, `duplicate_in_feed` or `appended`. A null URL is never a
    duplicate.
    """
    sort_key = F.struct(*order)
    new_urls = (
        records.groupBy("url")
        .agg(F.min(sort_key).alias("first_position"))
        .join(existing.select("url").distinct(), "url", "left_anti")
    )
    outcome = (
        F.when(F.isnull("url") | (sort_key == F.col("first_position")), APPENDED)
        .when(F.isnull("first_position"), "duplicate_stored")
        .otherwise("duplicate_in_feed")
    )
    return join_skewed(records, new_urls, "url").select(
        *records.columns, outcome.alias("outcome")
    )
