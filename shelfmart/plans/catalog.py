"""Queries that load, repair, summarise, search and export the catalog."""

import os
import zlib

from pyspark.sql import DataFrame, SparkSession

from shelfmart.jobs import catalog as catalog_jobs
from shelfmart.jobs import exports
from shelfmart.operators import catalog_stats as stats
from shelfmart.operators import cleaning, editions, merging, search, upkeep
from shelfmart.operators.imputation import Pools
from shelfmart.operators.keyed import union_with_label
from shelfmart.plans import AS_OF, SEED
from shelfmart.schemas import CATALOG, LISTING
from shelfmart.sources.database import Database
from shelfmart.sources.inputs import read_for_parsing, read_input
from shelfmart.warehouse import Warehouse

_BOOK = [*LISTING, "created_at", "updated_at"]


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "catalog_books")


def _read_books_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    books = read_for_parsing(spark, data_dir, "catalog_books")
    return books, read_input(spark, data_dir, "saved_searches")


def json_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert books with new URLs from the JSON files and return the updated catalog."""
    warehouse = Warehouse.in_scratch(spark).starting_from(data_dir)
    files = read_for_parsing(spark, data_dir, "json_snapshots")
    catalog_jobs.json_catalog_load(files, warehouse, AS_OF)
    catalog = warehouse.catalog.read()
    return catalog.selectExpr("id_book", "snapshot_id IS NOT NULL AS is_new", *_BOOK)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog plus the first staged listing for each new URL."""
    listings = read_input(spark, data_dir, "staging_books")
    return merging.insert_if_absent(_read_catalog(spark, data_dir), listings, AS_OF)


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged listing for each URL and return the updated catalog."""
    warehouse = Warehouse.in_scratch(spark).starting_from(data_dir)
    catalog_jobs.catalog_upsert(
        read_input(spark, data_dir, "staging_books"), warehouse, AS_OF
    )
    previous_id_expr = "IF(merge_action = 'inserted', NULL, id_book) AS previous_id"
    return warehouse.catalog.read().selectExpr(
        "id_book", previous_id_expr, "merge_action", *_BOOK
    )


def find_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete books and their missing fields."""
    incomplete = cleaning.find_incomplete(_read_catalog(spark, data_dir))
    return incomplete.select("id_book", "title", "url", "missing_fields")


def repair_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in incomplete books using a fixed seed and return the catalog."""
    warehouse = Warehouse.in_scratch(spark).starting_from(data_dir)
    pools = Pools.of(read_input(spark, data_dir, "fill_pools"))
    catalog_jobs.repair_catalog(warehouse, pools, SEED)
    return warehouse.catalog.read().select("id_book", *LISTING, "imputed_fields")


def backfill_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each book's missing fields from staged listings with the same URL slug."""
    listings = read_input(spark, data_dir, "staging_books")
    backfilled = upkeep.backfill_catalog(_read_catalog(spark, data_dir), listings)
    return backfilled.select("id_book", *upkeep.BACKFILLED_FIELDS, "backfilled_fields")


def catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog records that share a URL slug, with the ID of the record to keep."""
    return upkeep.find_catalog_duplicates(_read_catalog(spark, data_dir))


def with_effective_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's effective price after any discount."""
    priced_books = cleaning.with_effective_price(_read_catalog(spark, data_dir))
    return priced_books.select("id_book", "original_price", "discount_price", "price")


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's size, completeness, mean price, and top categories and publishers."""
    return stats.catalog_stats(_read_catalog(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book count, mean price and mean rating per top-level category."""
    return stats.category_stats(_read_catalog(spark, data_dir))


def publisher_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 publishers by book count, with their mean price."""
    return stats.publisher_stats(_read_catalog(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest top-level categories by book count."""
    return stats.top_categories(_read_catalog(spark, data_dir))


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five publishers by book count."""
    return stats.top_publishers(_read_catalog(spark, data_dir))


def search_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 books for each saved search, using SQL LIKE matching."""
    return search.run_searches(*_read_books_and_searches(spark, data_dir), search.LIKE)


def search_books_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 books for each saved search, ignoring case and accents."""
    return search.run_searches_with_counts(
        *_read_books_and_searches(spark, data_dir), search.FOLDED
    ).select(
        "search_id", "result_no", "id_book", "title", "price", "rating", "total_hits"
    )


def match_book_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each book to its work, grouping editions, reprints and boxed sets."""
    return editions.match_book_editions(
        read_for_parsing(spark, data_dir, "catalog_books")
    )


def match_backlist_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backlist offer with its matching catalog work, if any."""
    tables = [
        read_for_parsing(spark, data_dir, n)
        for n in ("catalog_books", "backlist_books")
    ]
    return editions.match_backlist_offers(*tables)


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to JSON and CSV, then read both exports back."""
    warehouse = Warehouse.in_scratch(spark)
    exports.export_catalog(_read_catalog(spark, data_dir), warehouse)
    exported = {
        name: table.read() for name, table in exports.catalog_exports(warehouse).items()
    }
    return union_with_label("file_format", **exported)


def export_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog report and return the manifest of its three datasets and book coverage."""
    warehouse = Warehouse.in_scratch(spark)
    report = exports.export_catalog_report(
        _read_catalog(spark, data_dir), warehouse, AS_OF
    )
    return exports.Bundle(spark, report["location"]).manifest.read()


def database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the catalog to the session's database (one table per data_dir) and read it back."""
    database = Database.from_session(spark)
    table_name = f"catalog_copy_{zlib.crc32(os.fsencode(data_dir))}"
    exports.jdbc_copy(_read_catalog(spark, data_dir), database, table_name)
    return database.read_table(spark, table_name, CATALOG, split_by="id_book")
