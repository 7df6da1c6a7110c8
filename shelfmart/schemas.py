"""Input table schemas, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

PRICE = "decimal(15,2)"
REVENUE = "decimal(38,2)"

# One snapshot of a product page. Prices are in VND, weights in kilograms, and timestamps in the
# shop's local time.
LISTING = {
    "title": "string",
    "author": "string",
    "publisher": "string",
    "supplier": "string",
    "category_1": "string",
    "category_2": "string",
    "category_3": "string",
    "original_price": PRICE,
    "discount_price": PRICE,
    "discount_percent": "decimal(7,2)",
    "rating": "decimal(5,2)",
    "rating_count": "int",
    "sold_count": "string",
    "sold_count_numeric": "bigint",
    "publish_year": "int",
    "language": "string",
    "page_count": "int",
    "weight": "decimal(10,3)",
    "dimensions": "string",
    "url": "string",
    "url_img": "string",
    "time_collect": "timestamp_ntz",
}

# Read feeds as strings first so that one malformed value doesn't invalidate the whole record.
LISTING_AS_TEXT = dict.fromkeys(LISTING, "string")

STAGING = {"ingest_seq": "bigint", "batch_id": "bigint", **LISTING}

CATALOG = {
    "id_book": "bigint",
    **LISTING,
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

INPUT_TABLES: Mapping[str, Columns] = {
    "staging_books": STAGING,
    "catalog_books": CATALOG,
    "stored_authors": {"author_id": "bigint", "author_name": "string"},
    "csv_lines": {
        "line_id": "bigint",
        "file_id": "bigint",
        "line_no": "int",
        "line_text": "string",
    },
    "json_snapshots": {
        "snapshot_id": "bigint",
        "saved_at": "timestamp_ntz",
        "json_text": "string",
    },
    "crawl_runs": {
        "run_id": "bigint",
        "launched_at": "timestamp_ntz",
        "category_crawled": "string",
        "max_pages": "int",
        "books_per_page": "int",
    },
    "list_pages": {
        "list_id": "bigint",
        "run_id": "bigint",
        "page_no": "int",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "product_pages": {
        "fetch_id": "bigint",
        "run_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "crawl_attempts": {
        "attempt_id": "bigint",
        "run_id": "bigint",
        "page_no": "int",
        "url": "string",
        "attempted_at": "timestamp_ntz",
        "elapsed_ms": "int",
        "outcome": "string",
        "error_message": "string",
    },
    "backlist_books": {
        "backlist_id": "bigint",
        "title": "string",
        "author": "string",
        "publisher": "string",
        "publish_year": "int",
        "page_count": "int",
    },
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
    "fill_pools": {"field_name": "string", "fill_value": "string"},
    "saved_searches": {
        "search_id": "bigint",
        "keyword": "string",
        "category": "string",
        "min_price": PRICE,
        "max_price": PRICE,
        "min_rating": "decimal(5,2)",
    },
}


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def listing_columns(*names: str) -> Columns:
    """Return the subset of the listing schema for the given columns."""
    return {name: LISTING[name] for name in names}
