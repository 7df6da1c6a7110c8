"""DuckDB SQL definitions of the catalog queries."""

import string

from shelfmart.operators.upkeep import BACKFILLED_FIELDS
from shelfmart.plans.feeds_sql import WITH_RECORDS
from shelfmart.plans.shared_sql import EFFECTIVE_PRICE, URL_SLUG, folded
from shelfmart.schemas import LISTING

_FIELDS = ", ".join(LISTING)
_NOW = "TIMESTAMP '2026-01-01 00:00:00'"
_MAX_ID = "(SELECT greatest(max(id_book), 0) FROM catalog_books)"

JSON_CATALOG_LOAD = f"""{WITH_RECORDS}, firsts AS (
    SELECT * FROM records ANTI JOIN catalog_books USING (url) WHERE has_url
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY snapshot_id, record_no) = 1
)
SELECT id_book, false AS is_new, {_FIELDS}, created_at, updated_at FROM catalog_books
UNION ALL
SELECT {_MAX_ID} + row_number() OVER (ORDER BY snapshot_id, record_no), true, {_FIELDS},
    {_NOW}, {_NOW}
FROM firsts
"""

FIRST_UNKNOWN_LISTINGS = f"""
SELECT ingest_seq, {_MAX_ID} + row_number() OVER (ORDER BY ingest_seq) AS id_book, {_FIELDS}
FROM (
    SELECT * FROM staging_books ANTI JOIN catalog_books USING (url) WHERE url IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY url)
)
"""

INSERT_IF_ABSENT = f"""
SELECT * FROM catalog_books
UNION ALL SELECT id_book, {_FIELDS}, {_NOW}, {_NOW} FROM ({FIRST_UNKNOWN_LISTINGS})
"""

CATALOG_UPSERT = f"""
WITH newest AS (
    SELECT * FROM staging_books WHERE url <> '' AND time_collect IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY time_collect DESC, ingest_seq DESC) = 1
), updated AS (
    SELECT c.id_book, c.created_at, n.* FROM catalog_books c JOIN newest n ON n.url = c.url
    WHERE c.time_collect IS NULL OR c.time_collect < n.time_collect
)
SELECT id_book, id_book AS previous_id, 'kept' AS merge_action, {_FIELDS}, created_at, updated_at
FROM catalog_books ANTI JOIN updated USING (id_book)
UNION ALL SELECT id_book, id_book, 'updated', {_FIELDS}, created_at, {_NOW} FROM updated
UNION ALL
SELECT {_MAX_ID} + row_number() OVER (ORDER BY ingest_seq), NULL, 'inserted', {_FIELDS},
    {_NOW}, {_NOW}
FROM newest ANTI JOIN catalog_books USING (url)
"""

FIND_INCOMPLETE = """
SELECT id_book, title, url, list_filter([
    CASE WHEN publisher = '' THEN 'publisher' END, CASE WHEN supplier = '' THEN 'supplier' END,
    CASE WHEN category_2 = '' THEN 'category_2' END,
    CASE WHEN publish_year = 0 THEN 'publish_year' END,
    CASE WHEN page_count = 0 THEN 'page_count' END, CASE WHEN weight = 0 THEN 'weight' END,
    CASE WHEN rating = 0 THEN 'rating' END
], lambda field: field IS NOT NULL) AS missing_fields
FROM catalog_books
WHERE '' IN (publisher, supplier, category_2) OR 0 IN (publish_year, page_count, weight, rating)
"""


def _last_known_value_sql(field: str) -> str:
    """Build a subquery for the last known value of a book's missing field among its listings."""
    has_value = "trim({}, ' ') <> ''" if LISTING[field] == "string" else "{} > 0"
    return f"""(
        SELECT s.{field} FROM seen s
        WHERE s.slug = b.slug AND {has_value.format(f"s.{field}")}
            AND ({has_value.format(f"b.{field}")}) IS NOT TRUE
        ORDER BY s.time_collect DESC, s.{field} DESC LIMIT 1
    ) AS seen_{field}"""


BACKFILL_CATALOG = f"""
WITH seen AS (SELECT *, {URL_SLUG} AS slug FROM staging_books WHERE time_collect IS NOT NULL)
SELECT id_book,
    {", ".join(f"coalesce(seen_{name}, {name}) AS {name}" for name in BACKFILLED_FIELDS)},
    list_filter(
        [{", ".join(f"if(seen_{name} IS NULL, '', '{name}')" for name in BACKFILLED_FIELDS)}],
        lambda field: field <> ''
    ) AS backfilled_fields
FROM (
    SELECT *, {", ".join(map(_last_known_value_sql, BACKFILLED_FIELDS))}
    FROM (SELECT *, {URL_SLUG} AS slug FROM catalog_books) b
)
"""

CATALOG_DUPLICATES = f"""
SELECT id_book, slug, url, time_collect,
    first_value(id_book) OVER (PARTITION BY slug ORDER BY time_collect DESC NULLS LAST, id_book)
        AS kept_id,
    count(*) OVER (PARTITION BY slug) AS copies
FROM (SELECT *, {URL_SLUG} AS slug FROM catalog_books)
WHERE slug IS NOT NULL QUALIFY copies > 1
"""

WITH_EFFECTIVE_PRICE = f"""
SELECT id_book, original_price, discount_price, {EFFECTIVE_PRICE} AS price FROM catalog_books
"""

CATEGORY_STATS = f"""
SELECT category_1, count(*) AS total_books, avg({EFFECTIVE_PRICE})::DOUBLE AS avg_price,
    avg(rating)::DOUBLE AS avg_rating
FROM catalog_books WHERE category_1 <> '' GROUP BY ALL
"""

PUBLISHER_STATS = f"""
SELECT publisher, row_number() OVER (ORDER BY count(*) DESC, publisher)::INT AS rank_no,
    count(*) AS total_books, avg({EFFECTIVE_PRICE})::DOUBLE AS avg_price
FROM catalog_books WHERE publisher <> '' GROUP BY publisher QUALIFY rank_no <= 20
"""

TOP_PUBLISHERS = (
    f"SELECT * EXCLUDE (avg_price) FROM ({PUBLISHER_STATS}) WHERE rank_no <= 5"
)

TOP_CATEGORIES = f"""
SELECT category_1, row_number() OVER (ORDER BY total_books DESC, category_1)::INT AS rank_no,
    total_books
FROM ({CATEGORY_STATS}) QUALIFY rank_no <= 5
"""

CATALOG_STATS = f"""
WITH categories AS ({TOP_CATEGORIES}), publishers AS ({TOP_PUBLISHERS})
SELECT count(*) AS total_books, count(*) FILTER (priced) AS books_with_price,
    count(*) FILTER (author <> '') AS books_with_author,
    count(*) FILTER (publisher <> '') AS books_with_publisher,
    coalesce(round_even(avg({EFFECTIVE_PRICE}) FILTER (priced), 0), 0)::BIGINT AS average_price,
    ARRAY(SELECT category_1 FROM categories ORDER BY rank_no) AS top_categories,
    ARRAY(SELECT total_books FROM categories ORDER BY rank_no) AS top_category_counts,
    ARRAY(SELECT publisher FROM publishers ORDER BY rank_no) AS top_publishers,
    ARRAY(SELECT total_books FROM publishers ORDER BY rank_no) AS top_publisher_counts
FROM (SELECT *, original_price > 0 OR discount_price > 0 AS priced FROM catalog_books)
"""


def _like_sql(text: str, term: str) -> str:
    case_map = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    return f"translate({text}, {case_map}) LIKE '%' || translate({term}, {case_map}) || '%'"


def _contains_folded_sql(text: str, term: str) -> str:
    return f"contains({folded(text)}, {folded(term)})"


def _search_results_sql(match_fn, min_price_filter: str, max_price_filter: str) -> str:
    keyword_filter = " OR ".join(
        match_fn(col, "keyword") for col in ("title", "author", "publisher")
    )
    return f"""
    SELECT *, count(*) OVER (PARTITION BY search_id) AS total_hits,
        row_number() OVER (
            PARTITION BY search_id
            ORDER BY rating DESC NULLS LAST, price NULLS FIRST, url NULLS FIRST, id_book
        )::INT AS result_no
    FROM saved_searches JOIN (SELECT *, {EFFECTIVE_PRICE} AS price FROM catalog_books)
        ON (coalesce(keyword, '') = '' OR {keyword_filter})
        AND (coalesce(category, '') = '' OR {match_fn("category_1", "category")})
        AND (coalesce(min_price, 0) <= 0 OR {min_price_filter})
        AND (coalesce(max_price, 999999999) >= 999999999 OR {max_price_filter})
        AND (coalesce(min_rating, 0) <= 0 OR rating >= min_rating)
    QUALIFY result_no <= 50
    """


_LIKE_SEARCH_RESULTS = _search_results_sql(
    _like_sql,
    "discount_price >= min_price OR (discount_price = 0 AND original_price >= min_price)",
    "discount_price <= max_price OR (discount_price = 0 AND original_price <= max_price)",
)

SEARCH_BOOKS = f"""
SELECT search_id, result_no, id_book, title, author, publisher, category_1, price, rating, url
FROM ({_LIKE_SEARCH_RESULTS})
"""

SEARCH_BOOKS_FOLDED = f"""
SELECT search_id, result_no, id_book, title, price, rating, total_hits
FROM ({_search_results_sql(_contains_folded_sql, "price >= min_price", "price <= max_price")})
"""

_CSV_FIELDS = ", ".join(
    f"coalesce({name}, '')" if dtype == "string" else name
    for name, dtype in LISTING.items()
)

EXPORT_CATALOG = f"""
SELECT 'json' AS file_format, {_FIELDS} FROM catalog_books
UNION ALL SELECT 'csv', {_CSV_FIELDS} FROM catalog_books
"""

DATABASE_COPY = "SELECT * FROM catalog_books"
