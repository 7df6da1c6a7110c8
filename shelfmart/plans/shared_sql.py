"""Common table expressions and helpers shared by the SQL query definitions."""


def folded(text: str) -> str:
    """Return a SQL expression that lowercases `text` and strips its accents."""
    return f"replace(strip_accents(lower({text})), 'đ', 'd')"


def slugify_sql(text: str) -> str:
    """Return a SQL expression that converts `text` to a slug."""
    return f"trim(regexp_replace({folded(text)}, '[^a-z0-9]+', '-', 'g'), '-')"


EFFECTIVE_PRICE = (
    "CASE WHEN discount_price > 0 THEN discount_price ELSE original_price END"
)

URL_SLUG = r"""nullif(
    regexp_replace(regexp_extract(regexp_extract(url, '^[^?#]*'), '[^/]*$'), '\.html$', ''), ''
)"""

# The `listings` CTE adds natural keys to each staged row. Products and categories are identified
# by the `ingest_seq` of their first row.
WITH_LISTINGS = f"""
WITH RECURSIVE listings AS (
    SELECT *,
        year(time_collect)::INT AS collect_year,
        month(time_collect)::INT AS collect_month,
        nullif(trim(author, ' '), '') AS author_name,
        nullif(trim(publisher, ' '), '') AS publisher_name,
        nullif(trim(supplier, ' '), '') AS supplier_name,
        {URL_SLUG} AS slug,
        CASE WHEN title IS NOT NULL THEN min(ingest_seq) OVER product END AS product_first_seq,
        CASE WHEN category_1 IS NOT NULL THEN min(ingest_seq) OVER shelf END AS category_first_seq,
        first_value(category_2) OVER shelf AS first_category_2,
        coalesce(sold_count_numeric, 0) AS units,
        coalesce(sold_count_numeric::DECIMAL(19,0) * discount_price, 0) AS revenue
    FROM staging_books
    WINDOW product AS (
        PARTITION BY title, coalesce(language, ''), coalesce(page_count, 0), coalesce(weight, 0),
            coalesce(dimensions, ''), coalesce(publish_year, 0)
    ), shelf AS (
        PARTITION BY category_1, coalesce(category_2, ''), coalesce(category_3, '')
        ORDER BY ingest_seq
    )
), sales AS (
    SELECT * FROM listings
    WHERE units > 0 AND title IS NOT NULL AND category_1 IS NOT NULL
        AND time_collect IS NOT NULL AND author_name IS NOT NULL
)"""

WITH_MART = f"""{WITH_LISTINGS}, mart AS (
    SELECT collect_year, collect_month, first_category_2 AS category_2,
        coalesce(first_category_2, 'Không phân loại') AS category,
        product_first_seq, title, author_name,
        sum(units)::BIGINT AS total_sold,
        sum(revenue) AS total_revenue,
        (sum(rating) * 100)::BIGINT / (count(rating) * 100) AS avg_rating,
        count(*) AS record_count
    FROM sales GROUP BY ALL
)"""
