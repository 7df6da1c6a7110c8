"""Column expressions for listing business rules: natural keys, price and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions.text import is_blank

# Display labels for missing names and categories.
UNKNOWN_NAME = "Không xác định"
UNCATEGORIZED = "Không phân loại"

BESTSELLER_UNITS = 1000

# Plausibility bounds: lower prices are taken to be in thousands of dong, higher weights in grams.
MIN_PRICE = 1000
MAX_WEIGHT_KG = 10


def product_key() -> Column:
    """Build the product natural key, or null if `title` is null. Other nulls become '' or 0."""
    return F.expr("""
        CASE WHEN title IS NOT NULL THEN struct(
            title,
            coalesce(language, '') AS language,
            coalesce(page_count, 0) AS page_count,
            coalesce(weight, 0) AS weight,
            coalesce(dimensions, '') AS dimensions,
            coalesce(publish_year, 0) AS publish_year
        ) END
    """)


def category_key() -> Column:
    """Build the category natural key, or null if `category_1` is null. Other nulls become ''."""
    return F.expr("""
        CASE WHEN category_1 IS NOT NULL THEN struct(
            category_1,
            coalesce(category_2, '') AS category_2,
            coalesce(category_3, '') AS category_3
        ) END
    """)


def category_path() -> Column:
    """Return the category levels as an array, truncated before the first blank level."""
    return F.expr("""
        slice(array(category_1, category_2, category_3), 1,
            CASE WHEN coalesce(trim(category_1), '') = '' THEN 0
                 WHEN coalesce(trim(category_2), '') = '' THEN 1
                 WHEN coalesce(trim(category_3), '') = '' THEN 2 ELSE 3 END)
    """)


def category_label() -> Column:
    """Return `category_2` for reports, replacing null (but not '') with `UNCATEGORIZED`."""
    return F.coalesce("category_2", F.lit(UNCATEGORIZED))


def people(author: Column | str = "author") -> Column:
    """Split a comma-separated author list into distinct, trimmed, non-empty names."""
    names = F.transform(F.split(author, ","), lambda name: F.trim(name))
    return F.array_distinct(F.array_remove(names, ""))


def effective_price() -> Column:
    """Return the selling price if positive, otherwise the list price."""
    return F.expr(
        "CASE WHEN discount_price > 0 THEN discount_price ELSE original_price END"
    )


def revenue() -> Column:
    """Return units sold times selling price, with no fallback to the list price."""
    return F.expr("sold_count_numeric * discount_price")


def is_mart_eligible() -> Column:
    """Check that a listing has units sold and a title, author, category and collection time."""
    return ~is_blank("author") & F.expr("""
        sold_count_numeric > 0
        AND title IS NOT NULL AND category_1 IS NOT NULL AND time_collect IS NOT NULL
    """)
