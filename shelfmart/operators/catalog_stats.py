"""Catalog statistics. Names are matched exactly, and rows are not deduplicated by URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import effective_price
from shelfmart.functions.numbers import exact_mean, coalesce_zero
from shelfmart.operators.keyed import top_n


def _stats_by(catalog: DataFrame, group_col: str) -> DataFrame:
    return (
        catalog.filter(F.col(group_col) != "")
        .groupBy(group_col)
        .agg(
            F.count("*").alias("total_books"),
            exact_mean(effective_price()).alias("avg_price"),
            exact_mean("rating").alias("avg_rating"),
        )
    )


def _top_by_book_count(catalog: DataFrame, group_col: str, n: int) -> DataFrame:
    return top_n(_stats_by(catalog, group_col), [F.desc("total_books"), group_col], n)


def category_stats(catalog: DataFrame) -> DataFrame:
    """Return book count, mean price and mean rating per top-level category. Means include zeros."""
    return _stats_by(catalog, "category_1")


def publisher_stats(catalog: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` publishers by book count, with mean price. Ties sort by ascending name."""
    ranked = _top_by_book_count(catalog, "publisher", n)
    return ranked.select("publisher", "rank_no", "total_books", "avg_price")


def top_categories(catalog: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` largest top-level categories by book count."""
    return _top_by_book_count(catalog, "category_1", n).select(
        "category_1", "rank_no", "total_books"
    )


def top_publishers(catalog: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` publishers by book count."""
    return publisher_stats(catalog, n).drop("avg_price")


def _as_array(ranking: DataFrame, group_col: str) -> Column:
    entries = F.collect_list(F.struct("rank_no", group_col, "total_books"))
    return ranking.select(F.sort_array(entries)).scalar()


def catalog_totals(catalog: DataFrame) -> DataFrame:
    """Return one row with size, completeness and mean price of priced books (rounded half-even)."""
    has_price = F.expr("original_price > 0 OR discount_price > 0")
    price = F.when(has_price, effective_price())
    return catalog.agg(
        F.count("*").alias("total_books"),
        F.count_if(has_price).alias("books_with_price"),
        F.count_if(F.col("author") != "").alias("books_with_author"),
        F.count_if(F.col("publisher") != "").alias("books_with_publisher"),
        coalesce_zero(F.bround(F.try_divide(F.sum(price), F.count(price)))).alias(
            "average_price"
        ),
    )


def catalog_stats(catalog: DataFrame) -> DataFrame:
    """Return `catalog_totals` with the top five categories and publishers as arrays."""
    rankings = {
        "categories": _as_array(top_categories(catalog), "category_1"),
        "publishers": _as_array(top_publishers(catalog), "publisher"),
    }
    return (
        catalog_totals(catalog)
        .withColumns(rankings)
        .selectExpr(
            "*",
            "categories.category_1 AS top_categories",
            "categories.total_books AS top_category_counts",
            "publishers.publisher AS top_publishers",
            "publishers.total_books AS top_publisher_counts",
        )
        .drop(*rankings)
    )
