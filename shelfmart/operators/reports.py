"""Aggregations and rankings of the sales mart for BI datasets and dashboard charts.

`book_count` counts mart rows, so a book counts once for each month in which it sold. Rating
averages are unweighted means of the per-row averages in the mart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import UNKNOWN_NAME, category_label
from shelfmart.functions.numbers import coalesce_zero, safe_divide, total, sum_money
from shelfmart.functions.times import MONTH_KEY
from shelfmart.operators.keyed import top_n
from shelfmart.operators.ordered import with_running_totals
from shelfmart.sources.scratch import materialize

_MEASURES = ("total_sold", "total_revenue", "avg_rating", "record_count")

# Floating-point tolerance: a rating this close below a bin edge is treated as on the edge.
_EDGE_TOLERANCE = 1e-9


def mart_totals() -> list[Column]:
    """Return aggregate expressions for mart row count, units sold and revenue."""
    return [
        F.count("*").alias("book_count"),
        total("total_sold").alias("total_sold"),
        sum_money("total_revenue").alias("total_revenue"),
    ]


def price_per_book() -> Column:
    """Return revenue per unit for a mart row or aggregate, or 0 if no units were sold."""
    return coalesce_zero(
        safe_divide(F.col("total_revenue"), F.col("total_sold")), "double"
    )


def sales_extract(mart: DataFrame) -> DataFrame:
    """Build the BI extract: drop ids, label missing values and add two derived measures."""
    return mart.select(
        *MONTH_KEY,
        category_label().alias("category"),
        "title",
        F.coalesce("author_name", F.lit(UNKNOWN_NAME)).alias("author_name"),
        *_MEASURES,
        safe_divide(F.col("total_revenue"), F.lit(1e9)).alias("revenue_billions"),
        price_per_book().alias("price_per_book"),
    )


def sales_scatter(mart: DataFrame) -> DataFrame:
    """Select units, revenue and rating of every mart row for the scatter chart."""
    return mart.select("total_sold", "total_revenue", "avg_rating")


def author_summary(mart: DataFrame) -> DataFrame:
    """Aggregate totals and mean rating per author. A list of co-authors counts as one author."""
    return (
        mart.filter("author_name != ''")
        .groupBy("author_name")
        .agg(*mart_totals(), F.avg("avg_rating").alias("avg_author_rating"))
        .withColumnsRenamed(
            {"total_sold": "total_books_sold", "total_revenue": "total_revenue_author"}
        )
    )


def category_summary(mart: DataFrame) -> DataFrame:
    """Aggregate totals and means per second-level category, including '' but excluding null."""
    return (
        mart.filter("category_2 IS NOT NULL")
        .groupBy(F.col("category_2").alias("category"))
        .agg(*mart_totals(), F.avg("avg_rating").alias("avg_rating"))
        .withColumn("avg_sold_per_book", F.expr("total_sold / book_count"))
    )


def monthly_timeseries(mart: DataFrame) -> DataFrame:
    """Aggregate monthly totals and mean rating in date order, omitting months without sales."""
    return (
        mart.groupBy(*MONTH_KEY)
        .agg(
            total("total_sold").alias("monthly_sold"),
            sum_money("total_revenue").alias("monthly_revenue"),
            F.count("*").alias("book_count"),
            F.avg("avg_rating").alias("monthly_avg_rating"),
        )
        .orderBy(*MONTH_KEY)
    )


def yearly_totals(mart: DataFrame) -> DataFrame:
    """Aggregate totals per year."""
    return mart.groupBy("collect_year").agg(*mart_totals())


def month_of_year_totals(mart: DataFrame) -> DataFrame:
    """Aggregate totals per calendar month across all years to show seasonality."""
    return mart.groupBy("collect_month").agg(*mart_totals())


def period_totals(mart: DataFrame) -> DataFrame:
    """Compute `yearly_totals` and `month_of_year_totals` in one pass, labeled by `grain`."""
    return (
        mart.groupingSets([["collect_year"], ["collect_month"]], *MONTH_KEY)
        .agg(*mart_totals())
        .selectExpr(
            "IF(collect_month IS NULL, 'year', 'month_of_year') AS grain",
            "coalesce(collect_year, collect_month) AS period_no",
            "total_sold",
            "total_revenue",
            "book_count",
        )
    )


def dashboard_kpis(mart: DataFrame) -> DataFrame:
    """Return a single row of dashboard KPIs, all 0 for an empty mart."""
    author_category_totals = mart.groupBy("author_name", "category_2").agg(
        *mart_totals()
    )
    return author_category_totals.agg(
        total("book_count").alias("total_books"),
        total("total_sold").alias("total_sold"),
        sum_money("total_revenue").alias("total_revenue"),
        F.count_distinct("author_name").alias("total_authors"),
        F.count_distinct("category_2").alias("total_categories"),
    )


def _top_rows(
    mart: DataFrame, primary_col: str, secondary_col: str, n: int
) -> DataFrame:
    tiebreakers = [*MONTH_KEY, "product_first_seq", "author_name", "category_2"]
    return top_n(
        mart.drop("author_id"),
        [F.desc(primary_col), F.desc(secondary_col), *tiebreakers],
        n,
    ).selectExpr(
        "rank_no",
        *MONTH_KEY,
        "title",
        "author_name",
        "category_2 AS category",
        *_MEASURES,
    )


def top_books(mart: DataFrame, n: int = 50) -> DataFrame:
    """Return the top `n` mart rows by units sold. A book can appear for multiple months."""
    return _top_rows(mart, "total_sold", "total_revenue", n)


def top_bestsellers(mart: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` rows of `top_books` for the bestseller bar chart."""
    books = top_books(mart, n)
    return books.select("rank_no", "title", "total_sold", "author_name", "collect_year")


def top_revenue_books(mart: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` mart rows by revenue."""
    return _top_rows(mart, "total_revenue", "total_sold", n)


def top_authors(mart: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` authors by units sold, breaking ties by ascending name."""
    authors = mart.groupBy("author_name").agg(*mart_totals())
    return top_n(authors, [F.desc("total_sold"), "author_name"], n)


def category_distribution(mart: DataFrame, n: int = 15) -> DataFrame:
    """Return the top `n` second-level categories by row count, breaking ties by ascending name."""
    categories = (
        mart.filter("category_2 IS NOT NULL").groupBy("category_2").agg(*mart_totals())
    )
    return top_n(categories, [F.desc("book_count"), "category_2"], n)


def author_revenue_ranking(mart: DataFrame) -> DataFrame:
    """Rank all authors by revenue, then name, with individual and cumulative revenue shares."""
    authors = materialize(mart.groupBy("author_name").agg(*mart_totals()))
    grand_total = authors.select(F.sum("total_revenue")).scalar()
    order_by = [F.desc("total_revenue"), "author_name"]
    return with_running_totals(
        authors, order_by, rank_no=F.lit(1), so_far="total_revenue"
    ).select(
        "author_name",
        "rank_no",
        "total_sold",
        "total_revenue",
        safe_divide(F.col("total_revenue"), grand_total).alias("revenue_share"),
        safe_divide(F.col("so_far"), grand_total).alias("cumulative_share"),
    )


def top_rated_books(mart: DataFrame, n: int = 50) -> DataFrame:
    """Return the top `n` product-author pairs by mean rating, using only ratings in (0, 5].

    Ratings are scaled to integer millionths, rounded half up, so that ties compare exactly. Ties
    are broken by most units sold.
    """
    rating_millionths = (F.col("avg_rating").cast("decimal(12,6)") * 10**6).cast(
        "bigint"
    )
    mean_rating = F.expr(
        "(2 * sum(millionths) + count(*)) DIV (2 * count(*)) * 0.000001"
    )
    books = (
        mart.withColumn("millionths", rating_millionths)
        .filter(F.col("millionths").between(1, 5 * 10**6))
        .groupBy("product_first_seq", "title", "author_name")
        .agg(
            mean_rating.cast("decimal(7,6)").alias("book_rating"),
            F.count("*").alias("rated_rows"),
            total("total_sold").alias("total_sold"),
        )
    )
    order_by = [
        F.desc("book_rating"),
        F.desc("total_sold"),
        "product_first_seq",
        "author_name",
    ]
    return top_n(books, order_by, n)


def rating_histogram(mart: DataFrame, bins: int = 20) -> DataFrame:
    """Count rated mart rows in equal-width bins from min to max rating, with the overall mean.

    Empty bins are kept. If all ratings are equal, the range is that rating +/- 0.5.
    """
    rating_counts = materialize(
        mart.filter("avg_rating > 0").groupBy("avg_rating").count()
    )
    summary = rating_counts.selectExpr(
        "sum(count)",
        "min(avg_rating)",
        "max(avg_rating)",
        "sum(avg_rating * count) / sum(count)",
    )
    rated_row_count, low, high, mean_rating = summary.fillna(0).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = (high - low) / bins

    rating_bin = F.floor((F.col("avg_rating") - low + _EDGE_TOLERANCE) / bin_width) + 1
    bin_counts = rating_counts.groupBy(
        F.least(rating_bin, F.lit(bins)).alias("id")
    ).agg(F.sum("count").alias("count"))
    all_bins = mart.sparkSession.range(
        1, bins + 1 if rated_row_count else 1, numPartitions=1
    )
    bin_no = F.col("id")
    return all_bins.join(bin_counts, "id", "left").select(
        bin_no.cast("int").alias("bin_no"),
        (low + (bin_no - 1) * bin_width).alias("bin_low"),
        F.when(bin_no == bins, high)
        .otherwise(low + bin_no * bin_width)
        .alias("bin_high"),
        coalesce_zero("count").alias("book_count"),
        F.lit(mean_rating).alias("mean_rating"),
    )
