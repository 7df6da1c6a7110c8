"""Precomputed measures that BI dashboards would otherwise derive from the mart on every query."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import category_label
from shelfmart.functions.numbers import coalesce_zero, pearson, safe_divide, sum_money
from shelfmart.functions.times import MONTH_KEY, month_index
from shelfmart.operators.reports import mart_totals, price_per_book
from shelfmart.sources.scratch import materialize

# Inclusive lower bounds, in VND, of every price band after the first.
PRICE_BAND_EDGES = (50_000, 100_000, 200_000, 500_000)


def _compute_partial_aggregates(
    mart: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute partial aggregates per group that can be rolled up to any coarser grain.

    Selecting the top title requires a sort, so it runs only on rows with their group's maximum units.
    """
    keyed = mart.withColumn("cell", F.struct(*group_columns))
    group_totals = keyed.groupBy("cell").agg(
        *mart_totals(),
        F.sum("avg_rating").alias("rating_sum"),
        F.count("avg_rating").alias("rated_rows"),
        F.max("total_sold").alias("most_sold"),
    )
    titles = keyed.selectExpr("cell", "total_sold AS most_sold", "title")
    return (
        titles.join(group_totals.hint("shuffle_hash"), ["cell", "most_sold"])
        .groupBy(*group_totals.columns)
        .agg(F.struct("most_sold", F.max("title").alias("title")).alias("best"))
        .select("cell.*", "*")
    )


def bi_measures(
    mart: DataFrame, dimensions: Sequence[str] = ("category", *MONTH_KEY)
) -> DataFrame:
    """Compute revenue, units, average price and rating, author count and top title per group.

    The output has a row for each group in the cube over `dimensions`, plus one per author. Columns
    outside a row's grouping set are null. Only the distinct author count needs mart rows for every
    grouping set; the other measures are rolled up from the few aggregates at the finest grain.
    """
    input_columns = [
        "author_name",
        "title",
        "total_sold",
        "total_revenue",
        "avg_rating",
    ]
    sales = materialize(
        mart.withColumn("category", category_label()).select(
            *dimensions, *input_columns
        )
    )

    grouping_key = F.struct(F.grouping_id().alias("subset"), *dimensions).alias("slice")
    additive_measures = ["total_revenue", "total_sold", "rating_sum", "rated_rows"]
    rollup_exprs = [
        F.max("best").alias("best"),
        *[F.sum(name).alias(name) for name in additive_measures],
    ]
    author_counts = (
        sales.select(*dimensions, "author_name")
        .distinct()
        # Co-locate each author's rows so partial aggregation removes most of the cube's duplicates.
        .repartition("author_name")
        .cube(*dimensions)
        .agg(grouping_key, F.count_distinct("author_name").alias("unique_authors"))
    )
    cube = (
        _compute_partial_aggregates(sales, dimensions)
        .cube(*dimensions)
        .agg(grouping_key, *rollup_exprs)
        .join(author_counts.drop(*dimensions), "slice")
    )
    per_author = _compute_partial_aggregates(sales, ["author_name"]).withColumn(
        "unique_authors", F.lit(1)
    )
    return cube.unionByName(per_author, allowMissingColumns=True).select(
        *dimensions,
        "author_name",
        "total_revenue",
        "total_sold",
        price_per_book().alias("average_price"),
        safe_divide(F.col("rating_sum"), F.col("rated_rows")).alias("average_rating"),
        "unique_authors",
        F.col("best.title").alias("top_performer"),
    )


def revenue_growth(mart: DataFrame) -> DataFrame:
    """Compute month-over-month revenue growth; 0 if the previous calendar month had no revenue."""
    # The window covers only one row per month. Unlike `lag`, a range frame respects missing months.
    previous_month_window = Window.orderBy(month_index()).rangeBetween(-1, -1)
    current = F.col("monthly_revenue")
    previous = F.col("previous_revenue")
    return (
        mart.groupBy(*MONTH_KEY)
        .agg(sum_money("total_revenue").alias("monthly_revenue"))
        .withColumn("previous_revenue", F.max(current).over(previous_month_window))
        .withColumn(
            "revenue_growth",
            coalesce_zero(safe_divide(current - previous, previous), "double"),
        )
    )


def build_category_period_matrix(mart: DataFrame) -> DataFrame:
    """Pivot revenue per category and year into `m01` to `m12`; months with no sales are null."""
    monthly_totals = [
        F.expr(
            f"sum(total_revenue) FILTER (WHERE collect_month = {month}) AS m{month:02d}"
        )
        for month in range(1, 13)
    ]
    return mart.groupBy(category_label().alias("category"), "collect_year").agg(
        *monthly_totals, sum_money("total_revenue").alias("year_revenue")
    )


def price_segments(
    mart: DataFrame, edges: Sequence[int | Decimal] = PRICE_BAND_EDGES
) -> DataFrame:
    """Aggregate totals by price band (numbered from 1): overall, per month and per category."""
    if any(lower >= upper for lower, upper in pairwise(edges)):
        raise ValueError(f"Price band edges must rise: {list(edges)}")
    # Compare revenue with units * edge to avoid the rounding error of division.
    units = F.col("total_sold").cast("decimal(19,0)")
    band = sum(
        ((F.col("total_revenue") >= units * edge).cast("int") for edge in edges),
        F.lit(1),
    )
    slice_name = (
        F.when(F.isnotnull("category"), "category")
        .when(F.isnotnull("collect_year"), "month")
        .otherwise("all")
    )
    grouping_sets = [["band"], [*MONTH_KEY, "band"], ["category", "band"]]
    return (
        mart.withColumns({"category": category_label(), "band": band})
        .groupingSets(grouping_sets, *MONTH_KEY, "category", "band")
        .agg(*mart_totals())
        .select(slice_name.alias("slice_name"), "*")
    )


def rating_by_category(mart: DataFrame) -> DataFrame:
    """Compute each category's star histogram, top-rated title and rating-sales correlation."""
    star_bucket = F.expr("least(greatest(floor(rating), 1), 5)")
    return (
        mart.withColumn("rating", F.round("avg_rating", 6))
        .filter("rating > 0")
        .groupBy(category_label().alias("category"))
        .agg(
            F.count("*").alias("rated_rows"),
            *[
                F.count_if(star_bucket == star).alias(f"stars_{star}")
                for star in range(1, 6)
            ],
            F.max(F.struct("rating", "title"))["title"].alias("top_rated_title"),
            pearson(F.col("rating"), F.col("total_sold")).alias(
                "rating_sales_correlation"
            ),
        )
    )
