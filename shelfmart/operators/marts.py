"""Monthly sales mart and product ranking, built from the star schema or directly from listings.

Units sold come from the cumulative counter on the shop's product page, and the marts sum it over
every observation. Totals therefore grow with crawl frequency; `history.sales_from_counters`
estimates actual sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.listings import (
    category_key,
    is_mart_eligible,
    product_key,
    revenue,
)
from shelfmart.functions.numbers import exact_mean, total, sum_money
from shelfmart.functions.text import coalesce_empty, trim_to_null
from shelfmart.functions.times import MONTH_KEY, month_columns, month_index
from shelfmart.operators.keyed import join_skewed, top_n_per_group, union_all
from shelfmart.operators.star import AUTHOR, CATEGORY, PRODUCT, StarSchema
from shelfmart.schemas import REVENUE
from shelfmart.sources.scratch import materialize

SALES_MART_COLUMNS = {
    "collect_year": "int",
    "collect_month": "int",
    "category_2": "string",
    "product_id": "bigint",
    "product_first_seq": "bigint",
    "title": "string",
    "author_id": "bigint",
    "author_name": "string",
    "total_sold": "bigint",
    "total_revenue": REVENUE,
    "avg_rating": "double",
    "record_count": "bigint",
}

CHART_COLUMNS = {
    "collect_year": "int",
    "collect_month": "int",
    "rank_no": "int",
    "product_id": "bigint",
    "product_first_seq": "bigint",
    "title": "string",
    "total_sold": "bigint",
}

CHART_SIZE = 10


def sales_measures() -> list[Column]:
    """Return the mart's aggregates for listings or facts. The average includes 0 (unrated)."""
    return [
        total("sold_count_numeric").alias("total_sold"),
        sum_money(revenue()).alias("total_revenue"),
        exact_mean("rating").alias("avg_rating"),
        F.count("*").alias("record_count"),
    ]


def _select_products(star: StarSchema) -> DataFrame:
    return star.members[PRODUCT].selectExpr(
        "product_id", "first_seq AS product_first_seq", "title"
    )


def _product_columns() -> dict[str, Column]:
    """Derive the product dimension's id and title from `product` and `product_first_seq`."""
    return {"product_id": F.col("product_first_seq"), "title": F.col("product.title")}


def sales_mart(star: StarSchema) -> DataFrame:
    """Aggregate units, revenue and rating by month, second-level category, product and author."""
    return (
        star.fact.filter("sold_count_numeric > 0 AND collect_year IS NOT NULL")
        .join(star.members[CATEGORY].select("category_id", "category_2"), "category_id")
        .groupBy(*MONTH_KEY, "category_2", "product_id", "author_id")
        .agg(*sales_measures())
        .join(star.members[AUTHOR].select("author_id", "author_name"), "author_id")
        .join(_select_products(star), "product_id")
        .select(*SALES_MART_COLUMNS)
    )


def _unnamed_category_key() -> Column:
    return F.when(coalesce_empty("category_2") == "", category_key())


def _get_unnamed_category_variants(listings: DataFrame) -> DataFrame:
    """Find the first row of each category with no second level, and whether it has null or ''."""
    return (
        listings.filter(
            "category_1 IS NOT NULL AND (category_2 IS NULL OR category_2 = '')"
        )
        .groupBy(_unnamed_category_key().alias("unnamed"))
        .agg(
            F.min_by(F.isnull("category_2"), "ingest_seq").alias("shows_null"),
            F.min("ingest_seq").alias("first_seq"),
        )
    )


def _prepare_sales(listings: DataFrame) -> DataFrame:
    """Return mart-eligible listings with month columns and the category dimension's `category_2`.

    The dimension uses the value from the category's first row, which only affects null versus ''.
    """
    return (
        listings.filter(is_mart_eligible())
        .withColumns({**month_columns(), "unnamed": _unnamed_category_key()})
        .join(
            materialize(_get_unnamed_category_variants(listings).drop("first_seq")),
            "unnamed",
            "left",
        )
        .withColumn(
            "category_2", F.expr("IF(shows_null, NULL, coalesce(category_2, ''))")
        )
    )


def find_affected_months(
    batch: DataFrame, existing: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return the months of `mart`, built from `existing`, that change when `batch` is added.

    These include every month in which the batch has sales. An out-of-order batch may also contain
    the earliest row of an existing product or category, changing its id or label in other months.
    """
    batch_months = (
        batch.filter(is_mart_eligible()).withColumns(month_columns()).select(*MONTH_KEY)
    )
    min_batch_seq = batch.agg(F.min("ingest_seq")).first()[0]
    later_listings = existing.filter(F.col("ingest_seq") > min_batch_seq)
    if later_listings.isEmpty():
        return batch_months.distinct()

    product = product_key().alias("product")
    first_seqs = batch.groupBy(product).agg(F.min("ingest_seq").alias("new_first"))
    superseded = join_skewed(
        later_listings.select(product, "ingest_seq"), first_seqs, "product", "inner"
    ).filter("new_first < ingest_seq")
    rekeyed = mart.join(
        superseded, F.expr("product_first_seq = ingest_seq"), "left_semi"
    )

    changed_categories = (
        _get_unnamed_category_variants(existing)
        .join(
            _get_unnamed_category_variants(batch).toDF(
                "unnamed", "new_null", "new_first"
            ),
            "unnamed",
        )
        .filter("new_first < first_seq AND new_null != shows_null")
    )
    key_columns = {**month_columns(), "unnamed": _unnamed_category_key()}
    sales = existing.filter(is_mart_eligible()).withColumns(key_columns)
    relabelled = join_skewed(sales, changed_categories, "unnamed", "left_semi")
    return union_all(
        df.select(*MONTH_KEY) for df in (batch_months, rekeyed, relabelled)
    ).distinct()


def aggregate_by_author(listings: DataFrame) -> DataFrame:
    """Aggregate the mart's units and revenue by author in a single scan with no joins."""
    by_author = listings.filter(is_mart_eligible()).groupBy(
        trim_to_null("author").alias("author_name")
    )
    return by_author.agg(*sales_measures()).drop("avg_rating")


def aggregate_by_month(listings: DataFrame) -> DataFrame:
    """Aggregate the mart's units and revenue by month in a single scan with no joins."""
    sales = listings.filter(is_mart_eligible()).withColumns(month_columns())
    return sales.groupBy(*MONTH_KEY).agg(*sales_measures()).drop("avg_rating")


def aggregate_by_category_month(listings: DataFrame) -> DataFrame:
    """Aggregate the mart's units and revenue by month and category, with no shuffle by product."""
    return (
        _prepare_sales(listings)
        .groupBy(*MONTH_KEY, "category_2")
        .agg(*sales_measures())
        .drop("avg_rating")
    )


def build_sales_mart_from_listings(
    listings: DataFrame, only: Column | None = None
) -> DataFrame:
    """Build the same rows as `sales_mart` without a star schema, shuffling the listings once.

    Ids are joined after aggregation, so Spark prunes those joins for reports that use no ids.
    `only` filters the listings to aggregate and may reference the month columns; dimension members
    are still derived from all listings.
    """
    filtered = (
        _prepare_sales(listings)
        if only is None
        else _prepare_sales(listings).filter(only)
    )
    sales = filtered.groupBy(
        *MONTH_KEY,
        "category_2",
        product_key().alias("product"),
        trim_to_null("author").alias("author_name"),
    ).agg(*sales_measures())
    authors = listings.groupBy(trim_to_null("author").alias("author_name")).agg(
        F.min("ingest_seq").alias("author_id")
    )
    products = listings.groupBy(product_key().alias("product")).agg(
        F.min("ingest_seq").alias("product_first_seq")
    )
    with_product = join_skewed(sales, products, "product").withColumns(
        _product_columns()
    )
    return join_skewed(with_product, authors, "author_name").select(*SALES_MART_COLUMNS)


def aggregate_by_product_month(star: StarSchema) -> DataFrame:
    """Sum units by month and product, including facts with no author, category or sales."""
    return (
        star.fact.filter("collect_year IS NOT NULL")
        .groupBy(*MONTH_KEY, "product_id")
        .agg(total("sold_count_numeric").alias("total_sold"))
        .join(_select_products(star), "product_id")
    )


def aggregate_listings_by_product_month(listings: DataFrame) -> DataFrame:
    """Build the same rows as `aggregate_by_product_month` in one scan, without a star schema."""
    # Each window partition has one row per month, plus one for listings with no timestamp.
    first_seq = F.min("first_seq").over(Window.partitionBy("product"))
    return (
        listings.filter("title IS NOT NULL")
        .withColumns(month_columns())
        .groupBy(*MONTH_KEY, product_key().alias("product"))
        .agg(
            total("sold_count_numeric").alias("total_sold"),
            F.expr("min(ingest_seq) first_seq"),
        )
        .withColumn("product_first_seq", first_seq)
        .filter("collect_year IS NOT NULL")
        .withColumns(_product_columns())
        .drop("product", "first_seq")
    )


def top_products_monthly(monthly_sales: DataFrame, n: int = CHART_SIZE) -> DataFrame:
    """Return each month's top `n` rows of `aggregate_by_product_month` by units, then load order."""
    order = [F.desc("total_sold"), "product_first_seq", "product_id"]
    return top_n_per_group(monthly_sales, MONTH_KEY, order, n).select(*CHART_COLUMNS)


def monthly_rank_movement(monthly_sales: DataFrame, n: int = CHART_SIZE) -> DataFrame:
    """Return the monthly top `n` with the previous month's rank and consecutive months on the chart.

    The previous rank may exceed `n`. To avoid ranking a whole month, it is computed by counting the
    products that sorted at or above the charted product, which each task can pre-aggregate locally.
    """
    monthly_sales = materialize(monthly_sales).withColumn("month", month_index())
    chart = materialize(top_products_monthly(monthly_sales, n)).withColumn(
        "month", month_index()
    )
    rank_key = F.struct((-F.col("total_sold")).alias("deficit"), "product_first_seq")

    # Both broadcasts hold at most `n` entries per calendar month.
    next_month_chart = chart.selectExpr("month - 1 AS month", "product_first_seq")
    chart_rank_keys = (
        monthly_sales.join(
            F.broadcast(next_month_chart), ["month", "product_first_seq"]
        )
        .groupBy("month")
        .agg(F.collect_list(rank_key).alias("contenders"))
    )
    previous_ranks = (
        monthly_sales.join(F.broadcast(chart_rank_keys), "month")
        .select(
            "month",
            F.inline(F.filter("contenders", lambda chart_key: rank_key <= chart_key)),
        )
        .groupBy(F.expr("month + 1").alias("month"), "product_first_seq")
        .agg(F.count("*").alias("previous_rank"))
    )

    product_window = Window.partitionBy("product_first_seq").orderBy("month")
    streak_window = Window.partitionBy("product_first_seq", "streak").orderBy("month")
    return (
        chart.withColumn("streak", F.col("month") - F.row_number().over(product_window))
        .withColumn("months_on_chart", F.row_number().over(streak_window))
        .join(previous_ranks, ["month", "product_first_seq"], "left")
        .select(*CHART_COLUMNS, "previous_rank", "months_on_chart")
        .drop("product_id")
    )
