"""Queries over the sales mart and the monthly top 10 ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.numbers import total, sum_money
from shelfmart.functions.times import MONTH_KEY
from shelfmart.jobs import exports
from shelfmart.jobs import marts as mart_jobs
from shelfmart.jobs.star import last_batch_id, load_star
from shelfmart.operators import insights, marts, measures, reports
from shelfmart.operators.keyed import union_with_label
from shelfmart.plans import AS_OF
from shelfmart.sources.inputs import read_input
from shelfmart.sources.scratch import materialize
from shelfmart.warehouse import Warehouse


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staging_books")


def _build_star_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    load_star(_read_listings(spark, data_dir), warehouse)
    return warehouse


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold, revenue and rating by month, category, product and author."""
    return marts.build_sales_mart_from_listings(_read_listings(spark, data_dir))


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold for each month."""
    monthly_units = marts.aggregate_listings_by_product_month(
        _read_listings(spark, data_dir)
    )
    return marts.top_products_monthly(monthly_units).drop("rank_no", "product_id")


def monthly_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly top 10 with prior-month rank and consecutive months in the top 10."""
    monthly_units = marts.aggregate_listings_by_product_month(
        _read_listings(spark, data_dir)
    )
    return marts.monthly_rank_movement(monthly_units)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both marts from the star schema and return monthly row counts and units sold."""
    warehouse = _build_star_warehouse(spark, data_dir)
    mart_jobs.refresh_marts(warehouse)
    combined_marts = union_with_label(
        "mart",
        sales_mart=warehouse.sales_mart.read().select(*MONTH_KEY, "total_sold"),
        top_10_monthly=warehouse.top_10_monthly.read().select(*MONTH_KEY, "total_sold"),
    )
    return combined_marts.groupBy("mart", *MONTH_KEY).agg(
        F.count("*").alias("row_count"), total("total_sold").alias("total_sold")
    )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales mart totals before and after applying the latest batch."""
    warehouse = Warehouse.in_scratch(spark)
    listings = _read_listings(spark, data_dir)
    batch_id = last_batch_id(listings)
    in_batch = F.col("batch_id") == batch_id
    baseline_mart = marts.build_sales_mart_from_listings(listings.filter(~in_batch))
    baseline_snapshot = warehouse.sales_mart.replace(baseline_mart)
    baseline_partitions = warehouse.sales_mart.partitions()
    mart_jobs.apply_batch_to_mart(listings, warehouse, batch_id)

    new_partitions = (
        warehouse.sales_mart.partitions().items() - baseline_partitions.items()
    )
    was_rebuilt = F.concat_ws("/", *MONTH_KEY).isin(
        ["/".join(key) for key, _ in new_partitions]
    )
    units_before = baseline_snapshot.groupBy(*MONTH_KEY).agg(
        total("total_sold").alias("sold_before")
    )
    aggregations = {
        "mart_rows": F.count("*"),
        "total_sold": total("total_sold"),
        "total_revenue": sum_money("total_revenue"),
        "record_count": total("record_count"),
    }
    return (
        warehouse.sales_mart.read()
        .groupBy(*MONTH_KEY)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(units_before, list(MONTH_KEY), "left")
        .fillna({"sold_before": 0})
        .select(
            *MONTH_KEY, was_rebuilt.alias("was_rebuilt"), "sold_before", *aggregations
        )
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged rows against the sales mart per batch, with reasons for exclusions."""
    warehouse = _build_star_warehouse(spark, data_dir)
    mart_jobs.refresh_sales_mart(warehouse)
    mart_jobs.reconcile(_read_listings(spark, data_dir), warehouse)
    return warehouse.table(mart_jobs.LISTING_OUTCOMES_REPORT).read()


def export_bi_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five CSV datasets for the BI dashboards and return their manifest."""
    warehouse = Warehouse.in_scratch(spark)
    report = exports.export_bi_bundle(
        materialize(sales_mart(spark, data_dir)), warehouse, AS_OF
    )
    return exports.Bundle(spark, report["location"]).manifest.read()


def dashboard_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's KPI and chart tables and return the stored KPIs."""
    warehouse = Warehouse.in_scratch(spark)
    exports.build_dashboard(materialize(sales_mart(spark, data_dir)), warehouse)
    return warehouse.table("dashboard/headline").read()


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs without building the chart tables."""
    return reports.dashboard_kpis(sales_mart(spark, data_dir))


def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a BI extract of the sales mart with revenue in billions and price per book."""
    return reports.sales_extract(sales_mart(spark, data_dir))


def sales_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue and rating for each mart row."""
    return reports.sales_scatter(sales_mart(spark, data_dir))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales mart by author."""
    return reports.author_summary(sales_mart(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales mart by second-level category."""
    return reports.category_summary(sales_mart(spark, data_dir))


def monthly_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly time series of units sold, revenue and rating."""
    return reports.monthly_timeseries(sales_mart(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales mart by year."""
    return reports.yearly_totals(sales_mart(spark, data_dir))


def month_of_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales mart by month of year."""
    return reports.month_of_year_totals(sales_mart(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales mart totals by year and by month of year in one table."""
    return reports.period_totals(sales_mart(spark, data_dir))


def top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 mart rows by units sold and the top 10 by revenue."""
    mart = sales_mart(spark, data_dir)
    by_units = reports.top_books(mart)
    by_revenue = reports.top_revenue_books(mart)
    return union_with_label("ranking", units=by_units, revenue=by_revenue)


def top_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 mart rows by units sold for the bestseller bar chart."""
    return reports.top_bestsellers(sales_mart(spark, data_dir))


def top_revenue_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 mart rows by revenue."""
    return reports.top_revenue_books(sales_mart(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 authors in the sales mart by units sold."""
    return reports.top_authors(sales_mart(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 second-level categories by mart row count."""
    return reports.category_distribution(sales_mart(spark, data_dir))


def top_authors_and_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the top 10 authors by units sold with the top 15 categories by row count."""
    required_columns = ["author_name", "category_2", "total_sold", "total_revenue"]
    mart = materialize(sales_mart(spark, data_dir).select(*required_columns))
    return union_with_label(
        "ranking",
        authors=reports.top_authors(mart).withColumnRenamed("author_name", "label"),
        categories=reports.category_distribution(mart).withColumnRenamed(
            "category_2", "label"
        ),
    )


def author_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors by revenue, with individual and cumulative revenue shares."""
    return reports.author_revenue_ranking(
        marts.aggregate_by_author(_read_listings(spark, data_dir))
    )


def top_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 books by rating across all months and categories."""
    return reports.top_rated_books(sales_mart(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of mart ratings with 20 equal-width bins."""
    return reports.rating_histogram(sales_mart(spark, data_dir))


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BI measures over a cube of category, year and month, and separately by author."""
    return measures.bi_measures(sales_mart(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's revenue growth over the previous calendar month."""
    return measures.revenue_growth(
        marts.aggregate_by_month(_read_listings(spark, data_dir))
    )


def category_period_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue to one row per category and year, with one column per month."""
    return measures.build_category_period_matrix(
        marts.aggregate_by_category_month(_read_listings(spark, data_dir))
    )


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by price band: overall, per month and per category."""
    return measures.price_segments(sales_mart(spark, data_dir))


def rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's rating distribution, top-rated title and rating-sales correlation."""
    return measures.rating_by_category(sales_mart(spark, data_dir))


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report best-selling authors, average price by category and discount-sales correlation."""
    return insights.build_insights_report(_read_listings(spark, data_dir))


def top_authors_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 authors by units sold across all staged listings."""
    return insights.top_authors_by_units(_read_listings(spark, data_dir))


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average selling price of staged listings by top-level category."""
    return insights.avg_price_by_category(_read_listings(spark, data_dir))


def discount_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of discount percentage and units sold."""
    return insights.compute_discount_sales_correlation(_read_listings(spark, data_dir))


def discount_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold, revenue and discount amount by month and discount band."""
    return insights.discount_performance(_read_listings(spark, data_dir))
