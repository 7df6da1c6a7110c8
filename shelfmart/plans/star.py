"""Queries that load the star schema and build its related dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.times import MONTH_KEY
from shelfmart.jobs import extended, imports
from shelfmart.jobs.quality import rules_log
from shelfmart.jobs.star import (
    fill_calendar_columns,
    last_batch_id,
    load_dimension,
    load_star,
)
from shelfmart.operators import calendar, ordered, profiles, star
from shelfmart.operators.extended import denormalize_facts
from shelfmart.operators.reports import mart_totals
from shelfmart.plans import AS_OF, DATA_SOURCE
from shelfmart.sources.inputs import input_path, read_for_parsing, read_input
from shelfmart.warehouse import Warehouse

INCREMENTAL_LOADS = 3


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staging_books")


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: star.Dimension
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    load_dimension(_read_listings(spark, data_dir), warehouse, dimension)
    return warehouse.dimension(dimension).read()


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged listings and return the fact table joined to its six dimensions."""
    warehouse = Warehouse.in_scratch(spark)
    load_star(_read_listings(spark, data_dir), warehouse)
    dims = (
        star.PRODUCT,
        star.AUTHOR,
        star.PUBLISHER,
        star.SUPPLIER,
        star.CATEGORY,
        star.DATE,
    )
    facts = warehouse.star().flattened()
    return facts.selectExpr(
        "fact_id AS ingest_seq",
        "batch_id",
        "fact_id",
        *[dimension.id_column for dimension in dims],
        *[name for dimension in dims for name in dimension.attributes],
        *star.MEASURES,
    )


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table with six foreign keys and six measures per staged listing."""
    warehouse = Warehouse.in_scratch(spark)
    load_star(_read_listings(spark, data_dir), warehouse)
    return warehouse.fact.read().drop(*MONTH_KEY)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts and new dimension members per batch after three loads and a last-batch replay."""
    warehouse = Warehouse.in_scratch(spark)
    listings = _read_listings(spark, data_dir)
    for batches in ordered.split_into_ranges(listings, "batch_id", INCREMENTAL_LOADS):
        load_star(batches, warehouse)
    load_star(listings, warehouse, [last_batch_id(listings)])
    return star.summarize_batches(warehouse.star())


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, ingest the CSV files incrementally and return monthly fact counts and sales."""
    warehouse = Warehouse.in_scratch(spark)
    lines = read_for_parsing(spark, data_dir, "csv_lines")
    warehouse.staging.start_from(input_path(data_dir, "staging_books"))
    load_star(warehouse.staging.read(), warehouse)
    was_imported = F.col("batch_id") > last_batch_id(warehouse.staging.read())

    deliveries = ordered.split_into_ranges(lines, "file_id", INCREMENTAL_LOADS)
    deliveries.insert(1, lines.limit(0))
    for delivery_number, delivery in enumerate(deliveries, start=1):
        imports.ingest_delivery(delivery, delivery_number, warehouse)
    imports.csv_to_warehouse(deliveries[-1], len(deliveries), warehouse)

    fact_counts = (
        warehouse.fact.read()
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(was_imported).alias("imported_rows"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("author_id").alias("authors"),
        )
    )
    sales = (
        warehouse.sales_mart.read()
        .groupBy(*MONTH_KEY)
        .agg(*mart_totals())
        .drop("book_count")
    )
    return fact_counts.join(sales, list(MONTH_KEY), "left").fillna(
        0, ["total_sold", "total_revenue"]
    )


def _build_extended_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    listings = _read_listings(spark, data_dir)
    holidays = read_input(spark, data_dir, "holidays")
    extended.load_extended_warehouse(listings, holidays, warehouse, DATA_SOURCE)
    return warehouse


def extended_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extended warehouse and return its fact table joined to its six dimensions."""
    return denormalize_facts(
        extended.read_loaded_tables(_build_extended_warehouse(spark, data_dir))
    )


def extended_warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extended warehouse and return each quality rule's results and action taken."""
    warehouse = _build_extended_warehouse(spark, data_dir)
    extended.publish_extended_warehouse(warehouse, AS_OF)
    return (
        rules_log(warehouse)
        .read()
        .select(
            "table_name",
            "rule_name",
            "rule_description",
            "severity",
            "records_checked",
            "records_failed",
            "action_taken",
            "records_published",
        )
    )


def load_dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged authors into the existing author dimension and return the result."""
    warehouse = Warehouse.in_scratch(spark).starting_from(data_dir)
    load_dimension(_read_listings(spark, data_dir), warehouse, star.AUTHOR)
    previous_id_expr = "IF(first_seq IS NULL, author_id, NULL) AS previous_id"
    authors = warehouse.dimension(star.AUTHOR).read()
    return authors.selectExpr("author_name", "author_id", previous_id_expr)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to new staged authors, continuing from existing keys."""
    existing = read_input(spark, data_dir, "stored_authors")
    new_authors = star.find_missing_members(
        star.AUTHOR, _read_listings(spark, data_dir), existing
    )
    author_names = new_authors.select("author_name")
    return ordered.assign_surrogate_keys(
        author_names, existing, ["author_name"], "author_id"
    )


def load_dim_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the publisher dimension with one row per trimmed name."""
    return _load_dimension(spark, data_dir, star.PUBLISHER)


def load_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier dimension with one row per trimmed name."""
    return _load_dimension(spark, data_dir, star.SUPPLIER)


def load_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category dimension with one row per three-level category path."""
    return _load_dimension(spark, data_dir, star.CATEGORY)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension, keeping each product's first-seen URL and cover image."""
    return _load_dimension(spark, data_dir, star.PRODUCT).selectExpr(
        "first_seq AS product_first_seq", "product_id", *star.PRODUCT.attributes
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension at timestamp grain and populate its five calendar columns."""
    warehouse = Warehouse.in_scratch(spark)
    load_dimension(_read_listings(spark, data_dir), warehouse, star.DATE)
    fill_calendar_columns(warehouse)
    dates = warehouse.dimension(star.DATE).read()
    return dates.select("time_collect", "date_id", *star.CALENDAR_COLUMNS)


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily calendar for the crawled years with weeks, quarters, holidays and workdays."""
    year_range = calendar.collected_years(_read_listings(spark, data_dir))
    return calendar.calendar_dim(year_range, read_input(spark, data_dir, "holidays"))


def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's slug, normalized name and totals."""
    return profiles.author_profile(_read_listings(spark, data_dir))


def publisher_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's slug, book count and average rating."""
    return profiles.publisher_profile(_read_listings(spark, data_dir))


def supplier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's slug and product count."""
    return profiles.supplier_profile(_read_listings(spark, data_dir))


def publisher_supplier_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slug, product count and average rating for publishers and suppliers in one scan."""
    parties = profiles.build_party_profiles(
        _read_listings(spark, data_dir), "publisher", "supplier"
    )
    return parties.drop("total_sold")


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category hierarchy with the product count under each node."""
    return profiles.category_hierarchy(_read_listings(spark, data_dir))


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of author names along with the most common spelling."""
    return profiles.author_name_variants(_read_listings(spark, data_dir))


def coauthor_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per author, split equally among each book's co-authors."""
    return profiles.coauthor_credit(_read_listings(spark, data_dir))
