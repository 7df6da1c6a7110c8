"""Queries over stored list pages, product pages and the crawl log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.extraction import fields, links, raw_fields
from shelfmart.functions.numbers import total, sum_money
from shelfmart.functions.times import MONTH_KEY
from shelfmart.jobs import chain
from shelfmart.jobs import crawl as crawl_jobs
from shelfmart.jobs.exports import Bundle
from shelfmart.operators import crawl, crawl_log
from shelfmart.operators.imputation import Pools
from shelfmart.plans import AS_OF, SEED
from shelfmart.schemas import LISTING, REVENUE
from shelfmart.sources.inputs import read_for_parsing, read_input
from shelfmart.sources.scratch import materialize
from shelfmart.warehouse import Warehouse

STALE_BEFORE = datetime(2025, 10, 1)


def _read_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "list_pages")


def _read_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "product_pages")


def _extract_raw_fields(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    pages = _read_product_pages(spark, data_dir).select("fetch_id", "html")
    return raw_fields.extract_product_fields(pages, parts=parts)


def extract_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product links from each list page, in page order."""
    product_links = links.extract_product_links(_read_list_pages(spark, data_dir))
    return product_links.select("list_id", "link_no", "run_id", "page_no", "url")


def unseen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product URLs that are missing from the catalog and should be fetched next."""
    product_links = links.extract_product_links(_read_list_pages(spark, data_dir))
    return crawl.find_unseen_urls(
        product_links, read_input(spark, data_dir, "catalog_books")
    )


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts per list page, with running totals and where each run stopped."""
    link_statuses = crawl.join_links_to_listings(
        links.parse_list_pages(_read_list_pages(spark, data_dir)),
        fields.page_statuses(_read_product_pages(spark, data_dir).drop("fetched_at")),
    )
    return crawl.compute_page_yield(materialize(link_statuses))


def extract_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw, unparsed fields from each product page."""
    return _extract_raw_fields(
        spark, data_dir, *raw_fields.LISTING_PARTS, "candidates"
    ).selectExpr(
        "fetch_id",
        "title",
        "breadcrumbs",
        "specs.label AS spec_labels",
        "specs.value AS spec_values",
        "price_texts",
        "party_blocks",
        "image_src",
        "image_data_src",
        "rating_text",
        "sold_text",
    )


def resolve_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list price, selling price and discount for each product page."""
    return fields.resolve_prices(_extract_raw_fields(spark, data_dir, "prices")).select(
        "fetch_id",
        "price_found",
        "original_price",
        "discount_price",
        "discount_percent",
    )


def normalize_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication year, page count, weight (kg) and dimensions for each product page."""
    specs = fields.normalize_specs(_extract_raw_fields(spark, data_dir, "specs"))
    return specs.select(
        "fetch_id", "publish_year", "page_count", "weight", "dimensions"
    )


def resolve_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category levels for each product page under the current and legacy rules."""
    current_columns = ["category_1", "category_2", "category_3"]
    raw = _extract_raw_fields(spark, data_dir, "crumbs", "legacy")
    categories = fields.resolve_legacy_categories(fields.resolve_categories(raw))
    return categories.select(
        "fetch_id", *current_columns, "legacy_category_2", "legacy_category_3"
    )


def resolve_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author, publisher and supplier for each product page."""
    parties = fields.resolve_parties(
        _extract_raw_fields(spark, data_dir, "specs", "parties")
    )
    return parties.select("fetch_id", "author", "publisher", "supplier")


def resolve_cover_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of the actual cover image for each product page."""
    return fields.resolve_cover_image(
        _extract_raw_fields(spark, data_dir, "cover")
    ).select("fetch_id", "url_img")


def normalize_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star rating for each product page."""
    return fields.normalize_rating(
        _extract_raw_fields(spark, data_dir, "rating")
    ).select("fetch_id", "rating")


def normalize_sold_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sold count for each product page, as a label and as a number."""
    sold_counts = fields.normalize_sold_count(
        _extract_raw_fields(spark, data_dir, "counter")
    )
    return sold_counts.select(
        "fetch_id", "sold_count", "sold_count_numeric", "units_bare_k"
    )


def pages_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listing or quarantine reason for each product page."""
    warehouse = Warehouse.in_scratch(spark)
    crawl_jobs.extract_listings(_read_product_pages(spark, data_dir), warehouse)
    return (
        crawl_jobs.extracted_pages(warehouse)
        .read()
        .select("fetch_id", "status", *LISTING)
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of accepted pages from which each field was extracted."""
    return crawl.compute_extraction_coverage(
        fields.pages_to_listings(_read_product_pages(spark, data_dir))
    )


def crawl_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the crawl job loads into an empty staging table."""
    warehouse = Warehouse.in_scratch(spark)
    crawl_jobs.crawl_to_staging(
        _read_list_pages(spark, data_dir),
        _read_product_pages(spark, data_dir),
        warehouse,
    )
    return warehouse.staging.read().select(*crawl.LINK_KEY, "fetch_id", *LISTING)


def legacy_crawl_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that the legacy crawl job inserts into the catalog, before imputation."""
    warehouse = Warehouse.in_scratch(spark).starting_from(data_dir)
    pools = Pools.of(read_input(spark, data_dir, "fill_pools"))
    crawl_jobs.legacy_crawl_to_catalog(
        _read_list_pages(spark, data_dir),
        _read_product_pages(spark, data_dir),
        warehouse,
        pools,
        SEED,
        AS_OF,
    )
    inserted = warehouse.table(crawl_jobs.INSERTED_REPORT).read()
    return inserted.select(
        "url",
        "id_book",
        "run_id",
        "title",
        "author",
        "publisher",
        "category_2",
        "category_3",
        "original_price",
        "discount_price",
        "url_img",
        "time_collect",
    )


def pages_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline and aggregate its exported sales data by month and category."""
    warehouse = Warehouse.in_scratch(spark)
    report = chain.pages_to_reports(
        _read_list_pages(spark, data_dir),
        _read_product_pages(spark, data_dir),
        warehouse,
        AS_OF,
    )
    exported = Bundle(spark, report["bi_export"]["location"]).read_text("sales_data")
    return exported.groupBy(
        *[F.col(name).cast("int") for name in MONTH_KEY], "category"
    ).agg(
        total(F.col("total_sold").cast("bigint")).alias("total_sold"),
        sum_money(F.col("total_revenue").cast(REVENUE)).alias("total_revenue"),
        total(F.col("record_count").cast("bigint")).alias("record_count"),
        F.count_distinct("author_name").alias("authors"),
    )


def crawl_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged duration, counts, throughput and status of each crawl run."""
    warehouse = Warehouse.in_scratch(spark)
    runs = read_input(spark, data_dir, "crawl_runs")
    crawl_jobs.write_crawl_log(
        runs, read_input(spark, data_dir, "crawl_attempts"), warehouse
    )
    return warehouse.table(crawl_jobs.CRAWL_LOG).read()


def crawl_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the crawl log with the stored pages and return each run's mismatched URLs."""
    statuses = fields.page_statuses(
        _read_product_pages(spark, data_dir).drop("fetched_at")
    )
    return crawl_log.find_crawl_log_mismatches(
        read_input(spark, data_dir, "crawl_attempts"), statuses
    )


def recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog URLs to recrawl because their last attempts failed or their data is stale."""
    return crawl_log.recrawl_queue(
        read_input(spark, data_dir, "catalog_books"),
        read_input(spark, data_dir, "staging_books"),
        read_input(spark, data_dir, "crawl_attempts"),
        STALE_BEFORE,
    )
