"""Queries that ingest CSV and JSON feeds and clean listings."""

from pyspark.sql import DataFrame, SparkSession

from shelfmart.jobs import feeds
from shelfmart.operators import cleaning, imputation
from shelfmart.plans import AS_OF, SEED
from shelfmart.schemas import LISTING
from shelfmart.sources.csv_feed import parse_csv_lines
from shelfmart.sources.inputs import read_for_parsing, read_input
from shelfmart.warehouse import Warehouse


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "csv_lines")


def _read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "json_snapshots")


def _read_imputation_pools(spark: SparkSession, data_dir: str) -> imputation.Pools:
    return imputation.Pools.of(read_input(spark, data_dir, "fill_pools"))


def csv_staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with the well-formed CSV rows and return its contents."""
    warehouse = Warehouse.in_scratch(spark)
    feeds.csv_staging_refresh(_read_csv_lines(spark, data_dir), warehouse)
    return warehouse.staging.read().select("line_id", "file_id", *LISTING)


def csv_clean_for_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed CSV rows with missing values imputed using a fixed seed."""
    warehouse = Warehouse.in_scratch(spark)
    lines = _read_csv_lines(spark, data_dir)
    pools = _read_imputation_pools(spark, data_dir)
    feeds.csv_clean_for_import(lines, warehouse, pools, SEED, AS_OF)
    return warehouse.table(feeds.CLEANING_REPORT).read()


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce prices, discount and timestamp in well-formed CSV rows; impute no other fields."""
    valid_rows = parse_csv_lines(_read_csv_lines(spark, data_dir)).filter(
        "reject_reason IS NULL"
    )
    return cleaning.coerce_measures(valid_rows, AS_OF).select(
        "line_id",
        "original_price",
        "discount_price",
        "discount_percent",
        "time_collect",
    )


def conform_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the records of all readable JSON files to the 22-column listing schema."""
    records, _ = feeds.quarantine_malformed_json_files(
        _read_json_files(spark, data_dir), Warehouse.in_scratch(spark)
    )
    return records.select(*feeds.RECORD_KEY, *LISTING)


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all JSON files in order and return the resulting snapshot."""
    warehouse = Warehouse.in_scratch(spark)
    feeds.merge_snapshots(_read_json_files(spark, data_dir), warehouse)
    return warehouse.snapshot.read()


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append JSON records to staging, skipping duplicate URLs, and return each record's outcome."""
    warehouse = Warehouse.in_scratch(spark).starting_from(data_dir)
    feeds.staging_append(_read_json_files(spark, data_dir), warehouse)
    return warehouse.table(feeds.APPEND_REPORT).read()


def replace_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls and missing-value placeholders in staged listings with per-column defaults."""
    cleaned = cleaning.replace_missing(read_input(spark, data_dir, "staging_books"))
    return cleaned.select("ingest_seq", *cleaning.REPORTING_DEFAULTS)


def correct_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct known scrape errors in the prices, discount percent and weight of staged listings."""
    corrected = cleaning.correct_scrape_errors(
        read_input(spark, data_dir, "staging_books")
    )
    numeric_columns = ["original_price", "discount_price", "discount_percent", "weight"]
    return corrected.select("ingest_seq", *numeric_columns, "corrected_fields")


def impute_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in staged listings using a fixed seed."""
    listings = read_input(spark, data_dir, "staging_books")
    return imputation.impute_listings(
        listings, "ingest_seq", _read_imputation_pools(spark, data_dir), SEED
    )
