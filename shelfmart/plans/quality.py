"""Queries that measure and enforce data quality."""

from pyspark.sql import DataFrame, SparkSession

from shelfmart.jobs import quality as quality_jobs
from shelfmart.operators.quality import TABLE_EXPECTATIONS, get_staging_rules
from shelfmart.plans import AS_OF
from shelfmart.sources.inputs import read_input
from shelfmart.warehouse import Warehouse


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return each table's counts of rows, incomplete rows and duplicate keys."""
    warehouse = Warehouse.in_scratch(spark)
    tables = {name: read_input(spark, data_dir, name) for name in TABLE_EXPECTATIONS}
    quality_jobs.log_profiles(tables, warehouse, AS_OF)
    return warehouse.table(quality_jobs.PROFILE_LOG).read().drop("check_time")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return violation counts and sample failed records for each staging quality rule."""
    warehouse = Warehouse.in_scratch(spark)
    listings = read_input(spark, data_dir, "staging_books")
    rules = get_staging_rules(read_input(spark, data_dir, "catalog_books"))
    quality_jobs.log_rule_checks(listings, warehouse, AS_OF, rules)
    metric_columns = [
        "records_checked",
        "records_passed",
        "records_failed",
        "failure_rate",
    ]
    rule_results = quality_jobs.rules_log(warehouse).read()
    return rule_results.select(
        "rule_name", "severity", *metric_columns, "sample_failed_records"
    )


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged listing's validation result and all of its rejection reasons, if any."""
    warehouse = Warehouse.in_scratch(spark)
    quality_jobs.validate_staging(
        read_input(spark, data_dir, "staging_books"), warehouse
    )
    validated = quality_jobs.validated_listings(warehouse).read()
    return validated.select("ingest_seq", "batch_id", "is_valid", "reasons")
