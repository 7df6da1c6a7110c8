"""Queries that track changes to each book over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.jobs import history as history_jobs
from shelfmart.jobs.star import last_batch_id
from shelfmart.operators import history, identity, versions
from shelfmart.plans import DATA_SOURCE
from shelfmart.sources.inputs import read_input
from shelfmart.warehouse import Warehouse


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staging_books")


def product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product history: one effective-dated version per attribute change."""
    return versions.build_product_scd2(_read_listings(spark, data_dir))


def product_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch into the stored SCD Type 2 history and return the changed versions."""
    warehouse = Warehouse.in_scratch(spark)
    listings = _read_listings(spark, data_dir)
    batch_id = last_batch_id(listings)
    history_jobs.rebuild_history(
        listings.filter(F.col("batch_id") != batch_id), warehouse
    )
    history_jobs.merge_batch_into_history(listings, warehouse, batch_id)
    return warehouse.table(history_jobs.CHANGES_REPORT).read()


def fact_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listing with a date key, revenue, flags and its point-in-time product version."""
    listings = _read_listings(spark, data_dir)
    return versions.build_enriched_facts(
        listings, versions.build_product_scd2(listings), DATA_SOURCE
    )


def sales_from_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each book's monthly sales from increases in its cumulative sales counter."""
    return history.sales_from_counters(_read_listings(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's periods of constant selling price."""
    return history.price_history(_read_listings(spark, data_dir))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned books per month."""
    return history.assortment_churn(_read_listings(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group slugs that identify the same book across URL changes and reprints."""
    return identity.resolve_product_identities(_read_listings(spark, data_dir))
