"""Refreshes the data marts and reconciles them against staging."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.times import MONTH_KEY, in_months, wall_clock
from shelfmart.jobs import Report
from shelfmart.jobs.audits import require_unique
from shelfmart.jobs.star import (
    find_changed_batches,
    fill_calendar_columns,
    load_new_batches,
)
from shelfmart.operators import marts
from shelfmart.operators.history import collected_since
from shelfmart.operators.keyed import join_skewed
from shelfmart.operators.reconciliation import find_metric_mismatches, listing_fates
from shelfmart.operators.sketches import IS_SUMMARIZED, distinct_summaries
from shelfmart.operators.star import StarSchema
from shelfmart.session import run_concurrently
from shelfmart.warehouse import Warehouse

LISTING_OUTCOMES_REPORT = "reports/listing_fates"
DIFFERENCES_REPORT = "reports/reconciliation_differences"


def refresh_sales_mart(warehouse: Warehouse) -> Report:
    """Rebuild the monthly sales mart from the star schema."""
    return {
        "sales_mart": warehouse.sales_mart.replace(
            marts.sales_mart(warehouse.star())
        ).count()
    }


def refresh_monthly_chart(warehouse: Warehouse) -> Report:
    """Rebuild the monthly ranking of the ten best-selling products from the star schema."""

    def audit(ranking: DataFrame) -> None:
        require_unique(
            ranking, *MONTH_KEY, "product_id", problem="A month charts a product twice"
        )

    ranking = marts.top_products_monthly(
        marts.aggregate_by_product_month(warehouse.star())
    )
    return {"top_10_monthly": warehouse.top_10_monthly.replace(ranking, audit).count()}


def refresh_marts(warehouse: Warehouse) -> Report:
    """Rebuild both marts from the star schema. A mart that fails keeps its previous version."""
    steps = (fill_calendar_columns, refresh_sales_mart, refresh_monthly_chart)
    _, sales_report, ranking_report = run_concurrently(
        warehouse.spark, *[partial(step, warehouse) for step in steps]
    )
    return sales_report | ranking_report


def _build_mart_rows(
    listings: DataFrame, warehouse: Warehouse, months: Sequence[tuple[int, int]]
) -> DataFrame:
    """Build mart rows for `months`, reusing IDs from the star schema or, if absent, the mart."""
    if warehouse.fact.exists():
        load_new_batches(listings, warehouse)
        facts = warehouse.fact.read().filter(in_months(months))
        return marts.sales_mart(StarSchema(facts, warehouse.members()))
    is_recent = collected_since(listings, wall_clock(datetime(*min(months), 1)))
    rebuilt_df = marts.build_sales_mart_from_listings(
        listings, only=is_recent & in_months(months)
    )
    existing_df = warehouse.sales_mart.read()
    author_ids = existing_df.groupBy("author_name").agg(
        F.min("author_id").alias("known_id")
    )
    return join_skewed(rebuilt_df, author_ids, "author_name").withColumn(
        "author_id", F.coalesce("known_id", "author_id")
    )


def apply_batch_to_mart(
    listings: DataFrame, warehouse: Warehouse, batch_id: int
) -> Report:
    """Rebuild only the monthly partitions of the sales mart that a batch affects.

    `listings` holds all staged rows, including the batch. Each affected month is fully
    re-aggregated from them, so applying a batch is idempotent.
    """
    in_batch = F.col("batch_id") == batch_id
    existing_df = warehouse.sales_mart.read()
    affected_months = marts.find_affected_months(
        listings.filter(in_batch), listings.filter(~in_batch), existing_df
    )
    if months := sorted(affected_months.collect()):
        rebuilt_df = _build_mart_rows(listings, warehouse, months)
        warehouse.sales_mart.replace_partitions(rebuilt_df, months)
    return {"rebuilt_months": [f"{year}-{month:02d}" for year, month in months]}


def summarize_batches(listings: DataFrame, warehouse: Warehouse) -> Report:
    """Upsert distinct-count sketches for the batches in `listings`, leaving others unchanged."""
    table = warehouse.distinct_summaries
    summaries = distinct_summaries(listings)
    unchanged_df = table.read().join(
        listings.select("batch_id").distinct(), "batch_id", "left_anti"
    )
    return {"summaries": table.replace(unchanged_df.unionByName(summaries)).count()}


def summarize_new_batches(listings: DataFrame, warehouse: Warehouse) -> None:
    """Compute sketches for batches whose staged and summarized listing counts differ."""
    staged_counts = listings.filter(IS_SUMMARIZED).groupBy("batch_id").count()
    summarized_counts = (
        warehouse.distinct_summaries.read().groupBy("batch_id").sum("listings")
    )
    if (
        pending_df := find_changed_batches(listings, staged_counts, summarized_counts)
    ) is not None:
        summarize_batches(pending_df, warehouse)


def reconcile(listings: DataFrame, warehouse: Warehouse) -> Report:
    """Write the outcomes of the staged rows and any metric mismatches in the fact table or mart."""
    outcomes = warehouse.table(LISTING_OUTCOMES_REPORT).replace(listing_fates(listings))
    mismatches = find_metric_mismatches(
        outcomes, warehouse.fact.read(), warehouse.sales_mart.read()
    )
    return {
        "differences": warehouse.table(DIFFERENCES_REPORT).replace(mismatches).count()
    }
