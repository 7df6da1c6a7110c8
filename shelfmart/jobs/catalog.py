"""Jobs that load, upsert, backfill and repair the catalog table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.times import wall_clock
from shelfmart.jobs import Report
from shelfmart.jobs.feeds import RECORD_KEY, quarantine_malformed_json_files
from shelfmart.operators import upkeep
from shelfmart.operators.catalog_stats import catalog_totals
from shelfmart.operators.imputation import Pools, repair_incomplete
from shelfmart.operators.merging import new_books, upsert_catalog
from shelfmart.session import run_concurrently
from shelfmart.sources.scratch import materialize
from shelfmart.warehouse import Warehouse

NO_URL_QUARANTINE = "quarantine/records_without_url"


def json_catalog_load(
    files_df: DataFrame, warehouse: Warehouse, now: datetime
) -> Report:
    """Insert books with new URLs from JSON files. Existing books are never updated."""
    records_df, report = quarantine_malformed_json_files(files_df, warehouse)

    def insert_new_books() -> int:
        new_books_df = new_books(
            warehouse.catalog.read(), records_df.filter("has_url"), RECORD_KEY, now
        )
        return warehouse.catalog.append(new_books_df).count()

    def quarantine_records() -> int:
        rejected_df = records_df.filter("NOT has_url").drop("has_url")
        return warehouse.table(NO_URL_QUARANTINE).replace(rejected_df).count()

    inserted_count, no_url_count = run_concurrently(
        warehouse.spark, insert_new_books, quarantine_records
    )
    totals = catalog_totals(warehouse.catalog.read()).first().asDict()
    return (
        {"inserted": inserted_count, "records_without_url": no_url_count}
        | report
        | totals
    )


def catalog_upsert(listings: DataFrame, warehouse: Warehouse, now: datetime) -> Report:
    """Atomically upsert the latest listing for each URL into the catalog."""
    merged_df = upsert_catalog(warehouse.catalog.read(), listings, now)
    imputed_fields = F.expr("IF(merge_action = 'kept', imputed_fields, NULL)")
    written_df = warehouse.catalog.replace(
        merged_df.withColumn("imputed_fields", imputed_fields)
    )
    counts = dict(written_df.groupBy("merge_action").count().collect())
    return {action: counts.get(action, 0) for action in ("inserted", "updated", "kept")}


def backfill_catalog(
    listings: DataFrame, warehouse: Warehouse, now: datetime
) -> Report:
    """Atomically backfill missing and imputed fields with values from listings."""
    backfilled_df = materialize(
        upkeep.backfill_catalog(warehouse.catalog.read(), listings)
    )
    is_backfilled = F.size("backfilled_fields") > 0
    updated_at = F.when(is_backfilled, wall_clock(now)).otherwise(F.col("updated_at"))
    warehouse.catalog.replace(backfilled_df.withColumn("updated_at", updated_at))
    return {"backfilled_books": backfilled_df.filter(is_backfilled).count()}


def repair_catalog(warehouse: Warehouse, pools: Pools, seed: int) -> Report:
    """Atomically impute missing values in incomplete books, keeping existing `imputed_fields`."""
    catalog_df = warehouse.catalog.read().withColumnRenamed(
        "imputed_fields", "earlier_marks"
    )
    repaired_df = repair_incomplete(catalog_df, pools, seed)
    imputed_fields = F.expr(
        "array_union(coalesce(earlier_marks, array()), imputed_fields)"
    )
    _, repaired_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.catalog.replace(
            repaired_df.withColumn("imputed_fields", imputed_fields)
        ),
        repaired_df.filter("size(imputed_fields) > 0").count,
    )
    return {"repaired_books": repaired_count}
