"""Maintains the SCD Type 2 product history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.jobs import Report
from shelfmart.jobs.audits import require_no_violations
from shelfmart.operators import versions
from shelfmart.session import run_concurrently
from shelfmart.sources.scratch import materialize
from shelfmart.warehouse import Warehouse

CHANGES_REPORT = "reports/history_changes"


def _audit_history(history: DataFrame) -> None:
    require_no_violations(
        versions.find_invalid_versions(history), "Versions don't follow each other"
    )


def rebuild_history(listings: DataFrame, warehouse: Warehouse) -> Report:
    """Rebuild the full product history from the listings."""
    written_df = warehouse.product_history.replace(
        versions.build_product_scd2(listings), _audit_history
    )
    return {"versions": written_df.count()}


def merge_batch_into_history(
    listings: DataFrame, warehouse: Warehouse, batch_id: int
) -> Report:
    """Recompute the versions of the books in a batch and write a change report.

    `listings` holds all staged rows, including the batch. Every batch must be merged, in any order.
    """
    affected_books = materialize(
        versions.find_affected_books(listings.filter(F.col("batch_id") == batch_id))
    )
    history = warehouse.product_history.read()
    old_df = history.join(affected_books, "slug", "left_semi")
    new_df = materialize(versions.rebuild_versions(history, listings, affected_books))
    # Write the report first: once the history is published, a rerun would find no changes.
    _, change_count = run_concurrently(
        warehouse.spark,
        lambda: _audit_history(new_df),
        lambda: warehouse.table(CHANGES_REPORT)
        .replace(versions.history_changes(old_df, new_df))
        .count(),
    )
    warehouse.product_history.replace(
        history.join(affected_books, "slug", "left_anti").unionByName(new_df)
    )
    return {"changed_versions": change_count}
