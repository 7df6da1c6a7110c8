"""Ingests CSV and JSON feeds into staging and the snapshot, and quarantines malformed input."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.jobs import Report
from shelfmart.jobs.audits import require_no_violations
from shelfmart.operators.cleaning import conform_listings
from shelfmart.operators.imputation import Pools, clean_for_import
from shelfmart.operators.merging import (
    APPENDED,
    find_snapshot_additions,
    with_append_outcome,
)
from shelfmart.operators.ordered import with_row_number
from shelfmart.schemas import LISTING
from shelfmart.sources.csv_feed import parse_csv_lines
from shelfmart.sources.database import Database
from shelfmart.sources.formats import CSV
from shelfmart.sources.json_feed import parse_json_files
from shelfmart.sources.scratch import materialize
from shelfmart.warehouse import Warehouse

CSV_QUARANTINE = "quarantine/csv_lines"
JSON_QUARANTINE = "quarantine/json_files"
CLEANED_CSV = "exports/cleaned_listings"
CLEANING_REPORT = "reports/cleaned_listings"
APPEND_REPORT = "reports/append_outcomes"

RECORD_KEY = ["snapshot_id", "record_no"]


def _get_high_water_marks(warehouse: Warehouse) -> dict[str, int]:
    """Return the highest `batch_id` and `ingest_seq` ever staged, including before a refresh."""
    staging = warehouse.staging
    columns = ("batch_id", "ingest_seq")
    if not staging.exists():
        return dict.fromkeys(columns, 0)
    marks = staging.marks()
    max_values = staging.read_newest().agg(*map(F.max, columns)).first()
    return {
        name: max(value or 0, marks.get(name, 0))
        for name, value in zip(columns, max_values)
    }


def _assign_ingest_ids(
    df: DataFrame, last_ids: dict[str, int], order: Sequence[str]
) -> DataFrame:
    if len(order) == 1:
        min_value = df.select(F.min(order[0])).scalar()
        offset = F.greatest(
            last_ids["ingest_seq"] + 1 - min_value.cast("bigint"), F.lit(0)
        )
        ingest_seq = F.col(order[0]) + offset
    else:
        df = with_row_number(df, order, "ingest_seq")
        ingest_seq = F.col("ingest_seq") + last_ids["ingest_seq"]
    return df.withColumns(
        {"ingest_seq": ingest_seq, "batch_id": F.lit(last_ids["batch_id"] + 1)}
    )


def assign_next_batch_ids(
    df: DataFrame, warehouse: Warehouse, order: Sequence[str]
) -> DataFrame:
    """Assign a new `batch_id` and unused `ingest_seq` values, sorted by the unique key `order`."""
    return _assign_ingest_ids(df, _get_high_water_marks(warehouse), order)


def quarantine_malformed_csv_lines(
    lines: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, Report]:
    """Return parsed valid lines. Overwrite the quarantine with malformed lines and reasons."""
    parsed_df = materialize(parse_csv_lines(lines))
    rejected_df = parsed_df.filter("reject_reason IS NOT NULL").drop(*LISTING)
    quarantined_df = warehouse.table(CSV_QUARANTINE).replace(rejected_df)
    return parsed_df.filter("reject_reason IS NULL"), {
        "quarantined_lines": quarantined_df.count()
    }


def quarantine_malformed_json_files(
    files: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, Report]:
    """Return records from valid files. Overwrite the quarantine with malformed files and reasons."""
    parsed_df = materialize(parse_json_files(files))
    rejected_df = parsed_df.filter("reject_reason IS NOT NULL").select(
        "snapshot_id", "reject_reason"
    )
    quarantined_df = warehouse.table(JSON_QUARANTINE).replace(rejected_df)
    records = parsed_df.filter("reject_reason IS NULL").drop("reject_reason")
    return records, {"unreadable_files": quarantined_df.count()}


def overwrite_staging(
    listings: DataFrame, warehouse: Warehouse, order: Sequence[str], **marks: int
) -> Report:
    """Overwrite staging with the listings. The old data remains until the write completes.

    The previous high-water marks are saved in the table's metadata, along with any given `marks`.
    """
    last_ids = _get_high_water_marks(warehouse)
    staged_df = warehouse.staging.replace(
        _assign_ingest_ids(listings, last_ids, order), **last_ids, **marks
    )
    return {"staged_rows": staged_df.count()}


def csv_staging_refresh(lines: DataFrame, warehouse: Warehouse, **marks: int) -> Report:
    """Overwrite staging with the contents of CSV files."""
    parsed_df, report = quarantine_malformed_csv_lines(lines, warehouse)
    listings = conform_listings(parsed_df, keep=["line_id", "file_id"])
    return overwrite_staging(listings, warehouse, ["line_id"], **marks) | report


def database_staging_refresh(
    database: Database, table: str, id_col: str, warehouse: Warehouse
) -> Report:
    """Overwrite staging with a database table of listings, ordered by its unique `id_col`.

    Missing listing columns get their defaults. The rows are materialized first, so downstream steps
    see the same data even if the source table is still being written to.
    """
    source_df = database.read_table(warehouse.spark, table, None, split_by=id_col)
    listings = materialize(conform_listings(source_df, keep=[id_col], fill_nulls=False))
    id_counts = listings.groupBy(id_col).count()
    require_no_violations(
        id_counts.filter(F.isnull(id_col) | (id_counts["count"] > 1)),
        f"{id_col} is no row id",
    )
    return overwrite_staging(listings, warehouse, [id_col])


def csv_clean_for_import(
    lines: DataFrame, warehouse: Warehouse, pools: Pools, seed: int, now: datetime
) -> Report:
    """Write CSV files with missing values imputed, and a report of the imputations per line."""
    parsed_df, report = quarantine_malformed_csv_lines(lines, warehouse)
    cleaned_df = clean_for_import(parsed_df, "line_id", pools, seed, now)
    written_df = warehouse.table(CLEANING_REPORT).replace(cleaned_df)
    export_table = warehouse.table(CLEANED_CSV, LISTING, CSV)
    export_table.replace(written_df)
    return {
        "cleaned_rows": written_df.count(),
        "location": export_table.locations()[0],
    } | report


def staging_append(
    files: DataFrame, warehouse: Warehouse, unique_url: bool = True
) -> Report:
    """Append records from JSON files to staging and write a report of each record's outcome.

    With `unique_url`, a record is rejected if its URL is already staged or came earlier in the feed.
    Staged rows keep their source file and position, which makes reruns idempotent.
    """
    records, report = quarantine_malformed_json_files(files, warehouse)
    staged_df = warehouse.staging.read()
    if unique_url:
        json_sourced_df = staged_df.filter("snapshot_id IS NOT NULL")
        other_files_df = json_sourced_df.join(files, "snapshot_id", "left_anti")
        other_sources_df = staged_df.filter("snapshot_id IS NULL").unionByName(
            other_files_df
        )
        records = materialize(
            with_append_outcome(records, other_sources_df, RECORD_KEY)
        )
    else:
        records = records.withColumn("outcome", F.lit(APPENDED))

    pending_df = records.filter(F.col("outcome") == APPENDED).join(
        staged_df, RECORD_KEY, "left_anti"
    )
    appended_df = warehouse.staging.append(
        assign_next_batch_ids(pending_df, warehouse, RECORD_KEY)
    )
    warehouse.table(APPEND_REPORT).replace(
        records.select(*RECORD_KEY, "url", "outcome")
    )
    return {"appended_rows": appended_df.count()} | report


def add_to_snapshot(records: DataFrame, warehouse: Warehouse) -> Report:
    """Append records whose URL is not already in the snapshot or under a lower `snapshot_id`."""
    existing_df = warehouse.snapshot.read()
    added_count = warehouse.snapshot.append(
        find_snapshot_additions(existing_df, records)
    ).count()
    return {
        "new_records": added_count,
        "total_records": existing_df.count() + added_count,
    }


def merge_snapshots(files: DataFrame, warehouse: Warehouse) -> Report:
    """Merge the JSON output of multiple crawls into the snapshot."""
    records, report = quarantine_malformed_json_files(files, warehouse)
    return add_to_snapshot(records, warehouse) | report
