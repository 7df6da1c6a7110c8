"""Tests for exactly-once star schema loads across staging refreshes, using synthetic feeds."""

import pytest

from shelfmart.jobs import feeds, imports
from shelfmart.jobs.audits import AuditError
from shelfmart.jobs.marts import summarize_new_batches
from shelfmart.jobs.star import load_new_batches
from shelfmart.sources.csv_feed import HEADER
from tests.support import csv_files, csv_line, staged, values


def delivery(spark, *titles: str):
    return csv_files(spark, [HEADER, *[csv_line(title=title) for title in titles]])


def test_ids_are_not_reused_after_empty_refresh(spark, warehouse):
    for titles in ("a", "", "bc"):
        feeds.csv_staging_refresh(delivery(spark, *titles), warehouse)
        assert load_new_batches(warehouse.staging.read(), warehouse) == {
            "fact_rows": len(titles)
        }
    facts = values(warehouse.star().flattened(), "fact_id", "batch_id", "title")
    assert facts == [(102, 1, "a"), (103, 2, "b"), (104, 2, "c")]


@pytest.mark.parametrize("ingest_seq", [2, 50])
def test_reused_batch_id_in_linked_files_loads_unless_ingest_seq_collides(
    spark, warehouse, tmp_path, ingest_seq
):
    linked_path = str(tmp_path / "linked")
    staging = warehouse.staging
    staged(spark, {}).write.parquet(linked_path)
    staging.start_from(linked_path)
    staging.append(
        feeds.assign_next_batch_ids(staged(spark, {}), warehouse, ["ingest_seq"])
    )
    load_new_batches(staging.read(), warehouse)

    staged(spark, {"batch_id": 2, "ingest_seq": ingest_seq}).write.parquet(
        linked_path, mode="append"
    )
    if ingest_seq == 2:
        with pytest.raises(AuditError, match="under one ingest_seq"):
            load_new_batches(staging.read(), warehouse)
    else:
        load_new_batches(staging.read(), warehouse)
        assert values(warehouse.fact.read(), "fact_id") == [1, 2, 50]
        next_batch = feeds.assign_next_batch_ids(
            staged(spark, {}), warehouse, ["ingest_seq"]
        )
        assert values(next_batch, "ingest_seq", "batch_id") == [(51, 3)]


def test_sketch_is_recomputed_when_batch_gains_rows(spark, warehouse):
    for row_count in (1, 2):
        summarize_new_batches(staged(spark, *[{}] * row_count), warehouse)
        assert values(warehouse.distinct_summaries.read(), "listings") == [row_count]


def test_interrupted_import_recovers_without_data_loss_or_duplicates(
    spark, warehouse, stop_before
):
    with stop_before("fact_book_sales"):
        imports.ingest_delivery(delivery(spark, "a"), 1, warehouse)
    with stop_before("sales_mart"):
        imports.csv_to_warehouse(delivery(spark, "a", "b"), 2, warehouse)
    assert (
        imports.csv_to_warehouse(delivery(spark, "a", "b"), 2, warehouse)["fact_rows"]
        == 0
    )
    assert values(warehouse.sales_mart.read(), "title", "record_count") == [
        ("a", 2),
        ("b", 1),
    ]
    with pytest.raises(ValueError, match="comes after"):
        imports.ingest_delivery(delivery(spark, "a"), 1, warehouse)
