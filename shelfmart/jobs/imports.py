"""CSV import pipeline: each delivery overwrites staging and is appended to the star schema."""

from pyspark.sql import DataFrame

from shelfmart.jobs import Report
from shelfmart.jobs.feeds import csv_staging_refresh
from shelfmart.jobs.marts import refresh_marts
from shelfmart.jobs.star import load_new_batches
from shelfmart.warehouse import Warehouse


def ingest_delivery(lines: DataFrame, delivery_no: int, warehouse: Warehouse) -> Report:
    """Stage a delivery and load it into the star schema. Delivery numbers must be increasing.

    Repeating the last number, e.g. after an interrupted run, only completes the load. Previously
    staged rows are loaded first, so overwriting staging loses no data.
    """
    last_delivery_no = warehouse.staging.marks().get("delivery_no")
    report = {}
    if last_delivery_no is not None and delivery_no < last_delivery_no:
        raise ValueError(
            f"Delivery {delivery_no} comes after delivery {last_delivery_no}."
        )
    if delivery_no != last_delivery_no:
        load_new_batches(warehouse.staging.read(), warehouse)
        report = csv_staging_refresh(lines, warehouse, delivery_no=delivery_no)
    return report | load_new_batches(warehouse.staging.read(), warehouse)


def csv_to_warehouse(
    lines: DataFrame, delivery_no: int, warehouse: Warehouse
) -> Report:
    """Load a delivery into the star schema and rebuild both marts."""
    return ingest_delivery(lines, delivery_no, warehouse) | refresh_marts(warehouse)
