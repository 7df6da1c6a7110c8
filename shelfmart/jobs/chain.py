"""End-to-end pipeline from stored pages to staging, star schema, marts and BI exports."""

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.extraction.layouts import SHOP_LAYOUT, ShopLayout
from shelfmart.functions.times import wall_clock
from shelfmart.jobs import Report
from shelfmart.jobs.crawl import crawl_to_staging
from shelfmart.jobs.exports import export_bi_bundle
from shelfmart.jobs.marts import refresh_marts
from shelfmart.jobs.star import load_new_batches
from shelfmart.sources.tables import Table
from shelfmart.warehouse import Warehouse

_LOG_COLUMNS = {
    "chain_run": "bigint",
    "etl_step": "string",
    "status": "string",
    "message": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
}


def stage_log(warehouse: Warehouse) -> Table:
    """Return the ETL log: one row per stage attempt, with its report or error in `message`."""
    return warehouse.table("logs/etl", _LOG_COLUMNS)


def _run_stage_with_logging(
    log_table: Table, run_id: int, name: str, stage: Callable[[], Report]
) -> Report:
    started_at = datetime.now()

    def log_attempt(status: str, message: str) -> None:
        timestamps = map(wall_clock, (started_at, datetime.now()))
        values = [*map(F.lit, (run_id, name, status, message)), *timestamps]
        log_table.append(
            log_table.spark.range(1, numPartitions=1)
            .select(*values)
            .toDF(*_LOG_COLUMNS)
        )

    try:
        report = stage()
    except Exception as error:
        log_attempt("FAILED", f"{type(error).__name__}: {error}")
        raise
    log_attempt("SUCCESS", json.dumps(report))
    return report


def pages_to_reports(
    list_pages: DataFrame,
    product_pages: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    layout: ShopLayout = SHOP_LAYOUT,
) -> Report:
    """Run the four stages in order, resuming the previous run if it didn't complete."""
    stages = {
        "staging": lambda: crawl_to_staging(
            list_pages, product_pages, warehouse, layout
        ),
        "star": lambda: load_new_batches(warehouse.staging.read(), warehouse),
        "marts": lambda: refresh_marts(warehouse),
        "bi_export": lambda: export_bi_bundle(
            warehouse.sales_mart.read(), warehouse, now
        ),
    }
    log_table = stage_log(warehouse)
    successes_by_run = (
        log_table.read().filter("status = 'SUCCESS'").groupBy("chain_run")
    )
    last_run = (
        successes_by_run.agg(F.collect_set("etl_step"))
        .orderBy(F.desc("chain_run"))
        .first()
    )
    run_id, completed_stages = last_run or (1, [])
    if set(completed_stages) == set(stages):
        run_id, completed_stages = run_id + 1, []
    return {
        name: _run_stage_with_logging(log_table, run_id, name, stage)
        for name, stage in stages.items()
        if name not in completed_stages
    }
