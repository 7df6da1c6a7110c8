"""Tests that jobs write the same rows when input tasks fail partway through and are retried."""

from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfmart.jobs import catalog, crawl, feeds, star
from shelfmart.session import run_concurrently
from shelfmart.warehouse import Warehouse
from tests import awkward
from tests.support import NOW, assert_same_rows, create_df, pools, records


def clean_csv(lines: DataFrame, warehouse: Warehouse) -> None:
    fill_pools = pools(warehouse.spark, publisher=["Một", "Hai"])
    feeds.csv_clean_for_import(lines, warehouse, fill_pools, seed=1, now=NOW)


# Job name -> (job function, input table names, output reader).
JOBS = {
    "star": (
        star.load_star,
        ["staging_books"],
        lambda warehouse: warehouse.star().flattened(),
    ),
    "crawl": (
        crawl.crawl_to_staging,
        ["list_pages", "product_pages"],
        lambda warehouse: warehouse.staging.read(),
    ),
    "upsert": (
        partial(catalog.catalog_upsert, now=NOW),
        ["staging_books"],
        lambda warehouse: warehouse.catalog.read(),
    ),
    "stand-ins": (
        clean_csv,
        ["csv_lines"],
        lambda warehouse: warehouse.table(feeds.CLEANING_REPORT).read(),
    ),
}


def failing_once(rows: DataFrame) -> DataFrame:
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost by the test")

    return rows.repartition(3).mapInArrow(fail_first_attempt, rows.schema)


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_produce_same_rows_and_ids(spark, tmp_path, name):
    job, input_names, read_output = JOBS[name]
    tables = awkward.generate_tables(seed=4)
    inputs = [create_df(spark, table, tables[table]) for table in input_names]
    baseline_warehouse, retry_warehouse = (
        Warehouse(spark, str(tmp_path / run)) for run in ("calm", "troubled")
    )
    run_concurrently(
        spark,
        partial(job, *inputs, baseline_warehouse),
        partial(job, *map(failing_once, inputs), retry_warehouse),
    )
    expected = records(read_output(baseline_warehouse))
    assert expected
    assert_same_rows(read_output(retry_warehouse), expected)
