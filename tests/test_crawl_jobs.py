"""Tests for restarting the crawl jobs and the end-to-end pipeline, using synthetic pages."""

import pytest
from pyspark.sql import functions as F

from shelfmart.extraction.fields import page_statuses
from shelfmart.extraction.links import parse_list_pages
from shelfmart.jobs import chain, crawl, exports
from shelfmart.operators.crawl import join_links_to_listings, compute_page_yield
from shelfmart.sources.scratch import materialize
from tests.support import NOW, catalog, create_df, pools, values

PRODUCT_TEMPLATE = """
    <h1>Book {}</h1><b>50.000 đ</b><div class="product-view-qty-num">Đã bán 3</div>
    <table><tr><th>Tác giả</th><td>An</td></tr></table>
"""


def stored_pages(spark, runs: dict[int, list[str]]):
    """Build the list page and product page DataFrames for the given crawl runs.

    `runs` maps each run ID to its list pages, written as one letter per linked book.
    Book `x` has a blocked product page and book `m` was never fetched.
    """
    item_template = '<div class="item-inner"><a href="/{}"></a></div>'
    fetch_metadata = {"fetched_at": "2025-05-05 10:00:00"}
    list_rows = [
        {
            "list_id": 10 * run_id + page_no,
            "run_id": run_id,
            "page_no": page_no,
            "url": "https://s.example/",
        }
        | {"html": "".join(map(item_template.format, books)), **fetch_metadata}
        for run_id, pages in runs.items()
        for page_no, books in enumerate(pages, 1)
    ]
    product_rows = [
        {
            "fetch_id": 1000 * run_id + ord(book),
            "run_id": run_id,
            "url": f"https://s.example/{book}",
        }
        | {
            "html": "<p>Wait" if book == "x" else PRODUCT_TEMPLATE.format(book),
            **fetch_metadata,
        }
        for run_id, pages in runs.items()
        for book in set("".join(pages)) - {"m"}
    ]
    return create_df(spark, "list_pages", list_rows), create_df(
        spark, "product_pages", product_rows
    )


def test_restarted_crawl_stages_each_link_exactly_once(spark, warehouse, stop_before):
    initial_runs = {1: ["aam", "", "b", "x", "c"], 2: ["x"]}
    with stop_before("snapshot"):
        crawl.crawl_to_staging(*stored_pages(spark, initial_runs), warehouse)
    report = crawl.crawl_to_staging(
        *stored_pages(spark, initial_runs | {3: ["bd"]}), warehouse
    )

    assert (report["staged_rows"], report["rejected_links"]) == (2, 0)
    assert values(warehouse.staging.read(), "ingest_seq", "batch_id", "title") == [
        (1, 1, "Book a"),
        (2, 1, "Book a"),
        (3, 1, "Book b"),
        (4, 2, "Book b"),
        (5, 2, "Book d"),
    ]
    assert values(warehouse.snapshot.read(), "title") == [
        "Book a",
        "Book a",
        "Book b",
        "Book d",
    ]
    assert values(warehouse.table(crawl.RUNS_REPORT).read()) == [(1, 3), (2, 0), (3, 2)]
    rejected = values(
        warehouse.table(crawl.LINK_QUARANTINE).read(), "run_id", "page_no", "status"
    )
    assert rejected == [(1, 1, "page_missing"), (1, 4, "no_title"), (2, 1, "no_title")]


def test_completed_run_is_reparsed_only_if_it_has_new_pages(spark, warehouse):
    crawl.crawl_to_staging(*stored_pages(spark, {1: ["a"], 2: ["b"]}), warehouse)
    fail_on_read = F.expr("IF(run_id = 2, raise_error('parsed again'), html)")
    for staged_rows in (2, 0):
        pages = stored_pages(spark, {1: ["a", "c"], 2: ["b"], 3: ["d"]})
        guarded_dfs = [materialize(df).withColumn("html", fail_on_read) for df in pages]
        assert (
            crawl.crawl_to_staging(*guarded_dfs, warehouse)["staged_rows"]
            == staged_rows
        )
    assert values(warehouse.table(crawl.RUNS_REPORT).read()) == [(1, 2), (2, 1), (3, 1)]


def test_page_number_ties_are_broken_by_list_id(spark):
    list_pages, product_pages = stored_pages(spark, {1: ["ab", "c", "x", "d"]})
    tied_pages = parse_list_pages(list_pages.withColumn("page_no", F.lit(1)))
    joined_df = join_links_to_listings(tied_pages, page_statuses(product_pages))
    actual = values(
        compute_page_yield(joined_df), "list_id", "running_total", "is_stop_page"
    )
    assert actual == [(11, 2, False), (12, 3, False), (13, 3, True)]


@pytest.mark.parametrize("stopped_at", ["catalog_books", "exports/catalog_csv"])
def test_restarted_legacy_crawl_inserts_each_url_once(
    spark, warehouse, stop_before, stopped_at
):
    warehouse.catalog.replace(
        catalog(spark, {"url": "https://s.example/k", "title": "Known"})
    )
    pages = stored_pages(spark, {1: ["ak", "a", "b"], 2: ["ca"], 3: ["k", "d"]})
    job_args = (*pages, warehouse, pools(spark, supplier=["Kho"]), 1, NOW)
    with stop_before(stopped_at):
        crawl.legacy_crawl_to_catalog(*job_args)
    assert crawl.legacy_crawl_to_catalog(*job_args)["exported_rows"] == 3

    expected_books = [("Book a", "Kho"), ("Book c", "Kho"), ("Known", "Kho Một")]
    for table in (warehouse.catalog, *exports.catalog_exports(warehouse).values()):
        assert values(table.read(), "title", "supplier") == expected_books
    expected_raw = [("Book a", ""), ("Book c", "")]
    assert values(warehouse.snapshot.read(), "title", "supplier") == expected_raw


def test_pipeline_resumes_from_first_incomplete_stage(spark, warehouse, stop_before):
    def run_pipeline(runs):
        return chain.pages_to_reports(*stored_pages(spark, runs), warehouse, NOW)

    def read_exported_sales(report):
        sales = exports.Bundle(spark, report["bi_export"]["location"]).read_text(
            "sales_data"
        )
        return values(sales, "title", "total_sold")

    for table in ("fact_book_sales", "top_10_monthly", "manifest"):
        with stop_before(table):
            run_pipeline({1: ["ab"]})
    resumed_report = run_pipeline({1: ["ab"]})
    assert list(resumed_report) == ["bi_export"]
    assert read_exported_sales(resumed_report) == [("Book a", "3"), ("Book b", "3")]
    log_df = chain.stage_log(warehouse).read().filter("started_at <= ended_at")
    assert [row[1:] for row in values(log_df, "started_at", "etl_step", "status")] == [
        ("staging", "SUCCESS"),
        *[
            (step, status)
            for step in ("star", "marts", "bi_export")
            for status in ("FAILED", "SUCCESS")
        ],
    ]

    assert read_exported_sales(run_pipeline({1: ["ab"], 2: ["b"]})) == [
        ("Book a", "3"),
        ("Book b", "6"),
    ]
