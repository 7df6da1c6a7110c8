"""End-to-end CLI tests that load an input directory into a warehouse."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import shelfmart
from shelfmart.cli import main
from shelfmart.jobs import quality
from shelfmart.plans.index import QUERIES
from tests.support import NOW, run_sql, staged, values, write_inputs


@pytest.fixture
def folder(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def run(folder, warehouse, capsys):
    """Provide a function that runs a job and returns its parsed JSON report or raw stdout."""

    def run_job(*args: str):
        main([*args, "--input", folder, "--output", warehouse.root])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_job


def test_staging_to_dashboards_pipeline(run, warehouse):
    initial_count = run("warehouse-load", "--batches", "1", "2")["fact_rows"]
    marts = run("refresh-marts")
    assert initial_count > 0 and initial_count + marts["fact_rows"] == 1400
    assert (
        run("mart-incremental-refresh", "--batch", "27")["rebuilt_months"][-1]
        == "2025-12"
    )
    assert run("mart-reconciliation") == {"differences": 0}
    assert run("dashboard-build")["total_books"] == marts["sales_mart"]
    bundle = run("export-bi-bundle", "--now", "2026-02-03 04:05:06")
    assert bundle["location"].endswith("20260203_040506") and bundle["top_books"] == 50
    assert "versions" in run("product-scd2-merge", "--batch", "27")
    assert run("product-scd2-merge", "--batch", "27") == {"changed_versions": 0}
    extended = run("extended-warehouse-load", "--source", "shop.example")
    assert (extended["dim_date"], extended["fact_book_sales"]) == (
        365 + 366 + 365,
        1400,
    )
    imported = run("csv-to-warehouse", "--delivery", "1")
    assert imported["fact_rows"] == imported["staged_rows"] > 0
    main(["extended-warehouse-audit", "--output", warehouse.root])
    assert 0 < warehouse.table("published/fact_book_sales").read().count() < 1400


def test_loads_new_batches_incrementally(spark, warehouse, tmp_path):
    listings_df = staged(spark, {}, {"batch_id": 2}, {"batch_id": 2})
    for batch_id, expected_ids in ((1, [1]), (2, [1, 2, 3])):
        batch_df = listings_df.filter(listings_df.batch_id == batch_id)
        batch_df.write.parquet(
            str(tmp_path / "input/staging_books.parquet"), mode="append"
        )
        main(
            [
                "warehouse-load",
                "--input",
                str(tmp_path / "input"),
                "--output",
                warehouse.root,
            ]
        )
        assert values(warehouse.fact.read(), "fact_id") == expected_ids


def test_layout_file_overrides_default_selectors(warehouse, tmp_path):
    page = {"list_id": 1, "fetch_id": 1, "run_id": 1, "page_no": 1, "fetched_at": NOW}
    page |= {
        "url": "https://s.example/a",
        "html": "<h2>Gió</h2><p class=book><a href=/a>50 đ</a>",
    }
    input_dir = write_inputs(
        tmp_path / "input", {"list_pages": [page], "product_pages": [page]}
    )
    (tmp_path / "layout.json").write_text('{"item": ".book", "title": "h2"}')
    for options, titles in (
        ([], []),
        (["--layout", str(tmp_path / "layout.json")], ["Gió"]),
    ):
        main(
            [
                "crawl-to-staging",
                "--input",
                input_dir,
                "--output",
                warehouse.root,
                *options,
            ]
        )
        assert values(warehouse.staging.read(), "title") == titles


def test_updates_sketches_incrementally(run, folder):
    valid_sql = (
        "FROM staging_books WHERE time_collect IS NOT NULL AND category_1 IS NOT NULL"
    )
    grand_total = f" {len(run_sql(folder, valid_sql))}|"
    assert grand_total not in run("approx-distinct-counts", "--batches", "1")
    assert grand_total in run("approx-distinct-counts")


def test_feeds_to_catalog_and_exports_pipeline(run, warehouse, tmp_path):
    (tmp_path / "new.json").write_text(
        '[{"url": "/new", "title": "Đom Đóm Zzz"}]', "utf-8"
    )
    load_report = run("json-catalog-load", "--files", str(tmp_path / "new.json"))
    assert (load_report["inserted"], load_report["total_books"]) == (1, 71)
    assert "Đom Đóm Zzz" in run("search", "--keyword", "dom zzz", "--folded")
    assert run("repair-incomplete", "--seed", "3")["repaired_books"] > 0
    assert run("backfill-catalog")["backfilled_books"] > 0
    book_count = (
        run("legacy-crawl-to-catalog")["exported_rows"]
        + run("catalog-upsert")["inserted"]
    )
    assert run("export-catalog")["exported_rows"] == book_count
    assert (
        run("export-catalog-report")["books"]
        == run("database-copy")["copied_rows"]
        == book_count
    )
    assert run("predict", "--model", "weight")["test_rows"] > 0
    main(
        ["database-staging-refresh", "--output", warehouse.root, "--row-id", "id_book"]
    )
    assert warehouse.staging.read().count() == book_count


def test_feeds_and_pages_to_staging_pipeline(run, warehouse, capsys):
    cleaned = run("csv-clean-for-import")
    refreshed = run("csv-staging-refresh", "--files", cleaned["location"])
    assert refreshed == {"staged_rows": cleaned["cleaned_rows"], "quarantined_lines": 0}
    appended_count = run("staging-append", "--plain")["appended_rows"]
    assert 0 < run("merge-snapshots")["new_records"] <= appended_count
    crawled_count = run("crawl-to-staging")["staged_rows"]
    assert run("pages-to-listings")["listings"] > 0 and run("crawl-run-metrics") == {
        "runs": 4
    }

    main(["compact", "--output", warehouse.root])
    assert len(json.loads(capsys.readouterr().out)["superseded"]) == 5
    fact_count = run("pages-to-reports")["star"]["fact_rows"]
    assert fact_count == refreshed["staged_rows"] + appended_count + crawled_count
    assert len(set(values(warehouse.fact.read(), "fact_id"))) == fact_count


def test_quality_checks_are_appended_to_their_logs(run, warehouse):
    for day in ("2026-01-01", "2026-01-02"):
        assert len(run("quality-profile", "--now", day)["profiles"]) == 3
        assert len(run("quality-rules", "--now", day)) == 8
    for log, check_count in ((quality.PROFILE_LOG, 3), (quality.RULES_LOG, 8)):
        days = [time.day for time in values(warehouse.table(log).read(), "check_time")]
        assert days == [1] * check_count + [2] * check_count

    with pytest.raises(FileNotFoundError, match="never validated"):
        run("warehouse-load", "--validated")
    validation = run("validate-staging")
    assert (
        validation["valid"] + validation["quarantined"] == 1400
        and validation["repeat"] > 0
    )
    assert run("warehouse-load", "--validated") == {"fact_rows": validation["valid"]}
    valid_df = quality.read_valid_listings(warehouse)
    assert quality.validate_staging(valid_df, warehouse) == {
        "valid": validation["valid"]
    }


@pytest.mark.parametrize(
    "job, table",
    [
        ("stream-new-listings", "catalog_books"),
        ("stream-pages-to-staging", "quarantine/product_pages"),
        ("stream-category-sales", "live/category_sales"),
        ("stream-crawl-health", "live/crawl_health"),
        ("stream-price-drops", "live/price_alerts"),
        ("stream-link-fetches --close", "live/link_fetches"),
    ],
)
def test_streams_process_available_files_and_terminate(
    run, warehouse, tmp_path, job, table
):
    run(*job.split(), "--progress", str(tmp_path / "progress"))
    assert (tmp_path / "progress/commits/0").exists()
    assert not warehouse.table(table).read().isEmpty()


def test_every_query_is_documented():
    markdown = (Path(__file__).parent.parent / "docs/queries.md").read_text("utf-8")
    rows = [line for line in markdown.splitlines() if line.startswith("| `")]
    assert rows == [
        f"| `{name}` | {query.__doc__} |" for name, query in QUERIES.items()
    ]


def test_runs_without_package_installed_on_executors(spark, folder, tmp_path):
    source_root = str(Path(shelfmart.__file__).parent.parent)
    script = f"import sys; sys.path.append({source_root!r}); from shelfmart.cli import main; main()"
    args = [
        "query",
        "resolve_prices",
        "--input",
        folder,
        "--save",
        str(tmp_path / "prices"),
    ]
    env = {**os.environ, "PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    assert spark.read.parquet(str(tmp_path / "prices")).count() == 88
