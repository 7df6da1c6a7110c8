"""Tests for file and JDBC exports as read by downstream consumers."""

import csv
from contextlib import contextmanager
from pathlib import Path

import pytest

from shelfmart.jobs import exports
from shelfmart.jobs.audits import AuditError
from shelfmart.operators import marts
from shelfmart.plans import catalog as catalog_queries
from shelfmart.plans import catalog_sql
from shelfmart.schemas import CATALOG, LISTING
from shelfmart.sources.database import SETTINGS_PREFIX, Database
from shelfmart.sources.scratch import materialize
from tests.support import NOW, assert_same_rows, catalog, run_sql, staged, values

TRICKY_TITLE = ' #a,"b"\\\r\nc 📚 '


def csv_rows(directory: str) -> list[dict]:
    """Read the rows of a directory's CSV files in filename order, using Python's csv module."""
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture
def mart(spark):
    timestamps = [f"2025-{month:02d}-01 00:00:00" for month in (11, 2, 7)]
    rows = [{"title": TRICKY_TITLE, "time_collect": ts} for ts in timestamps]
    return materialize(marts.build_sales_mart_from_listings(staged(spark, *rows)))


def test_catalog_export_overwrites_previous_export(spark, warehouse):
    exports.export_catalog(catalog(spark, {}, {}), warehouse)
    report = exports.export_catalog(catalog(spark, {"title": TRICKY_TITLE}), warehouse)
    [row] = csv_rows(report["csv_location"])
    assert list(row) == list(LISTING) and report["exported_rows"] == 1
    assert (row["title"], row["time_collect"]) == (TRICKY_TITLE, "2025-11-11 10:00:00")
    assert values(exports.catalog_exports(warehouse)["json"].read(), "title") == [
        TRICKY_TITLE
    ]


def test_catalog_report_is_sorted(spark, warehouse, many_partitions):
    books = [
        {
            "created_at": f"2025-01-0{day} 00:00:00",
            "category_1": name,
            "publisher": name,
        }
        for day, name in zip("315246", "abbccc")
    ]
    location = exports.export_catalog_report(catalog(spark, *books), warehouse, NOW)[
        "location"
    ]
    assert [row["id_book"] for row in csv_rows(f"{location}/books")] == [*"635142"]
    assert [row["category_1"] for row in csv_rows(f"{location}/category_stats")] == [
        *"cba"
    ]
    assert [row["publisher"] for row in csv_rows(f"{location}/publisher_stats")] == [
        *"cba"
    ]


def test_catalog_report_manifest_matches_source_counts(spark, data_dir):
    queries = {
        "books": "SELECT 1 AS total_books FROM catalog_books",
        "category_stats": catalog_sql.CATEGORY_STATS,
        "publisher_stats": catalog_sql.PUBLISHER_STATS,
    }
    book_counts = {
        name: [row["total_books"] for row in run_sql(data_dir, sql)]
        for name, sql in queries.items()
    }
    manifest = catalog_queries.export_catalog_report(spark, data_dir)
    assert values(manifest) == [
        (name, len(counts), sum(counts)) for name, counts in book_counts.items()
    ]


def test_bi_bundles_preserve_text_row_order_and_previous_runs(
    mart, warehouse, many_partitions
):
    first_dir = exports.export_bi_bundle(mart, warehouse, NOW)["location"]
    second_dir = exports.export_bi_bundle(mart.limit(0), warehouse, NOW)["location"]
    assert (first_dir[-15:], second_dir[-15:]) == ("20260101_000000", "20260101_000001")
    assert [row["title"] for row in csv_rows(f"{first_dir}/sales_data")] == [
        TRICKY_TITLE
    ] * 3
    assert [row["collect_month"] for row in csv_rows(f"{first_dir}/timeseries")] == [
        "2",
        "7",
        "11",
    ]
    for name in exports.BI_DATASETS:
        [header_only] = Path(second_dir, name).glob("*.csv")
        assert header_only.read_text().split() == [
            ",".join(csv_rows(f"{first_dir}/{name}")[0])
        ]


def test_dashboard_writes_data_for_every_chart(mart, warehouse):
    assert exports.build_dashboard(mart, warehouse)["total_sold"] == 30
    for name, build_report in exports.DASHBOARD_TABLES.items():
        assert_same_rows(
            warehouse.table(f"dashboard/{name}").read(), build_report(mart)
        )
    bins = values(warehouse.table("dashboard/ratings").read())
    assert (len(bins), bins[0][1], bins[-1][2], bins[10][3:]) == (20, 4, 5, (3, 4.5))


@contextmanager
def jvm_time_zone(spark, name: str):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone(name))
    try:
        yield
    finally:
        time_zone_cls.setDefault(original_zone)


def test_jdbc_copy_is_lossless_and_overwrites_previous_copy(spark, configure):
    configure(
        {f"{SETTINGS_PREFIX}connections": "3", f"{SETTINGS_PREFIX}batchsize": "2"}
    )
    database = Database.from_session(spark)
    assert (database.connections, database.options) == (3, {"batchsize": "2"})
    books = catalog(
        spark,
        {"title": TRICKY_TITLE * 4000, "time_collect": "2024-03-10 02:30:00"},
        {"title": "", "time_collect": "2024-11-03 06:30:00.000001"},
        dict.fromkeys(LISTING),
    )
    with jvm_time_zone(spark, "America/New_York"):
        for _ in range(2):
            assert exports.jdbc_copy(books, database, "books") == {"copied_rows": 3}
        assert_same_rows(database.read_table(spark, "books", CATALOG, "id_book"), books)
    unrated_sql = 'SELECT "id_book" FROM books WHERE "rating" IS NULL'
    assert values(database.read_query(spark, unrated_sql, {"id": "bigint"}), "id") == [
        3
    ]


def test_jdbc_copy_writes_native_timestamps_when_jvm_is_utc(spark):
    database = Database.from_session(spark)
    timestamps = ["0001-01-01 00:00:00", "9999-12-31 23:59:59"]
    rows = [{"time_collect": ts} for ts in timestamps]
    books = catalog(spark, *rows).select("id_book", "time_collect")
    with jvm_time_zone(spark, "UTC"):
        exports.jdbc_copy(books, database, "timed")
        assert_same_rows(database.read_table(spark, "timed", None, "id_book"), books)


def test_jdbc_copy_retries_on_duplicate_rows(spark, monkeypatch):
    database = Database.from_session(spark)
    books = catalog(spark, {})
    original_write = Database.write
    duplicate_on_attempt = [True, True, False]

    def write_with_retried_tasks(self, df, table):
        original_write(self, df, table)
        if duplicate_on_attempt.pop(0):
            original_write(self, df, table, replace=False)

    monkeypatch.setattr(Database, "write", write_with_retried_tasks)
    with pytest.raises(AuditError, match="Expected 1 rows in doubled but found 2"):
        exports.jdbc_copy(books, database, "doubled", attempts=1)
    assert exports.jdbc_copy(books, database, "doubled") == {"copied_rows": 1}


def test_jdbc_url_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(spark)
