"""Tests for backfilling the catalog from listings and detecting duplicate books."""

from datetime import datetime

from pyspark.sql import functions as F

from shelfmart.jobs.catalog import backfill_catalog, repair_catalog
from shelfmart.operators import upkeep
from tests.support import NOW, catalog, pools, staged, values


def test_backfills_missing_fields_with_latest_known_value_for_same_page(spark):
    books = catalog(
        spark,
        {"url": "/a.html?src=x", "publisher": " ", "page_count": None, "weight": 0},
        {"url": "/b.html", "publisher": ""},
    )
    listings = staged(
        spark,
        {
            "url": "/a.html",
            "time_collect": "2025-02-01",
            "publisher": "Mới",
            "page_count": 0,
        },
        {
            "url": "/a.html",
            "time_collect": "2025-01-01",
            "publisher": "Cũ",
            "page_count": 90,
        },
        {"url": "/a.html", "time_collect": None, "author": "Khác", "page_count": 70},
    ).withColumn("weight", F.lit(None).cast("decimal(10,3)"))
    columns = (
        "id_book",
        "author",
        "publisher",
        "page_count",
        "weight",
        "backfilled_fields",
    )
    first, second = values(upkeep.backfill_catalog(books, listings), *columns)
    assert first == (1, "An", "Mới", 90, 0, ["publisher", "page_count"])
    assert (second[2], second[-1]) == ("", [])


def test_backfill_replaces_imputed_values_idempotently(spark, warehouse, stop_before):
    warehouse.catalog.replace(
        catalog(spark, {"page_count": 0, "rating": 0}, {"url": "/b.html"})
    )
    repair_catalog(warehouse, pools(spark), seed=1)
    listings = staged(spark, {"page_count": 7, "rating": 0})

    with stop_before("catalog_books"):
        backfill_catalog(listings, warehouse, NOW)
    assert backfill_catalog(listings, warehouse, NOW) == {"backfilled_books": 1}
    assert backfill_catalog(listings, warehouse, datetime(2030, 1, 1)) == {
        "backfilled_books": 0
    }
    assert values(
        warehouse.catalog.read(), "page_count", "imputed_fields", "updated_at"
    ) == [
        (7, ["rating"], NOW),
        (200, [], datetime(2025, 1, 1)),
    ]


def test_duplicates_resolve_to_latest_collected_book_per_page(spark):
    books = catalog(
        spark,
        {"url": "/a.html", "time_collect": None},
        {"url": "/a.html?src=shelf"},
        {"url": "https://shop.example/a.html#top"},
        {"url": "/b.html"},
        *[{"url": url} for url in ("", "", None, None)],
    )
    duplicates = values(
        upkeep.find_catalog_duplicates(books), "id_book", "kept_id", "copies"
    )
    assert duplicates == [(1, 2, 3), (2, 2, 3), (3, 2, 3)]
