"""Tests for star schema and mart loads: stable ids, replays, failure recovery and known totals."""

from datetime import date

import pytest

from shelfmart.jobs import history as history_jobs
from shelfmart.jobs import marts as mart_jobs
from shelfmart.jobs.audits import AuditError
from shelfmart.jobs.star import (
    fill_calendar_columns,
    load_dimension,
    load_new_batches,
    load_star,
)
from shelfmart.operators import marts, reports, sketches, versions
from shelfmart.operators.star import (
    AUTHOR,
    DATE,
    StarSchema,
    find_orphan_keys,
    find_duplicate_members,
)
from tests import awkward
from tests.support import assert_same_rows, create_df, staged, values

# Author, category, price, units and rating of twelve books.
TWELVE_BOOKS = [
    ("A1", "literature", 184_500, 10_000, 5),
    ("A2", "children", 10_000, 10_000, 5),
    ("A3", "history", 52_500, 59, 0),
    ("A4a, A4b", "textbook", 67_200, 32, 0),
    ("A5", "comics", 83_500, 12, 0),
    ("Various", "textbook", 19_000, 38, 0),
    ("Various", "textbook", 20_000, 31, 0),
    ("Various", "textbook", 16_000, 33, 0),
    ("Various", "textbook", 22_000, 23, 0),
    ("Various", "textbook", 16_000, 29, 0),
    ("Various", "textbook", 15_000, 29, 0),
    ("Various", "textbook", 17_000, 23, 0),
]


@pytest.fixture
def listings(spark):
    return create_df(
        spark, "staging_books", awkward.generate_tables(seed=2)["staging_books"]
    )


def test_twelve_books_in_five_batches_match_expected_totals(spark, warehouse):
    fields = ("author", "category_2", "discount_price", "sold_count_numeric", "rating")
    rows = [
        dict(zip(fields, book), title=f"Book {number}", batch_id=batch_id)
        for batch_id in range(5)
        for number, book in enumerate(TWELVE_BOOKS)
    ]
    assert load_star(staged(spark, *rows), warehouse) == {"fact_rows": 60}
    assert mart_jobs.refresh_marts(warehouse) == {
        "sales_mart": 12,
        "top_10_monthly": 10,
    }

    mart = warehouse.sales_mart.read()
    assert values(reports.dashboard_kpis(mart)) == [(12, 101_545, 9_774_579_500, 6, 5)]
    assert values(reports.monthly_timeseries(mart), "monthly_avg_rating") == [10 / 12]
    assert ("Various", 7, 1030, 18_330_000, 0) in values(reports.author_summary(mart))
    assert ("textbook", 8, 1190, 29_082_000, 0, 148.75) in values(
        reports.category_summary(mart)
    )


def test_marts_from_star_match_marts_from_listings(listings, warehouse):
    load_star(listings, warehouse)
    mart_jobs.refresh_marts(warehouse)
    top_products = marts.top_products_monthly(
        marts.aggregate_listings_by_product_month(listings)
    )
    assert_same_rows(warehouse.top_10_monthly.read(), top_products)
    assert_same_rows(
        warehouse.sales_mart.read(), marts.build_sales_mart_from_listings(listings)
    )

    assert mart_jobs.reconcile(listings, warehouse) == {"differences": 0}
    assert mart_jobs.reconcile(listings.filter("batch_id != 7"), warehouse) == {
        "differences": 6
    }
    differences = warehouse.table(mart_jobs.DIFFERENCES_REPORT).read()
    expected = {("fact_book_sales", 7), ("sales_mart", None)}
    assert set(values(differences, "table_name", "batch_id")) == expected


def test_incremental_loads_keep_members_and_replace_batch_facts(
    spark, warehouse, stop_before
):
    first = {"page_count": None, "url": "first"}
    second = [
        {"batch_id": 2, "page_count": 0, "author": " An "},
        {"batch_id": 2, "author": "Bình"},
    ]
    listings = staged(spark, first, *second)
    load_star(listings, warehouse, [1])

    with stop_before("fact_book_sales"):
        load_star(listings, warehouse, [2])
    assert values(warehouse.fact.read(), "fact_id") == [1]

    assert [load_new_batches(listings, warehouse)["fact_rows"] for _ in range(2)] == [
        2,
        0,
    ]
    columns = ("fact_id", "product_id", "page_count", "url", "author_id")
    assert values(warehouse.star().flattened(), *columns) == [
        (1, 1, None, "first", 1),
        (2, 1, None, "first", 1),
        (3, 3, 200, "https://shop.example/mua-gio.html", 3),
    ]

    load_star(listings.filter("ingest_seq = 3"), warehouse, [1, 2])
    assert values(warehouse.fact.read(), "fact_id", "author_id") == [(3, 3)]


def test_new_ids_exceed_existing_ids_and_reload_is_idempotent(spark, warehouse):
    authors = warehouse.dimension(AUTHOR)
    authors.replace(
        create_df(spark, "stored_authors", [{"author_id": 500, "author_name": "An"}])
    )
    listings = staged(spark, {"ingest_seq": -7, "author": "an"}, {}, {"author": "\tAn"})
    for _ in range(2):
        load_dimension(listings, warehouse, AUTHOR)
        members = values(authors.read(), "author_id", "author_name")
        assert members == [(500, "An"), (501, "an"), (511, "\tAn")]


def test_load_rejects_dimension_with_duplicate_members(spark, warehouse):
    duplicates = [{"author_id": n, "author_name": "Bình"} for n in (1, 2)]
    warehouse.dimension(AUTHOR).replace(create_df(spark, "stored_authors", duplicates))
    with pytest.raises(AuditError, match="distinct authors"):
        load_dimension(staged(spark, {}), warehouse, AUTHOR)


def test_detects_duplicate_or_null_keys_and_ids(spark):
    members = [(1, "An"), (2, "An"), (3, "Bình"), (3, "Chi"), (4, None), (5, "Dũng")]
    rows = [{"author_id": id_, "author_name": name} for id_, name in members]
    duplicates = find_duplicate_members(
        AUTHOR, create_df(spark, "stored_authors", rows)
    )
    assert values(duplicates) == [(None, None, 1), (None, 3, 2), ("An", None, 2)]


def test_date_load_returns_only_members_in_input_time_range(spark, warehouse):
    def load_days(*days: int | None) -> list:
        rows = [{"time_collect": day and f"2025-01-0{day} 00:00:00"} for day in days]
        members = load_dimension(staged(spark, *rows), warehouse, DATE)
        return values(members, "collect_day", "date_id")

    assert load_days(1, 3, 5, 9) == [(1, 1), (3, 2), (5, 3), (9, 4)]
    assert load_days(4, 3, 5) == [(3, 2), (4, 5), (5, 3)]
    assert load_days(None) == []
    assert values(warehouse.dimension(DATE).read(), "date_id") == [1, 2, 3, 4, 5]


def test_detects_orphan_foreign_keys(spark, warehouse):
    load_star(staged(spark, {}, {"author": "Bình"}, {"author": None}), warehouse)
    star = warehouse.star()
    members = {
        **star.members,
        AUTHOR: star.members[AUTHOR].filter("author_name = 'An'"),
    }
    assert values(find_orphan_keys(StarSchema(star.fact, members))) == [
        ("author_id", 2)
    ]


def test_backfills_calendar_columns_in_legacy_date_dimension(spark, warehouse):
    columns = {"date_id": "bigint", "time_collect": "timestamp_ntz"}
    legacy_df = create_df(
        spark, columns, [{"date_id": 40, "time_collect": "2024-03-10 02:30:00"}]
    )
    warehouse.table("dim_date").replace(legacy_df)
    load_dimension(staged(spark, {}), warehouse, DATE)
    fill_calendar_columns(warehouse)
    dates = values(
        warehouse.dimension(DATE).read(), "date_id", "collect_date", "collect_hour"
    )
    assert dates == [(40, date(2024, 3, 10), 2), (41, date(2025, 11, 11), 10)]


def test_failed_refresh_preserves_previous_mart(spark, warehouse, stop_before):
    load_star(staged(spark, {"time_collect": "2024-01-01 00:00:00"}), warehouse)
    mart_jobs.refresh_marts(warehouse)
    load_star(staged(spark, {}), warehouse)
    with stop_before("sales_mart"):
        mart_jobs.refresh_marts(warehouse)
    assert values(warehouse.sales_mart.read(), "collect_year") == [2024]
    mart_jobs.refresh_marts(warehouse)
    assert values(warehouse.sales_mart.read(), "collect_year") == [2025]


def test_batch_rebuilds_only_affected_months(spark, warehouse):
    def make_sale(batch_id, month, units=10):
        timestamp = f"2025-{month:02d}-01 00:00:00"
        return {
            "batch_id": batch_id,
            "time_collect": timestamp,
            "sold_count_numeric": units,
        }

    listings = staged(
        spark,
        make_sale(1, 1),
        make_sale(1, 2),
        make_sale(2, 3),
        make_sale(2, 1),
        make_sale(2, 2, units=0),
    )
    warehouse.sales_mart.replace(
        marts.build_sales_mart_from_listings(listings.filter("batch_id = 1"))
    )
    february_paths = [
        path for path in warehouse.sales_mart.locations() if path.endswith("=2")
    ]
    for _ in range(2):
        report = mart_jobs.apply_batch_to_mart(listings, warehouse, 2)
        assert report == {"rebuilt_months": ["2025-01", "2025-03"]}
        assert_same_rows(
            warehouse.sales_mart.read(), marts.build_sales_mart_from_listings(listings)
        )
    assert february_paths[0] in warehouse.sales_mart.locations()


@pytest.mark.parametrize(
    "late, months",
    [
        ({"title": "New"}, ["2025-03"]),
        ({"title": "January"}, ["2025-01", "2025-03"]),
        ({"title": "New", "category_2": "", "sold_count_numeric": 0}, ["2025-02"]),
        ({"title": "New", "category_2": None, "sold_count_numeric": 0}, []),
    ],
)
def test_out_of_order_batch_rebuilds_only_changed_months(
    spark, warehouse, late, months
):
    listings = staged(
        spark,
        {"batch_id": 2, "time_collect": "2025-03-01", **late},
        {"title": "January", "time_collect": "2025-01-01"},
        {"title": "February", "time_collect": "2025-02-01", "category_2": None},
    )
    mart = warehouse.sales_mart
    mart.replace(marts.build_sales_mart_from_listings(listings.filter("batch_id = 1")))
    paths_before = set(mart.locations())
    assert mart_jobs.apply_batch_to_mart(listings, warehouse, 2) == {
        "rebuilt_months": months
    }
    assert len(set(mart.locations()) - paths_before) == len(months)
    rebuilt = marts.build_sales_mart_from_listings(listings)
    assert_same_rows(mart.read().drop("author_id"), rebuilt.drop("author_id"))
    assert len(set(values(mart.read(), "author_id"))) == 1


def test_rebuilt_months_reuse_surrogate_keys_from_star(spark, warehouse):
    existing = create_df(
        spark, "stored_authors", [{"author_id": 500, "author_name": "An"}]
    )
    warehouse.dimension(AUTHOR).replace(existing)
    listings = staged(spark, {}, {"batch_id": 2, "time_collect": "2025-12-01 00:00:00"})
    load_star(listings, warehouse, [1])
    mart_jobs.refresh_marts(warehouse)
    mart_jobs.apply_batch_to_mart(listings, warehouse, 2)
    months = values(warehouse.sales_mart.read(), "collect_month", "author_id")
    assert months == [(11, 500), (12, 500)]


def test_incremental_sketches_match_full_recompute(listings, warehouse):
    for batch_filter in ("batch_id < 7", "batch_id > 2"):
        mart_jobs.summarize_batches(listings.filter(batch_filter), warehouse)
    expected = sketches.approx_distinct_counts(sketches.distinct_summaries(listings))
    assert_same_rows(
        sketches.approx_distinct_counts(warehouse.distinct_summaries.read()), expected
    )


def test_history_merge_matches_full_rebuild(listings, warehouse, stop_before):
    initial_listings = listings.filter("batch_id != 7")
    history_jobs.rebuild_history(initial_listings, warehouse)
    for table in (history_jobs.CHANGES_REPORT, "product_history"):
        with stop_before(table):
            history_jobs.merge_batch_into_history(listings, warehouse, 7)
    assert_same_rows(
        warehouse.product_history.read(), versions.build_product_scd2(initial_listings)
    )

    assert (
        history_jobs.merge_batch_into_history(listings, warehouse, 7)[
            "changed_versions"
        ]
        > 0
    )
    assert (
        history_jobs.merge_batch_into_history(listings, warehouse, 7)[
            "changed_versions"
        ]
        == 0
    )
    assert_same_rows(
        warehouse.product_history.read(), versions.build_product_scd2(listings)
    )


def test_history_merge_is_independent_of_batch_order(listings, warehouse):
    history_jobs.rebuild_history(listings.filter("batch_id = 2"), warehouse)
    for batch_id in (7, 1, 3):
        history_jobs.merge_batch_into_history(listings, warehouse, batch_id)
    assert_same_rows(
        warehouse.product_history.read(), versions.build_product_scd2(listings)
    )


def test_history_merge_does_not_require_listings_older_than_batch(spark, warehouse):
    def make_daily_rows(batch_id: int, url: str, titles: str) -> list[dict]:
        """Build one daily listing per character in `titles`; a dot skips that day."""
        return [
            {
                "batch_id": batch_id,
                "url": url,
                "title": title,
                "time_collect": f"2025-01-0{day}",
            }
            for day, title in enumerate(titles, 1)
            if title != "."
        ]

    initial_and_late_titles = {
        "split": ("ab..b", "...c"),
        "moved": ("ab..c", "...c"),
        "removed": ("ab.cb", "...b"),
        "continued": ("ab", "....b"),
        "new": ("", "...a"),
        "untouched": ("ab.c", ""),
    }
    rows = [
        row
        for url, titles in initial_and_late_titles.items()
        for batch_id in (0, 1)
        for row in make_daily_rows(batch_id, url, titles[batch_id])
    ]
    listings = staged(spark, *rows)
    history_jobs.rebuild_history(listings.filter("batch_id = 0"), warehouse)
    history_jobs.merge_batch_into_history(
        listings.filter("day(time_collect) > 3"), warehouse, 1
    )
    assert_same_rows(
        warehouse.product_history.read(), versions.build_product_scd2(listings)
    )
    changed_slugs = values(warehouse.table(history_jobs.CHANGES_REPORT).read(), "slug")
    assert set(changed_slugs) == {"split", "moved", "removed", "new"}


def test_detects_history_gaps_and_missing_current_versions(spark):
    titles = {"2025-01-01": "a", "2025-01-03": "b", "2025-01-05": "a"}
    rows = [{"title": title, "time_collect": day} for day, title in titles.items()]
    history = versions.build_product_scd2(staged(spark, *rows))
    for dropped_version, expected in ((0, []), (2, [1]), (3, [2])):
        filtered_df = history.filter(f"version_number != {dropped_version}")
        assert (
            values(versions.find_invalid_versions(filtered_df), "version_number")
            == expected
        )
