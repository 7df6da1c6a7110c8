"""Tests that run queries on small synthetic inputs and check hand-computed results."""

import unicodedata
from datetime import date, datetime

import pytest

from shelfmart.plans.index import QUERIES
from tests.support import catalog_rows, staged_rows, values, write_inputs

UNCATEGORIZED = "Không phân loại"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on listings built from a header and rows, plus any additional input tables."""

    def run_query(name: str, header: str, *rows: tuple, **tables):
        listings = staged_rows(*[dict(zip(header.split(), row)) for row in rows])
        return QUERIES[name](
            spark, write_inputs(tmp_path, {"staging_books": listings, **tables})
        )

    return run_query


def test_price_history(run):
    periods = run(
        "price_history",
        "time_collect discount_price",
        ("2025-01-01", 100),
        ("2025-01-05", 100),
        ("2025-01-05", 80),
        ("2025-01-03", 80),
        ("2025-01-02", 100),
        ("2025-01-04", 0),
        (None, 50),
    )
    columns = (
        "spell_no",
        "discount_price",
        "observations",
        "change_ratio",
        "is_lowest_yet",
    )
    assert values(periods, *columns) == [
        (1, 100, 2, None, True),
        (2, 80, 1, -0.2, True),
        (3, 100, 1, 0.25, False),
        (4, 80, 1, -0.2, False),
    ]
    days = [
        (first.day, last.day)
        for first, last in values(periods, "first_seen", "last_seen")
    ]
    assert days == [(1, 2), (3, 3), (5, 5), (5, 5)]


def test_sales_from_counters(run):
    sales = run(
        "sales_from_counters",
        "time_collect sold_count_numeric discount_price",
        ("2025-01-01", 100, 10),
        ("2025-01-20", 130, 10),
        ("2025-01-20", 130, 10),
        ("2025-03-01", 13, 10),
        ("2025-04-02", 150, 20),
        ("2025-04-01", 135, None),
        ("2025-05-01", -1, 10),
    )
    assert values(sales) == [
        ("mua-gio", 2025, 1, 3, 30, 300, 130),
        ("mua-gio", 2025, 3, 1, 0, 0, 130),
        ("mua-gio", 2025, 4, 2, 20, 300, 150),
    ]


def test_assortment_churn(run):
    urls_by_day = {
        "2024-12-01": ["a", "b", "a?x"],
        "2025-02-01": ["b", "c", ""],
        "2025-03-01": ["a", "A"],
    }
    rows = [(day, url) for day, urls in urls_by_day.items() for url in urls]
    churn = run("assortment_churn", "time_collect url", *rows)
    count_columns = [
        f"{kind}_books" for kind in ("seen", "new", "kept", "returned", "vanished")
    ]
    assert values(churn, "collect_year", "collect_month", *count_columns) == [
        (2024, 12, 2, 2, 0, 0, 0),
        (2025, 2, 2, 1, 1, 0, 1),
        (2025, 3, 2, 1, 0, 1, 2),
    ]


def test_monthly_rank_movement(run):
    ranking = run(
        "monthly_rank_movement",
        "time_collect title sold_count_numeric",
        *[("2024-12-01", title, 5) for title in "abcdefghijk"],
        ("2025-01-01", "new", 9),
        ("2025-01-01", "k", 9),
        ("2025-01-01", "b", None),
        ("2025-03-01", "b", 1),
    )
    rows = values(
        ranking, "collect_month", "rank_no", "title", "previous_rank", "months_on_chart"
    )
    assert rows == [
        (1, 1, "k", 11, 1),
        (1, 2, "new", None, 1),
        (1, 3, "b", 2, 2),
        (3, 1, "b", None, 1),
        *[(12, rank, title, None, 1) for rank, title in enumerate("abcdefghij", 1)],
    ]


def test_coauthor_credit(run):
    credits = run(
        "coauthor_credit",
        "author sold_count_numeric discount_price",
        ("An, Bình,, An", 10, 100),
        ("Bình,Chi , an", 3, 100),
        ("An", 4, None),
        (",", 7, 100),
        ("An, Dũng", 0, 100),
    )
    assert values(credits) == [
        ("An", 2, 1, 9, 500, 1),
        ("Bình", 2, 2, 6, 600, 3),
        ("Chi", 1, 1, 1, 100, 2),
        ("an", 1, 1, 1, 100, 2),
    ]


def test_coauthor_counts_for_long_overlapping_author_lists(run):
    rows = [
        (",".join(f"p{n}" for n in range(start, start + 20_000)),)
        for start in (0, 5000)
    ]
    counts = run("coauthor_credit", "author", *rows).groupBy("coauthors").count()
    assert values(counts) == [(19_999, 10_000), (24_999, 15_000)]


def test_author_name_variants(run):
    decomposed = unicodedata.normalize("NFD", "Đỗ Ân")
    names = [
        "Đỗ Ân",
        " Đỗ Ân ",
        decomposed,
        "DO\tAN",
        "bé",
        "Be",
        "Chi",
        "?",
        "!",
        "",
        None,
    ]
    assert values(run("author_name_variants", "author", *zip(names))) == sorted(
        [
            ("Đỗ Ân", "do-an", "Đỗ Ân", 2, 3),
            (decomposed, "do-an", "Đỗ Ân", 1, 3),
            ("DO\tAN", "do-an", "Đỗ Ân", 1, 3),
            ("bé", "be", "Be", 1, 2),
            ("Be", "be", "Be", 1, 2),
        ]
    )


def test_calendar_dim(run):
    holiday_rows = [
        *(("2024-02-29", name) for name in ("b", "a", None)),
        ("2024-12-31", None),
    ]
    holidays = [
        {"holiday_date": day, "holiday_name": name} for day, name in holiday_rows
    ]
    days = run(
        "calendar_dim", "time_collect", ("2024-06-01",), (None,), holidays=holidays
    )
    assert days.count() == 366
    assert values(days.filter("date_key = 20240229")) == [
        (20240229, date(2024, 2, 29), "Thursday", "Thứ Năm", 29, 60)
        + (
            date(2024, 2, 26),
            date(2024, 3, 3),
            9,
            2,
            "February",
            "2024-02",
            1,
            "Q1",
            2024,
        )
        + (False, True, False, True, False, "a")
    ]
    year_end = values(
        days.filter("date_key > 20241228"), "day_of_month", "week_of_year", "is_workday"
    )
    assert year_end == [(29, 52, False), (30, 1, True), (31, 1, False)]


def test_category_hierarchy(run):
    tree = run(
        "category_hierarchy",
        "category_1 category_2 category_3 title page_count",
        ("Sách", "Văn", "Đẹp", "a", 0),
        ("Sách", "Văn", "Thơ", "a", None),
        ("Sách", " ", "Thơ", "b", 0),
        ("Sách ", None, None, None, 0),
        ("", "Văn", "Thơ", "c", 0),
    )
    assert values(
        tree, "full_path", "category_level", "parent_path", "slug", "total_products"
    ) == [
        ("Sách", 1, None, "sach", 2),
        ("Sách ", 1, None, "sach", 0),
        ("Sách > Văn", 2, "Sách", "sach-van", 1),
        ("Sách > Văn > Thơ", 3, "Sách > Văn", "sach-van-tho", 1),
        ("Sách > Văn > Đẹp", 3, "Sách > Văn", "sach-van-dep", 1),
    ]


def test_bi_measures(run):
    measures = run(
        "bi_measures",
        "category_2 author title sold_count_numeric discount_price rating",
        ("", "An", "a", 5, 10, 4),
        ("", "An", "a", 5, 10, 5),
        ("", "Bình", "b", 10, 40, 1.5),
        ("Văn", "An", "c", 5, None, None),
    )
    assert measures.count() == 4 * 3 + 2
    assert values(measures.filter("coalesce(collect_year, collect_month) IS NULL")) == [
        (None, None, None, None, 500, 25, 20, 3, 2, "b"),
        (None, None, None, "An", 100, 15, 100 / 15, 4.5, 1, "a"),
        (None, None, None, "Bình", 400, 10, 40, 1.5, 1, "b"),
        ("", None, None, None, 500, 20, 25, 3, 2, "b"),
        ("Văn", None, None, None, 0, 5, 0, None, 1, "c"),
    ]


def test_revenue_growth(run):
    prices = {"2024-12": 10, "2025-01": 15, "2025-03": 5, "2025-04": None, "2025-05": 7}
    rows = [(f"{month}-01", price) for month, price in prices.items()]
    assert values(run("revenue_growth", "time_collect discount_price", *rows)) == [
        (2024, 12, 100, None, 0),
        (2025, 1, 150, 100, 0.5),
        (2025, 3, 50, None, 0),
        (2025, 4, 0, 50, -1),
        (2025, 5, 70, 0, 0),
    ]


def test_price_segments(run):
    segments = run(
        "price_segments",
        "title discount_price category_2",
        ("a", 49_999.99, None),
        ("b", None, ""),
        ("c", 40_000, "Văn"),
        ("c", 60_000, "Văn"),
        ("d", 500_000, "Văn"),
    )
    bands = [(1, 2, 20), (2, 1, 20), (5, 1, 10)]
    labels = {
        "all": [None] * 3,
        "category": [UNCATEGORIZED, "Văn", "Văn"],
        "month": [None] * 3,
    }
    assert values(
        segments, "slice_name", "category", "band", "book_count", "total_sold"
    ) == [
        (name, label, *band)
        for name in labels
        for label, band in zip(labels[name], bands)
    ]


def test_rating_by_category(run):
    ratings = run(
        "rating_by_category",
        "category_2 title rating sold_count_numeric",
        ("", "a", 1.99, 7),
        ("", "b", 2, 7),
        ("", "unrated", 0, 9),
        ("Văn", "a", 5, 1),
        ("Văn", "b", 5, 3),
        ("Văn", "c", 3, 3),
        ("Văn", "d", 3, 5),
    )
    assert values(ratings) == [
        ("", 2, 1, 1, 0, 0, 0, "b", None),
        ("Văn", 4, 0, 0, 2, 0, 2, "b", pytest.approx(-(0.5**0.5))),
    ]


def test_discount_performance(run):
    discount_bands = run(
        "discount_performance",
        "original_price discount_price sold_count_numeric",
        (100, 100, 1),
        (100, 80.25, 4),
        (100, 80, 3),
        (100, 71, -1),
        (100, 101, 1),
        (100, 0, 1),
    )
    assert values(discount_bands.drop("collect_year", "collect_month")) == [
        (0, 1, 1, 100, 0, 1),
        (10, 1, 4, 321, 79, 4),
        (20, 2, 3, 240, 60, 1.5),
    ]


def test_recrawl_queue(run):
    stale = datetime(2025, 9, 30, 23, 59, 59)
    cutoff = datetime(2025, 10, 1)
    last_seen = {
        "old": stale,
        "edge": cutoff,
        "never": None,
        "staged": stale,
        "failing": cutoff,
        "": stale,
    }
    outcomes_by_url = {
        "failing": "failed updated failed skipped failed",
        "edge": "failed inserted",
    }
    events = [
        (url, outcome)
        for url, outcomes in outcomes_by_url.items()
        for outcome in outcomes.split()
    ]
    attempts = [
        {
            "attempt_id": n,
            "run_id": 1,
            "url": url,
            "outcome": outcome,
            "attempted_at": cutoff,
        }
        for n, (url, outcome) in enumerate(events)
    ]
    queue = run(
        "recrawl_queue",
        "url time_collect",
        ("staged", cutoff),
        catalog_books=catalog_rows(
            *[{"url": url, "time_collect": ts} for url, ts in last_seen.items()]
        ),
        crawl_attempts=attempts * 2,
    )
    expected = [
        ("failing", "failing", cutoff, 2),
        ("never", "stale", None, 0),
        ("old", "stale", stale, 0),
    ]
    assert values(queue, "url", "reason", "last_seen", "open_failures") == expected


def test_forecast_category_sales(run):
    months = (1, 2, 3, 5, 6, 7)
    forecast = run(
        "forecast_category_sales",
        "category_2 time_collect sold_count_numeric",
        *[(None, f"2025-0{month}-01", 10 * month) for month in months],
        *[("falling", f"2025-0{month}-01", 25 - 2 * month) for month in months],
        *[("short", f"2025-{month:02d}-01", 1) for month in range(7, 12)],
    )
    columns = (
        "category",
        "collect_year",
        "collect_month",
        "months_used",
        "monthly_trend",
    )
    expected_trends = [(UNCATEGORIZED, 10, (120, 130, 140)), ("falling", -2, (1, 0, 0))]
    forecast_months = [(2025, 12), (2026, 1), (2026, 2)]
    assert values(forecast, *columns, "forecast_sold") == [
        (category, *month, 6, pytest.approx(trend), pytest.approx(sold))
        for category, trend, series in expected_trends
        for month, sold in zip(forecast_months, series)
    ]


def test_author_revenue_ranking(run, many_partitions):
    rows = [("b", 10), (" b", 15), ("B", 25), ("c", 50), ("a", None), (" ", 99)]
    assert values(run("author_revenue_ranking", "author discount_price", *rows)) == [
        ("B", 2, 10, 250, 0.25, 0.75),
        ("a", 4, 10, 0, 0, 1),
        ("b", 3, 20, 250, 0.25, 1),
        ("c", 1, 10, 500, 0.5, 0.5),
    ]


def test_top_rated_books(run):
    books = run(
        "top_rated_books",
        "title rating time_collect",
        *[("thirds", rating, "2025-01-01") for rating in (4, 4, 5)],
        ("thirds", 5, "2025-02-01"),
        ("thirds", 0, "2025-03-01"),
        ("first", 5, "2025-01-01"),
        ("second", 5, "2025-01-01"),
        *[("most sold", 5, "2025-01-01")] * 2,
        ("too high", 5.01, "2025-01-01"),
    )
    actual = books.selectExpr(
        "rank_no", "title", "string(book_rating)", "rated_rows", "total_sold"
    )
    assert values(actual) == [
        (1, "most sold", "5.000000", 1, 20),
        (2, "first", "5.000000", 1, 10),
        (3, "second", "5.000000", 1, 10),
        (4, "thirds", "4.666667", 2, 40),
    ]
