"""Tests for catalog search and the catalog's average price."""

import pytest

from shelfmart.operators import search
from shelfmart.operators.catalog_stats import catalog_totals
from shelfmart.sources.scratch import materialize
from tests.support import catalog, create_df, values


@pytest.fixture
def books(spark):
    return catalog(
        spark,
        {"title": "VĂN HỌC", "rating": 5},
        {"title": "Văn học 100%", "rating": None},
        {"title": "a\\b", "discount_price": 0, "original_price": 900_000},
    )


@pytest.mark.parametrize(
    "filters, like, folded",
    [
        ({}, [1, 3, 2], [1, 3, 2]),
        ({"keyword": "văn học"}, [2], [1, 2]),
        ({"keyword": "van"}, [], [1, 2]),
        ({"keyword": "v_n%0"}, [2], []),
        ({"keyword": "\\"}, [3], [3]),
        ({"keyword": "nxb", "category": "sách", "min_rating": 4.6}, [1], [1]),
        ({"max_price": 1000}, [3], []),
        ({"min_price": 500_000}, [3], [3]),
        ({"limit": 2}, [1, 3], [1, 3]),
    ],
)
def test_search_applies_filters_in_each_matching_mode(books, filters, like, folded):
    for matching, expected in ((search.LIKE, like), (search.FOLDED, folded)):
        results = search.search_books(books, matching=matching, **filters)
        assert [row.id_book for row in results.collect()] == expected


def test_searches_spanning_multiple_scans_all_return_results(spark, books, monkeypatch):
    monkeypatch.setattr(search, "SEARCH_BYTES_PER_SCAN", 256)
    searches = create_df(spark, "saved_searches", [{"search_id": n} for n in range(5)])
    results = search.run_searches_with_counts(books, searches, limit=1)
    assert values(results, "search_id", "id_book", "total_hits") == [
        (n, 1, 3) for n in range(5)
    ]


def test_thousand_searches_use_single_scan(spark, capsys):
    books = materialize(
        catalog(spark, *[{"title": f"📚 số {n}."} for n in range(1, 1001)])
    )
    rows = [{"search_id": n, "keyword": f"📚_số {n}."} for n in range(1, 1001)]
    results = search.run_searches(books, create_df(spark, "saved_searches", rows))
    results.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert values(results, "search_id", "id_book") == [(n, n) for n in range(1, 1001)]


@pytest.mark.parametrize("prices, mean", [([2, 3], 2), ([3, 4], 4), ([0], 0)])
def test_average_price_rounds_half_to_even(spark, prices, mean):
    books = catalog(
        spark, *[{"discount_price": price, "original_price": 0} for price in prices]
    )
    assert values(catalog_totals(books), "average_price") == [mean]
