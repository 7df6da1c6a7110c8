"""Tests that category prediction shuffles book terms rather than each term's category votes."""

from shelfmart.models import category
from tests.support import catalog, values


def predictions(books) -> list:
    return values(
        category.predict_missing_category(books), "id_book", "predicted_category"
    )


def test_common_term_votes_are_not_shuffled(spark, shuffled, many_partitions):
    category_ids = [n % 41 for n in range(2000)]
    rows = [
        {"title": "a b c d e", "author": f"An {n}", "category_2": f"Kệ {n}"}
        for n in category_ids
    ]
    predicted, shuffle_bytes = shuffled(lambda: predictions(catalog(spark, *rows)))
    assert predicted == [
        (id_book, f"Kệ {n}") for id_book, n in enumerate(category_ids, 1)
    ]
    assert shuffle_bytes < 500 * len(rows)


def test_votes_over_broadcast_limit_are_still_counted(spark, monkeypatch):
    monkeypatch.setattr(category, "_BROADCAST_VOTES", 4)
    rows = [
        {"author": f"An {n % 3}", "category_2": f"Kệ {n % 3}"} for n in range(1, 13)
    ]
    assert predictions(catalog(spark, *rows)) == [
        (n, f"Kệ {n % 3}") for n in range(1, 13)
    ]
