"""Tests that the product history and category hierarchy avoid repeatedly shuffling listing text."""

from shelfmart.operators.profiles import category_hierarchy
from shelfmart.operators.versions import build_product_scd2
from tests.support import staged, values


def test_product_scd2_shuffles_titles_once(spark, shuffled, noise):
    rows = [{"title": noise(2000), "url": f"/book{n}"} for n in range(1000)]
    titles, shuffle_bytes = shuffled(
        lambda: values(build_product_scd2(staged(spark, *rows)), "title")
    )
    assert titles == sorted(row["title"] for row in rows)
    assert shuffle_bytes < 1.5 * 2000 * len(rows)


def test_category_hierarchy_does_not_shuffle_titles_per_level(spark, shuffled, noise):
    rows = [{"title": noise(2000)} for _ in range(1000)]
    tree = category_hierarchy(staged(spark, *rows))
    totals, shuffle_bytes = shuffled(lambda: values(tree, "total_products"))
    assert totals == [1000] * 3
    assert shuffle_bytes < 2.3 * 2000 * len(rows)
