"""Star schema loads avoid shuffling unrelated dimension rows or a title per fact row."""

from pyspark.sql import functions as F

from shelfmart.jobs.star import load_dimension, load_star
from shelfmart.operators import star
from tests.support import staged, values


def test_small_load_does_not_shuffle_unrelated_products(
    spark, warehouse, shuffled, noise
):
    rows = [{"title": noise(2000)} for _ in range(1000)]
    load_dimension(staged(spark, *rows), warehouse, star.PRODUCT)
    incoming_df = staged(spark, {"title": "Mới"}, rows[7])
    _, shuffle_bytes = shuffled(
        lambda: load_dimension(incoming_df, warehouse, star.PRODUCT)
    )
    assert values(warehouse.dimension(star.PRODUCT).read(), "product_id") == list(
        range(1, 1002)
    )
    assert shuffle_bytes < 2000 * len(rows) / 4


def test_fact_load_does_not_shuffle_title_per_row(spark, warehouse, shuffled, noise):
    titles = [noise(40_000), noise(40_000)]
    listings_df = staged(
        spark, *[{"title": titles[n % 2]} for n in range(200)]
    ).coalesce(1)
    _, shuffle_bytes = shuffled(lambda: load_star(listings_df, warehouse))
    assert values(warehouse.fact.read(), "product_id") == [1] * 100 + [2] * 100
    assert shuffle_bytes < 40_000 * 200 / 4


def test_products_with_hash_collision_get_distinct_ids(spark, warehouse, monkeypatch):
    monkeypatch.setattr(star, "_key_hash", lambda _: F.length("title"))
    load_star(staged(spark, {"title": "A"}, {"title": "B"}, {"title": "A"}), warehouse)
    assert values(warehouse.fact.read(), "fact_id", "product_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
