"""Only potential duplicate listings are compared field by field."""

from shelfmart.operators.quality import validate_listings
from tests.support import staged, values


def test_unique_listings_are_not_shuffled(spark, shuffled, noise):
    rows = [{"title": noise(2000)} for _ in range(1000)]
    # Spark's hash skips nulls, so these two distinct listings cause a hash collision.
    colliding_rows = [
        {"author": None, "publisher": "An"},
        {"author": "An", "publisher": None},
    ]
    listings_df = staged(spark, *rows, *colliding_rows, *rows[:3])
    validated_rows, shuffle_bytes = shuffled(
        lambda: values(validate_listings(listings_df), "ingest_seq", "reasons", "title")
    )
    assert [reasons for _, reasons, _ in validated_rows] == [[]] * 1002 + [
        ["repeat"]
    ] * 3
    assert shuffle_bytes < 2000 * len(rows) / 4
