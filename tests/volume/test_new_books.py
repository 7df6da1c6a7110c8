"""Tests that only listings inserted as new books are shuffled."""

from shelfmart.operators import keyed
from shelfmart.operators.merging import insert_if_absent
from tests.support import NOW, catalog, staged, values


def test_duplicate_url_listings_are_not_shuffled(spark, shuffled, noise):
    rows = [{"url": f"u{n % 40}", "title": noise(2000)} for n in range(1000)]
    listings = staged(spark, *rows)
    existing = catalog(spark, rows[0])
    books, shuffle_bytes = shuffled(
        lambda: values(insert_if_absent(existing, listings, NOW), "url", "title")
    )
    assert books == sorted((row["url"], row["title"]) for row in rows[:40])
    assert shuffle_bytes < 2000 * len(rows) / 4


def test_undersized_bloom_filter_loses_no_rows(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_MAX_WORDS", 3)
    df = spark.range(-500, 500).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id % 10 = 0 OR id IS NULL").selectExpr("int(id) AS id")
    candidates, rejected = (
        values(part, "id") for part in keyed.split_by_bloom_filter(df, "id", keys_df)
    )
    assert set(values(keys_df, "id")) <= set(candidates)
    assert (
        rejected and len(candidates + rejected) == len({*candidates, *rejected}) == 1000
    )
