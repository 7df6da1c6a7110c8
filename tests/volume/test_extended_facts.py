"""Tests that extended facts join to SCD2 versions without shuffling dimension member names."""

from shelfmart.operators.extended import build_keyed_facts
from shelfmart.operators.versions import build_product_scd2
from shelfmart.sources.scratch import materialize
from tests.support import staged, values


def test_facts_replace_names_with_keys_before_shuffle(spark, shuffled, noise):
    snapshots = [
        ("2021-03-01", 1),
        ("2021-09-01", 2),
        ("2023-05-01", 2),
        ("2025-01-01", 2),
    ]
    snapshots = [*snapshots, ("2025-01-02", 3)] * 200
    rows = [
        {"time_collect": day, "page_count": n, "author": noise(2000)}
        for day, n in snapshots
    ]
    listings = staged(spark, *rows)
    facts = build_keyed_facts(
        listings, materialize(build_product_scd2(listings)), "shop"
    )
    actual, shuffle_bytes = shuffled(
        lambda: values(facts, "fact_id", "version_number", "author_key")
    )
    assert [version for _, version, _ in actual] == [
        version for _, version in snapshots
    ]
    assert len({key for *_, key in actual}) == len(rows)
    assert shuffle_bytes < 2000 * len(rows) / 4
