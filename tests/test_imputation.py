"""Tests that imputation fills exactly the missing fields, in range and deterministically per seed."""

from collections import Counter
from decimal import Decimal

import pytest

from shelfmart.operators import imputation
from shelfmart.plans import catalog as catalog_queries
from shelfmart.plans import feeds, feeds_sql, pages
from shelfmart.schemas import LISTING
from tests import awkward
from tests.support import (
    NOW,
    catalog,
    input_rows,
    pools,
    records,
    run_sql,
    staged,
    values,
    write_inputs,
)

POOLED_COLUMNS = ("publisher", "supplier", "category_2", "category_3", "dimensions")
SOLD_COUNT_COLUMNS = {"sold_count", "sold_count_numeric"}
PUBLISHERS = ["Một", "Hai", "Ba"]


def choices(data_dir: str) -> dict:
    pool_rows = input_rows(data_dir, "fill_pools")
    return {
        **{
            name: [p["fill_value"] for p in pool_rows if p["field_name"] == name]
            for name in POOLED_COLUMNS
        },
        "rating": [Decimal(tenths) / 10 for tenths in range(35, 49)],
        "weight": [Decimal(tenths) / 10 for tenths in range(2, 26)],
        "rating_count": range(10, 501),
        "publish_year": range(2020, 2026),
        "page_count": range(100, 401),
        "sold_count_numeric": range(50, 2001),
    }


def assert_valid_imputation(
    before: dict, after: dict, missing: set, allowed: dict
) -> None:
    allowed = allowed | {"sold_count": [f"Đã bán {after['sold_count_numeric']}"]}
    missing = missing | SOLD_COUNT_COLUMNS if missing & SOLD_COUNT_COLUMNS else missing
    imputed_fields = [name for name in LISTING if name in missing and allowed.get(name)]
    assert after["imputed_fields"] == imputed_fields
    for name in LISTING:
        assert after[name] in (
            allowed[name] if name in imputed_fields else [before[name]]
        )


def by(key: str, rows: list[dict]) -> dict:
    return {row[key]: row for row in rows}


def test_csv_clean_for_import(spark, data_dir):
    loaded = by("line_id", run_sql(data_dir, feeds_sql.CSV_STAGING_REFRESH))
    coerced = by("line_id", run_sql(data_dir, feeds_sql.COERCE_MEASURES))
    cleaned = by("line_id", records(feeds.csv_clean_for_import(spark, data_dir)))
    allowed = choices(data_dir) | {"time_collect": [NOW]}
    assert cleaned.keys() == loaded.keys()
    for line_id, row in loaded.items():
        missing = {name for name in LISTING if row[name] in ("", 0)}
        if coerced[line_id]["time_collect"] != row["time_collect"]:
            missing.add("time_collect")
        assert_valid_imputation(row, cleaned[line_id], missing, allowed)


def test_impute_listings(spark, data_dir):
    imputed = by("ingest_seq", records(feeds.impute_listings(spark, data_dir)))
    allowed = choices(data_dir)
    for row in input_rows(data_dir, "staging_books"):
        assert_valid_imputation(
            row,
            imputed[row["ingest_seq"]],
            {name for name in LISTING if not row[name]},
            allowed,
        )


def test_repair_incomplete(spark, data_dir):
    books = by("id_book", input_rows(data_dir, "catalog_books"))
    repaired = by(
        "id_book", records(catalog_queries.repair_incomplete(spark, data_dir))
    )
    required_fields = [
        *POOLED_COLUMNS[:3],
        "publish_year",
        "page_count",
        "weight",
        "rating",
    ]
    allowed = choices(data_dir) | {"publish_year": range(2020, 2025)}
    assert repaired.keys() == books.keys()
    for id_book, book in books.items():
        missing = {name for name in LISTING if book[name] == 0}
        missing |= {name for name in POOLED_COLUMNS if not (book[name] or "").strip()}
        missing |= set() if book["sold_count"] else SOLD_COUNT_COLUMNS
        needs_repair = any(book[name] in ("", 0) for name in required_fields)
        title, category = (
            (book[name] or "").lower() for name in ("title", "category_1")
        )
        page_range = (
            range(100, 301)
            if "toán" in title or "giáo khoa" in category
            else range(150, 401)
        )
        allowed["page_count"] = page_range
        assert_valid_imputation(
            book, repaired[id_book], missing if needs_repair else set(), allowed
        )


def test_imputed_values_are_uniform_and_deterministic_per_seed(spark):
    listings = staged(
        spark, *[{"publisher": "", "publish_year": 0, "rating": 0}] * 3000
    )
    publisher_pool = pools(spark, publisher=PUBLISHERS)

    def get_imputed_values(df, seed):
        imputed = imputation.impute_listings(df, "ingest_seq", publisher_pool, seed)
        return values(imputed, "ingest_seq", "publisher", "publish_year", "rating")

    actual = get_imputed_values(listings, 1)
    assert (
        actual
        == get_imputed_values(listings.repartition(7), 1)
        != get_imputed_values(listings, 2)
    )
    for column_index, cardinality in ((1, 3), (2, 6), (3, 14)):
        counts = Counter(row[column_index] for row in actual)
        assert list(counts.values()) == pytest.approx(
            [3000 / cardinality] * cardinality, rel=0.25
        )


def test_repair_is_idempotent(spark):
    books = catalog(
        spark, {"publisher": "", "weight": 0}, {"supplier": "", "sold_count": None}
    )
    repaired_once = imputation.repair_incomplete(
        books, pools(spark, publisher=PUBLISHERS), seed=1
    )
    repaired_twice = imputation.repair_incomplete(
        repaired_once, pools(spark, publisher=PUBLISHERS), seed=2
    )
    assert values(repaired_twice, *LISTING) == values(repaired_once, *LISTING)
    assert values(repaired_twice, "imputed_fields") == [[], []]


@pytest.fixture(scope="module")
def large_pool(tmp_path_factory) -> str:
    rows = [{"field_name": "supplier", "fill_value": f"Kho {n}"} for n in range(20_000)]
    tables = awkward.generate_tables(seed=4) | {"fill_pools": rows}
    return write_inputs(tmp_path_factory.mktemp("pool"), tables)


@pytest.mark.parametrize(
    "query",
    [
        feeds.impute_listings,
        feeds.csv_clean_for_import,
        catalog_queries.repair_incomplete,
    ],
)
def test_imputation_samples_across_large_pool(spark, large_pool, query):
    imputed = query(spark, large_pool).filter(
        "array_contains(imputed_fields, 'supplier')"
    )
    indices = [int(name.removeprefix("Kho ")) for name in values(imputed, "supplier")]
    assert min(indices) < 10_000 < max(indices) and len(set(indices)) > 0.9 * len(
        indices
    )


def test_legacy_crawl_supports_large_pool(spark, large_pool):
    assert pages.legacy_crawl_to_catalog(spark, large_pool).count() > 0
