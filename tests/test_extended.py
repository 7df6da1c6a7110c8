"""Tests for the extended warehouse: SCD2 product versions, join keys and publishing rules."""

import pytest

from shelfmart.jobs import extended
from shelfmart.jobs import history as history_jobs
from shelfmart.jobs.audits import AuditError
from shelfmart.jobs.quality import rules_log
from shelfmart.operators import versions
from shelfmart.operators.extended import (
    FACT_TABLE,
    find_key_violations,
    denormalize_facts,
)
from shelfmart.plans import history_sql, star, star_sql
from tests.support import (
    NOW,
    assert_same_rows,
    create_df,
    records,
    run_sql,
    staged,
    values,
)

STAR_JOIN_SQL = f"""
SELECT ingest_seq, f.date_key, is_workday, if(version_number > 0, f.slug, NULL) AS slug,
    version_number, author_name, a.total_books AS author_books, publisher_name,
    p.total_books AS publisher_books, supplier_name, s.total_products AS supplier_products,
    full_path, c.total_products AS category_products, parent_path, quantity_sold, revenue
FROM staging_books
JOIN ({history_sql.FACT_ENRICHED}) f USING (ingest_seq)
LEFT JOIN ({star_sql.CALENDAR_DIM}) d ON full_date = time_collect::DATE
LEFT JOIN ({star_sql.AUTHOR_PROFILE}) a ON author_name = trim(author, ' ')
LEFT JOIN ({star_sql.PUBLISHER_PROFILE}) p ON publisher_name = trim(publisher, ' ')
LEFT JOIN ({star_sql.SUPPLIER_PROFILE}) s ON supplier_name = trim(supplier, ' ')
LEFT JOIN ({star_sql.CATEGORY_HIERARCHY}) c ON level_1 = category_1
    AND (level_2 IS NULL OR level_2 = category_2) AND (level_3 IS NULL OR level_3 = category_3)
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY category_level DESC) = 1
"""


@pytest.fixture
def load(spark, warehouse):
    holidays = create_df(spark, "holidays", [{"holiday_date": "2025-11-12"}])
    return lambda listings: extended.load_extended_warehouse(
        listings, holidays, warehouse, "shop"
    )


def test_scd2_lookup_covers_full_timestamp_range(spark, capsys):
    cases = [
        ("0001-01-01 00:00:00", "a", 1),
        ("0001-01-02 08:00:00", "b", 1),
        ("0001-01-02 09:00:00", "a", 1),
        ("2025-06-30 23:59:59", "b", 2),
        ("9999-12-30 00:00:00", "b", 2),
        ("9999-12-31 23:59:59", "a", 3),
        (None, "a", None),
    ]
    listings = staged(
        spark, *[{"time_collect": ts, "title": title} for ts, title, _ in cases]
    )
    facts = versions.build_enriched_facts(
        listings, versions.build_product_scd2(listings), "shop"
    )
    expected = [(n, version) for n, (_, _, version) in enumerate(cases, 1)]
    assert values(facts, "ingest_seq", "version_number") == expected
    facts.explain()
    assert "Generate" not in capsys.readouterr().out


def test_surrogate_key_join_matches_natural_key_join(spark, data_dir):
    joined_df = star.extended_warehouse_load(spark, data_dir)
    natural_keys = {
        "fact_id": ["ingest_seq"],
        "product_key": ["slug", "version_number"],
        **{
            f"{role}_key": [f"{role}_name"]
            for role in ("author", "publisher", "supplier")
        },
        "category_key": ["full_path"],
        "parent_key": ["parent_path"],
    }
    rows = records(joined_df)
    attribute_rows = [
        {col: row[col] for col in row if col not in natural_keys} for row in rows
    ]
    assert_same_rows(attribute_rows, run_sql(data_dir, STAR_JOIN_SQL))
    for surrogate_key, natural_key in natural_keys.items():
        pairs = {
            (row[surrogate_key], *[row[col] for col in natural_key]) for row in rows
        }
        assert (
            len(pairs)
            == len({pair[0] for pair in pairs})
            == len({pair[1:] for pair in pairs})
        )
        assert all((pair[0] is None) == (pair[1] is None) for pair in pairs)


def test_reload_preserves_keys_and_key_violations_are_detected(spark, warehouse, load):
    listings = staged(
        spark, {}, {"category_3": " ", "title": "Khác", "time_collect": "2025-11-12"}
    )
    load(listings.limit(1))
    [(author_key, parent_key)] = values(
        denormalize_facts(extended.read_loaded_tables(warehouse)),
        "author_key",
        "parent_key",
    )
    load(listings)
    tables = extended.read_loaded_tables(warehouse)
    columns = (
        "is_workday",
        "author_key",
        "author_books",
        "full_path",
        "category_products",
    )
    assert values(denormalize_facts(tables), *columns) == [
        (False, author_key, 2, "Sách > Văn", 2),
        (True, author_key, 2, "Sách > Văn > Truyện", 1),
    ]

    tables["dim_author"] = tables["dim_author"].union(tables["dim_author"])
    tables["dim_category"] = tables["dim_category"].filter("category_level != 2")
    expected = [("author_key", author_key, 2), ("category_key", parent_key, 0)]
    assert values(find_key_violations(tables)) == expected


def test_fact_load_requires_history_for_all_books(spark, warehouse, load):
    listings = staged(spark, {}, {"url": None}, {"batch_id": 2, "url": "later"})
    history_jobs.rebuild_history(listings.filter("batch_id = 1"), warehouse)
    with pytest.raises(AuditError, match="lacks a batch.*batch_id=2"):
        load(listings)
    history_jobs.merge_batch_into_history(listings, warehouse, 2)
    assert load(listings)[FACT_TABLE] == 3
    facts = extended.read_loaded_tables(warehouse)[FACT_TABLE]
    assert values(facts, "ingest_seq", "version_number") == [(1, 1), (2, None), (3, 1)]


def test_publish_quarantines_fixes_and_logs_rule_violations(spark, warehouse, load):
    rows = [
        {"discount_percent": 100, "rating": 5.01, "author": "AN"},
        {"discount_percent": -20, "rating": 0},
        {"time_collect": None, "supplier": " ", "rating": 9},
    ]
    load(staged(spark, *rows))
    report = extended.publish_extended_warehouse(warehouse, NOW)
    assert (report[FACT_TABLE], report["quarantined_facts"]) == (2, 1)
    published_df = warehouse.table(f"{extended.PUBLISHED_PREFIX}/{FACT_TABLE}").read()
    fixed_rows = values(published_df, "fact_id", "discount_percent", "rating")
    assert fixed_rows == [(1, 100, None), (2, None, 0)]
    not_null_rules = [
        f"{name}_key_not_null" for name in ("date", "product", "supplier")
    ]
    quarantined_df = warehouse.table(extended.FACT_QUARANTINE).read()
    assert values(quarantined_df, "rating", "failed_rules") == [
        (9, [*not_null_rules, "rating_in_range"])
    ]

    log_df = (
        rules_log(warehouse).read().filter("action_taken IN ('auto_fix', 'logged')")
    )
    assert values(
        log_df, "rule_name", "records_failed", "records_published", "check_time"
    ) == [
        ("percent_in_range", 1, 2, NOW),
        ("rating_in_range", 2, 2, NOW),
        ("slug_unique", 1, 2, NOW),
    ]
