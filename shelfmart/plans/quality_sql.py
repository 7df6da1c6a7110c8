"""DuckDB SQL definitions of the data quality queries."""

from shelfmart.schemas import LISTING


def _profile_sql(table: str, key: str, *required: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS total_records,
        count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in required)}) AS null_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS duplicate_count
    FROM {table}
    """


_REQUIRED_COLUMNS = ("title", "author", "discount_price", "url", "time_collect")

QUALITY_PROFILE = f"""
{_profile_sql("staging_books", "url, time_collect", *_REQUIRED_COLUMNS)}
UNION ALL {_profile_sql("catalog_books", "url", *_REQUIRED_COLUMNS)}
UNION ALL {_profile_sql("crawl_attempts", "attempt_id", "page_no", "outcome")}
"""

_RULES = [
    ("title_not_null", "CRITICAL", "title IS NULL"),
    ("time_not_null", "CRITICAL", "time_collect IS NULL"),
    ("author_known", "CRITICAL", "author IS NULL OR trim(author, ' ') = ''"),
    ("price_not_null", "WARNING", "original_price IS NULL"),
    ("percent_in_range", "WARNING", "discount_percent < 0 OR discount_percent > 100"),
    ("rating_in_range", "WARNING", "rating < 0 OR rating > 5"),
    (
        "observation_unique",
        "INFO",
        "ingest_seq > min(ingest_seq) OVER (PARTITION BY url, time_collect)",
    ),
    (
        "url_in_catalog",
        "INFO",
        "url IS NOT NULL AND url NOT IN (SELECT url FROM catalog_books WHERE url IS NOT NULL)",
    ),
]

QUALITY_RULES = " UNION ALL ".join(f"""
    SELECT '{name}' AS rule_name, '{severity}' AS severity, count(*) AS records_checked,
        count(*) FILTER (fails IS NOT TRUE) AS records_passed,
        count(*) FILTER (fails) AS records_failed,
        ((20000 * records_failed + count(*)) // greatest(2 * count(*), 1) * 0.01)::DECIMAL(5,2)
            AS failure_rate,
        coalesce(
            to_json([struct_pack(ingest_seq := seq) FOR seq IN min(ingest_seq, 5) FILTER (fails)]),
            '[]'
        )::TEXT AS sample_failed_records
    FROM (SELECT ingest_seq, {failure_condition} AS fails FROM staging_books)
    """ for name, severity, failure_condition in _RULES)

VALIDATE_STAGING = f"""
SELECT ingest_seq, batch_id, len(reasons) = 0 AS is_valid, reasons
FROM (
    SELECT ingest_seq, batch_id, list_filter([
        CASE WHEN coalesce(trim(title, ' '), '') = '' THEN 'no_title' END,
        CASE WHEN coalesce(trim(url, ' '), '') = '' THEN 'no_url' END,
        CASE WHEN time_collect IS NULL THEN 'no_time' END,
        CASE WHEN (original_price > 0 OR discount_price > 0) IS NOT TRUE THEN 'no_price' END,
        CASE WHEN rating < 0 OR rating > 5 THEN 'bad_rating' END,
        CASE WHEN sold_count_numeric < 0 THEN 'bad_units' END,
        CASE WHEN ingest_seq > min(ingest_seq) OVER alike THEN 'repeat' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM staging_books WINDOW alike AS (PARTITION BY {", ".join(LISTING)})
)
"""
