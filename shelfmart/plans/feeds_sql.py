"""DuckDB SQL definitions of the feed queries."""

from shelfmart.schemas import LISTING


def _cast_sql(expr: str, dtype: str) -> str:
    """Build SQL that casts a string expression to a listing field's type, preserving nulls."""
    if dtype == "string":
        return expr
    if dtype == "timestamp_ntz":
        pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"
        return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMP), NULL)"
    number_expr = rf"regexp_extract({expr}, '^-?\d+(\.\d+)?$')"
    return f"if({expr} IS NULL, NULL, coalesce(try_cast({number_expr} AS {dtype}), 0))::{dtype}"


_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*),'
_CSV_FIELDS = ", ".join(
    f"{_cast_sql(f'cells[{position}]', dtype)} AS {name}"
    for position, (name, dtype) in enumerate(LISTING.items(), start=1)
)

_WITH_LINES = f"""
WITH split AS (
    SELECT line_id, file_id, [
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)
    ] AS cells
    FROM csv_lines
    WHERE line_no > 1 AND regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN}){{22}}') AND file_id IN (
        SELECT file_id FROM csv_lines
        WHERE line_no = 1 AND regexp_full_match(line_text, '\\x{{FEFF}}?{",".join(LISTING)}')
    )
), loaded AS (
    SELECT line_id, file_id, {_CSV_FIELDS}, cells FROM split
)"""

CSV_STAGING_REFRESH = f"{_WITH_LINES} SELECT * EXCLUDE (cells) FROM loaded"

COERCE_MEASURES = f"""{_WITH_LINES}
SELECT line_id, original_price, discount_price, discount_percent,
    if(cells[22] = '', TIMESTAMP '2026-01-01 00:00:00', time_collect) AS time_collect
FROM loaded
"""

_JSON_TEXTS = ", ".join(
    f"if(json_exists(record, '{name}'), record ->> '{name}', '') AS {name}"
    for name in LISTING
)
_JSON_FIELDS = ", ".join(
    f"{_cast_sql(name, dtype)} AS {name}" for name, dtype in LISTING.items()
)

WITH_RECORDS = f"""
WITH files AS (
    SELECT snapshot_id, json_extract(if(json_valid(json_text), json_text, '[]'), '$[*]') AS elements
    FROM json_snapshots
), objects AS (
    SELECT snapshot_id, generate_subscripts(elements, 1)::INT AS record_no,
        unnest(elements) AS record
    FROM files
), records AS (
    SELECT snapshot_id, record_no, {_JSON_FIELDS}, (record ->> 'url') IS NOT NULL AS has_url
    FROM (SELECT *, {_JSON_TEXTS} FROM objects WHERE json_type(record) = 'OBJECT')
)"""

CONFORM_LISTINGS = f"{WITH_RECORDS} SELECT * EXCLUDE (has_url) FROM records"

MERGE_SNAPSHOTS = f"""{CONFORM_LISTINGS}
QUALIFY snapshot_id = min(snapshot_id) OVER (PARTITION BY url)
"""

STAGING_APPEND = f"""{WITH_RECORDS}
SELECT snapshot_id, record_no, url,
    CASE WHEN url IS NULL THEN 'appended'
        WHEN url IN (SELECT url FROM staging_books) THEN 'duplicate_stored'
        WHEN row_number() OVER (PARTITION BY url ORDER BY snapshot_id, record_no) > 1
            THEN 'duplicate_in_feed'
        ELSE 'appended' END AS outcome
FROM records
"""


def _text_or_default_sql(column: str, default: str) -> str:
    return f"if({column} NOT IN ('', '0', '0.0'), {column}, {default}) AS {column}"


REPLACE_MISSING = f"""
SELECT ingest_seq,
    {_text_or_default_sql("author", "'Không xác định'")},
    {_text_or_default_sql("publisher", "'Không xác định'")},
    {_text_or_default_sql("supplier", "'Không xác định'")},
    {_text_or_default_sql("category_2", "'Không phân loại'")},
    {_text_or_default_sql("category_3", "'Không phân loại'")},
    {_text_or_default_sql("language", "'Tiếng Việt'")},
    {_text_or_default_sql("sold_count", "NULL")},
    nullif(rating, 0) AS rating, nullif(publish_year, 0) AS publish_year,
    nullif(page_count, 0) AS page_count, nullif(weight, 0) AS weight
FROM staging_books
"""

CORRECT_MISREADS = """
WITH corrected AS (
    SELECT *,
        original_price * if(original_price BETWEEN 0 AND 999.99, 1000, 1) AS listed,
        discount_price * if(discount_price BETWEEN 0 AND 999.99, 1000, 1) AS selling,
        CASE WHEN selling > 0 AND selling <= listed
            THEN ((listed - selling) * 2000000 + listed * 100)::HUGEINT
                // (listed * 200)::HUGEINT * 0.01
            ELSE discount_percent END AS depth,
        round(weight * if(weight > 10, 0.001, 1), 3) AS kilograms
    FROM staging_books
)
SELECT ingest_seq, listed AS original_price, selling AS discount_price, depth AS discount_percent,
    kilograms AS weight,
    list_filter([
        CASE WHEN listed <> original_price THEN 'original_price' END,
        CASE WHEN selling <> discount_price THEN 'discount_price' END,
        CASE WHEN depth <> discount_percent THEN 'discount_percent' END,
        CASE WHEN kilograms <> weight THEN 'weight' END
    ], lambda field: field IS NOT NULL) AS corrected_fields
FROM corrected
"""
